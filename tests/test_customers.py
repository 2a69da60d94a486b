"""Jobs about users and purchases on small tables with one very large user, session or basket."""

import collections
import datetime as dt
import itertools
import random

import pytest

from shopflow.operators import activity, attribution, purchases
from shopflow.plans import customers
from shopflow.schemas import PURCHASES, USER_VISIT_INFO
from shopflow.streaming.order_watch import OrderWatch
from tests.ad_log_rows import UTC

T0 = dt.datetime(2026, 3, 2, tzinfo=UTC)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def visits():
    """``user, session, seconds, click, keyword``; user 0 and session s0 have a third of the rows."""
    rng = random.Random(1)
    rows = []
    for i in range(1500):
        user = 0 if i % 3 == 0 else rng.randrange(1, 12)
        session = "s0" if i % 3 == 0 else f"s{user}-{rng.randrange(3)}"
        time = rng.choice([1800, 900, 301, 300, 1]) * rng.randrange(1500)
        rows.append((user, session, time, rng.random() < 0.4, rng.choice([None, "Red  shoes", " red\tShoes ", "café", "cafe", "  "])))
    return rows


@pytest.fixture(scope="module")
def visit_table(spark, visits):
    rows = []
    for user, session, time, click, keyword in visits:
        text = f"{at(time):%Y-%m-%d %H:%M:%S}"
        rows.append((text[:10], user, session, 1, text, keyword, 5 if click else -1, 5 if click else -1, None, None, None, None, 1))
    bad = [(None, 1, "s", 1, "", "red shoes", None, None, None, None, None, None, 1), ("2026-02-30", 1, "s", 1, "2026/03/02", None, 5, 5, None, None, None, None, 1)]
    return spark.createDataFrame(rows + bad, USER_VISIT_INFO).repartition(7).cache()


def test_sessions_end_after_the_gap(visits, visit_table):
    want = []
    for user, own in itertools.groupby(sorted(visits, key=lambda v: v[:3]), key=lambda v: v[0]):
        own = sorted(own, key=lambda v: v[2])
        groups = [[own[0]]]
        for before, now in zip(own, own[1:]):
            if now[2] - before[2] > 1800:
                groups.append([])
            groups[-1].append(now)
        want += [(user, at(g[0][2]).replace(tzinfo=None), at(g[-1][2]).replace(tzinfo=None), len(g), len({v[1] for v in g})) for g in groups]
    assert sorted(map(tuple, activity.inactivity_sessions(visit_table).collect())) == sorted(want)


def test_searches_followed_by_a_click(visits, visit_table):
    clicks, want = collections.defaultdict(set), collections.defaultdict(lambda: [0, set(), 0])
    for _, session, time, click, _ in visits:
        if click:
            clicks[session].add(time)
    for _, session, time, _, keyword in visits:
        if term := " ".join((keyword or "").lower().split()):
            want[term][0] += 1
            want[term][1].add(session)
            want[term][2] += any(time < x <= time + 300 for x in clicks[session])
    want["red shoes"][0] += 1  # the search without a time
    want["red shoes"][1].add("s")
    found = {row.term: (row.searches, row.sessions, row.followed) for row in activity.search_terms(visit_table).collect()}
    assert found == {term: (n, len(sessions), followed) for term, (n, sessions, followed) in want.items()}


def test_active_users_and_returning_users(visits, visit_table):
    days = collections.defaultdict(set)
    for user, _, time, _, _ in visits:
        days[at(time).date()].add(user)
    for row in activity.active_users(visit_table).collect():
        for n in (1, 7, 28):
            own = set().union(*(days.get(row.day - dt.timedelta(i), ()) for i in range(n)))
            assert row[f"users_{n}"] == len(own)
    first = {user: min(day for day in days if user in days[day]) for user in set().union(*days.values())}
    want = collections.Counter((first[user], (day - first[user]).days) for day in days for user in days[day])
    assert {row[:2]: row.users for row in activity.user_retention(visit_table).collect()} == want


def test_payments_go_to_the_last_click(spark):
    rng, week = random.Random(2), 7 * 86_400
    clicks = [(i, at(rng.choice([0, 3600, 86_400]) * rng.randrange(40)), rng.choice(["7", "7", "8", "x"]), f"ad{i % 5}") for i in range(300)]
    paid = [(i, rng.choice([7, 7, 8, 9]), at(rng.choice([3600, 86_400]) * rng.randrange(60)), rng.choice([None, 100])) for i in range(80)]
    want = collections.Counter()
    for _, user, time, _ in paid:
        near = [(ts, log_id, ad) for log_id, ts, own, ad in clicks if own == str(user) and 0 <= (time - ts).total_seconds() <= week]
        want[max(near)[2] if near else None] += 1
    clicks = spark.createDataFrame(clicks, "log_id bigint, ts timestamp, user_id string, ad_id string")
    payments = spark.createDataFrame(paid, "purchase_id bigint, user_id bigint, action_ts timestamp, amount_cents bigint")
    found = {row.ad_id: row for row in attribution.ad_credits(clicks, payments).collect()}
    assert {ad: row.payments for ad, row in found.items() if row.payments} == want
    assert found[None].clicks == 0 and sum(row.clicks for row in found.values()) == 300
    nothing = attribution.ad_credits(clicks.where("false"), payments.where("false")).collect()
    assert [tuple(row) for row in nothing] == [(None, 0, 0, 0)]


def orders(spark, baskets, kind="order"):
    rows = [(i, i, kind, i % 7, at(i), 100 * i, [1] * len(x or []), x) for i, x in enumerate(baskets)]
    return spark.createDataFrame(rows, PURCHASES)


def test_pairs_of_large_baskets_count_in_full(spark):
    rng = random.Random(3)
    baskets = [rng.sample(range(40), rng.randrange(1, 6)) for _ in range(150)] + [list(range(30)) * 2, [*range(25), None], None, [], [None]] * 2
    kept = [set(x) - {None} for x in baskets if x and set(x) != {None}]
    n = collections.Counter(x for basket in kept for x in basket)
    both = collections.Counter(pair for basket in kept for pair in itertools.combinations(sorted(basket), 2))
    want = {(a, b): k for (a, b), k in both.items() if k >= 3 and k * len(kept) > n[a] * n[b]}
    for block in (4, 64):
        found = purchases.products_bought_together(orders(spark, baskets), min_baskets=3, block=block).collect()
        assert {row[:2]: row.baskets for row in found} == want
    assert all(row.lift == pytest.approx(row.baskets * len(kept) / (n[row.product_a] * n[row.product_b])) for row in found)


def test_scores_count_the_customers_below(spark):
    rng = random.Random(4)
    rows = [(i, i, "pay", rng.randrange(90) if i % 3 else 0, at(rng.randrange(50)), rng.choice([None, 5, 5, 70, 900]), [], []) for i in range(400)]
    table = spark.createDataFrame(rows, PURCHASES)
    found = purchases.customer_value_scores(table).collect()
    for value, score in (("last_paid", "recency_score"), ("payments", "frequency_score"), ("amount_cents", "amount_score")):
        for row in found:
            assert row[score] == 1 + 5 * sum(x[value] < row[value] for x in found) // len(found)
    assert purchases.customer_value_scores(table.where("false")).collect() == []
    assert purchases.customer_value_scores(table, at(-1)).collect() == []


def test_recommendations_are_new_and_beat_the_best_sellers(spark, data_root):
    source = f"{data_root}/sf0.01"
    table = [row for row in spark.read.parquet(f"{source}/purchases.parquet").where("kind = 'order' AND product_ids IS NOT NULL").collect()]
    cut = purchases.CUT.replace(tzinfo=None)
    before, after, sold = collections.defaultdict(set), collections.defaultdict(set), collections.Counter()
    for row in table:
        items = set(row.product_ids) - {None}
        (before if row.action_ts < cut else after)[row.user_id] |= items
        if row.action_ts < cut:
            sold.update(items)
    best = sorted(sold, key=lambda x: (-sold[x], x))
    users = [user for user in before if before[user]]
    plain = sum(len(set([x for x in best if x not in before[user]][:10]) & after[user]) for user in users)
    found = collections.defaultdict(list)
    for row in customers.recommend_products(spark, source).orderBy("user_id", "rank").collect():
        found[row.user_id].append(row)
    assert set(found) == set(users)
    for user, own in found.items():
        offered = {row.product_id for row in own}
        assert [row.rank for row in own] == list(range(1, min(10, len(sold) - len(before[user])) + 1)) and len(offered) == len(own)
        assert not offered & before[user] and offered <= set(sold)
        assert all(a.score >= b.score for a, b in zip(own, own[1:]))
    hits = sum(row.product_id in after[user] for user, own in found.items() for row in own)
    assert hits >= 1.5 * plain > 0


def test_order_watch_corrects_late_rows_across_restarts(spark, scratch):
    minute = 60
    steps = [
        [(1, 1, "order", 0), (2, 2, "pay", 5 * minute), (3, None, "order", 0), (4, 3, "order", 0), (5, 3, "other", 1)],
        [(6, 1, "pay", 16 * minute), (7, 2, "order", 6 * minute), (8, 4, "pay", 0)],
        [(9, 1, "pay", 15 * minute), (10, 3, "pay", 15 * minute + 1)],
    ]
    want = [
        {1: ("unpaid", 0), 2: ("no_order", 1), 3: ("unpaid", 0)},
        {1: ("late", 1), 2: ("paid", 1), 3: ("unpaid", 0), 4: ("no_order", 1)},
        {1: ("paid", 2), 2: ("paid", 1), 3: ("late", 1), 4: ("no_order", 1)},
    ]
    for rows, statuses in zip(steps, want):
        spark.createDataFrame([(i, order, kind, 1, at(s), 1, [], []) for i, order, kind, s in rows], PURCHASES).write.mode("append").parquet(f"{scratch}/in")
        watch = OrderWatch(spark, f"{scratch}/out")
        for query in watch.start(spark.readStream.schema(PURCHASES).parquet(f"{scratch}/in"), {"availableNow": True}):
            query.awaitTermination()
        assert {row.order_id: (row.status, row.payments) for row in watch.orders().collect()} == statuses
    assert [row.purchase_id for row in watch.without_order_id().collect()] == [3]
