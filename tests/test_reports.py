import pytest
from pyspark.sql import functions as F

from shopflow.operators import categories as cat
from shopflow.operators import sessions as ses
from shopflow.operators.visits import filter_visits, user_info_conflicts, validate_visits
from shopflow.schemas import CITY_INFO, USER_VISIT_INFO
from tests.conftest import rows
from tests.visit_rows import CONDITIONS, VISITS, users_df, visits_df


@pytest.fixture()
def kept(spark):
    return filter_visits(visits_df(spark), users_df(spark), **CONDITIONS)


def test_filter_keeps_bounds_and_drops_unknown_users(kept):
    assert kept.count() == 11
    assert {r[0] for r in kept.select("session_id").distinct().collect()} == {"s1", "s_2"}
    assert kept.columns == [f.name for f in USER_VISIT_INFO.fields]


def test_missing_bounds_are_unbounded(spark):
    all_known = filter_visits(visits_df(spark), users_df(spark), None, None, None, None)
    assert all_known.count() == 13


def test_repeated_user_rows_double_visits(spark):
    users = users_df(spark).unionByName(users_df(spark).where("user_id = 2"))
    assert filter_visits(visits_df(spark), users, **CONDITIONS).count() == 17


def test_category_report_prefers_pay_to_order(kept):
    top = cat.top_categories(cat.category_counts(kept), 10, "t1")
    assert rows(top.orderBy("rank"), "rank", "category_id", "click_count", "order_count", "pay_count") == [
        (1, 2, 2, 1, 1),
        (2, 1, 2, 1, 0),
        (3, 3, 1, 0, 1),
        (4, 5, 0, 2, 0),
    ]
    assert {r[0] for r in top.select("task_id").collect()} == {"t1"}


def test_payment_tie_break(spark):
    counts = spark.createDataFrame(
        [(31, 7, 4, 60), (8, 7, 4, 95), (22, 7, 4, 59)],
        "category_id long, click_count long, order_count long, pay_count long",
    )
    top = cat.top_categories(counts, 10)
    assert [r[0] for r in top.orderBy("rank").select("category_id").collect()] == [8, 31, 22]


def test_top_sessions_prefer_order_to_pay(kept):
    got = cat.top_category_sessions(kept)
    assert rows(got, "category_id", "category_total", "session_id", "session_count") == sorted(
        [(2, 4, "s1", 3), (2, 4, "s_2", 1), (1, 3, "s1", 3), (5, 2, "s_2", 2), (3, 1, "s_2", 1), (4, 1, "s_2", 1)]
    )


def test_top_sessions_do_not_depend_on_partitioning(spark, kept):
    one = rows(cat.top_category_sessions(kept.coalesce(1)))
    seven = rows(cat.top_category_sessions(kept.repartition(7)))
    assert one == seven


def test_session_stats_and_distribution(kept):
    stats = ses.session_stats(kept)
    assert rows(stats, "session_id", "duration_ms", "steps") == [("s1", 10000, 5), ("s_2", 11000, 6)]
    dist = ses.session_distribution(stats)
    assert rows(dist) == [
        ("duration", "visit_less_10000", 1, 0.5),
        ("duration", "visit_than_10000", 1, 0.5),
        ("steps", "step_less_5", 1, 0.5),
        ("steps", "step_than_5", 1, 0.5),
    ]


def test_invalid_times_count_as_steps_only(spark):
    base = list(VISITS[0])
    odd = []
    for t in ["2018-11-26 10:00:00", "2018-11-26T10:00:05Z", "", None, "2018-11-26 25:00:00"]:
        r = list(base)
        r[4] = t
        odd.append(tuple(r))
    only_bad = list(base)
    only_bad[2], only_bad[4] = "s9", "bad"
    stats = ses.session_stats(visits_df(spark, odd + [tuple(only_bad)]))
    assert rows(stats, "session_id", "duration_ms", "steps") == [("s1", 0, 5), ("s9", 0, 1)]


def test_quantiles_are_session_values_within_rank_error(spark):
    import random

    rnd = random.Random(7)
    data = [(f"s{i}", 1, rnd.randint(0, 10**7), rnd.randint(1, 60)) for i in range(5000)]
    data += [("hot", 1, 10**9, 10**5)]
    stats = spark.createDataFrame(data, "session_id string, user_id long, duration_ms long, steps long")
    q = {r["p"]: r for r in ses.session_duration_quantiles(stats).collect()}
    n = len(data)
    for col, idx in (("duration_ms", 2), ("steps", 3)):
        values = [d[idx] for d in data]
        for p in (0.5, 0.9, 0.99):
            v = q[p][col]
            assert v in values
            assert sum(x <= v for x in values) >= (p - 0.01) * n
            assert sum(x >= v for x in values) >= (1 - p - 0.01) * n


def test_validate_visits_counts_each_issue(spark):
    dup = VISITS[0]
    bad = list(VISITS[1])
    bad[4] = "2018/11/26 10:00:02"
    mismatch = list(VISITS[2])
    mismatch[0] = "2018-11-25"
    junk = list(VISITS[3])
    junk[8] = "1, n/a"
    nodate = list(VISITS[4])
    nodate[0] = None
    data = [dup, dup, tuple(bad), tuple(mismatch), tuple(junk), tuple(nodate)] + VISITS[5:]
    cities = spark.createDataFrame([(2, "X", "A")], CITY_INFO)
    got = dict(validate_visits(visits_df(spark, data), users_df(spark), cities).collect())
    assert got == {
        "bad_action_time": 1,
        "null_date": 1,
        "date_mismatch": 1,
        "unknown_user": 1,
        "unknown_city": len(data),
        "bad_list_piece": 1,
        "no_action": 1,
        "multi_action": 2,
        "repeated_row": 1,
    }


def test_user_conflicts(spark):
    users = users_df(spark)
    changed = users.where("user_id = 2").withColumn("age", F.lit(51))
    copies = users.where("user_id = 1")
    got = rows(user_info_conflicts(users.unionByName(changed).unionByName(copies).unionByName(copies)))
    assert got == [(1, 3, 1), (2, 2, 2)]


def test_category_conversion_hand_worked(spark):
    got = rows(cat.category_conversion(visits_df(spark)))
    # category 1: four clicking sessions, one of which (s1) also ordered it;
    # 3: clicked and paid in s_2; 4, 5 and 9 only ordered, so no share exists
    assert got == [
        (1, 4, 1, 0, 0.25, 0.0),
        (2, 2, 1, 1, 0.5, 0.5),
        (3, 1, 0, 1, 0.0, 1.0),
        (4, 0, 1, 0, None, None),
        (5, 0, 1, 0, None, None),
        (9, 0, 1, 0, None, None),
    ]


def _plain_top_sessions(data, categories=10, sessions=10):
    import collections

    touches = collections.Counter()
    for r in data:
        click, orders, pays = r[6], r[8], r[10]
        if click is not None and click != -1:
            ids = [click]
        elif orders:
            ids = [int(p.strip()) for p in orders.split(",") if p.strip().isdigit()]
        elif pays:
            ids = [int(p.strip()) for p in pays.split(",") if p.strip().isdigit()]
        else:
            ids = []
        for c in ids:
            touches[(c, r[2])] += 1
    totals = collections.Counter()
    for (c, _), n in touches.items():
        totals[c] += n
    top = sorted(totals, key=lambda c: (-totals[c], c))[:categories]
    out = []
    for c in top:
        ranked = sorted(((s, n) for (k, s), n in touches.items() if k == c), key=lambda x: (-x[1], x[0]))
        for rank, (s, n) in enumerate(ranked[:sessions], 1):
            out.append((c, totals[c], s, n, rank))
    return sorted(out)


def test_top_sessions_with_a_hot_session_equal_a_plain_count(spark):
    import random

    from tests.visit_rows import _visit

    rnd = random.Random(11)
    data = []
    for i in range(900):
        # about a third of all rows belong to one session
        session = "hot" if i % 3 == 0 else f"s{rnd.randrange(40)}"
        kind = rnd.random()
        if kind < 0.5:
            data.append(_visit(session, 1, "2026-03-01 10:00:00", click=rnd.randrange(1, 15)))
        elif kind < 0.8:
            data.append(_visit(session, 1, "2026-03-01 10:00:00", orders=f"{rnd.randrange(1, 15)}, {rnd.randrange(1, 15)},x"))
        else:
            data.append(_visit(session, 1, "2026-03-01 10:00:00", pays=str(rnd.randrange(1, 15))))
    got = rows(cat.top_category_sessions(visits_df(spark, data)))
    assert got == _plain_top_sessions(data)
