"""Sales figures, forecasts, segments and billing on small tables that the tests make up."""

import collections
import datetime as dt
import random

import numpy as np
import pytest

from shopflow.operators import billing, profiles, sales
from shopflow.plans import customers
from shopflow.schemas import CITY_INFO, PURCHASES, USER_INFO, USER_VISIT_INFO
from tests.ad_log_rows import UTC

CUT = dt.datetime(2026, 3, 23, tzinfo=UTC)


def purchases(spark, rows):
    """``order_id, kind, user_id, time, cents, categories, products``."""
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], PURCHASES)


def test_only_the_first_payment_of_an_order_is_revenue(spark):
    day = dt.timedelta(days=1)
    rows = [
        (1, "order", 5, CUT, 100, [], []),
        (1, "pay", 5, CUT + day, 100, [], []),
        (1, "pay", 5, CUT + day, 70, [], []),  # the same time, a larger purchase_id
        (1, "pay", 6, CUT, 30, [], []),  # the earliest, though stored last
        (None, "pay", 5, CUT + 7 * day, 60, [], []),
        (None, "pay", 5, CUT + 7 * day, None, [], []),
        (2, "ORDER", 5, CUT + 9 * day, 1, [], []),
    ]
    found = [tuple(row)[1:] for row in sales.daily_sales(purchases(spark, rows)).orderBy("day").collect()]
    assert found == [(1, 1, 30, 0, 1, 1, None), (0, 0, 0, 170, 0, 0, None), (0, 2, 60, 0, 1, 1, 2.0)]
    assert sales.daily_sales(purchases(spark, rows).where("false")).collect() == []


def _forecast_errors(spark, demand):
    """Squared errors of the forecast, of the week before repeated, and of the mean, for ``demand(product, day)``."""
    past = {(p, d): demand(p, d) for p in range(60) for d in range(-21, 7)}
    rows = [(None, "order", 1, CUT + dt.timedelta(days=d, hours=5), 1, [], [p] * n + [None]) for (p, d), n in past.items()]
    found = sales.demand_forecast(purchases(spark, rows), CUT).collect()
    assert len(found) == 60 * 7 and all(row.pieces >= 0 for row in found)
    errors = np.zeros(3)
    for row in found:
        p, d = row.product_id, (row.day - CUT.date()).days
        mean = sum(past[p, k] for k in range(-21, 0)) / 21
        errors += [(x - past[p, d]) ** 2 for x in (row.pieces, past[p, d - 7], mean)]
    return errors


def test_forecast_follows_weekdays_only_where_they_matter(spark):
    rng = np.random.default_rng(1)
    forecast, last_week, mean = _forecast_errors(spark, lambda p, d: int(rng.poisson(1 + p % 5)))
    assert forecast <= 1.1 * mean < last_week
    forecast, last_week, mean = _forecast_errors(spark, lambda p, d: 9 * ((p + d) % 7 == 0) + int(rng.poisson(0.3)))
    assert forecast <= 1.1 * last_week < mean


def test_products_of_long_ago_are_expected_no_more(spark):
    rows = [(1, "order", 1, CUT - dt.timedelta(days=40), 1, [], [7, 7]), (2, "order", 1, CUT, 1, [], [8])]
    found = sales.demand_forecast(purchases(spark, rows), CUT).collect()
    assert {(row.product_id, row.pieces) for row in found} == {(7, 0.0)} and len(found) == 7


def test_each_segment_orders_from_categories_of_its_own(spark):
    rng = random.Random(4)
    rows = []
    for user in range(300):
        home = 1000 + user % 10 if user % 3 else 1000  # a third of all buyers belong together
        rows += [(None, "order", user, CUT, 1, [home] * 8 + [rng.randrange(1000, 1010), None], []) for _ in range(1 + 50 * (user == 7))]
    found = profiles.customer_segments(purchases(spark, rows)).collect()
    homes = collections.defaultdict(set)
    for row in found:
        homes[row.segment].add(1000 + row.user_id % 10 if row.user_id % 3 else 1000)
        assert row.category_id in homes[row.segment]
    sizes = collections.Counter(row.segment for row in found)
    assert sorted(homes) == list(range(1, 11)) and all(len(own) == 1 for own in homes.values())
    assert [sizes[i] for i in range(1, 11)] == sorted(sizes.values(), reverse=True) and len(found) == 300


def test_fewer_kinds_of_buyers_than_segments(spark):
    rows = [(None, "order", user, CUT, 1, [1 + user % 2], []) for user in range(9)]
    found = profiles.customer_segments(purchases(spark, rows)).collect()
    assert {(row.segment, row.category_id, row.user_id % 2) for row in found} == {(1, 1, 0), (2, 2, 1)}
    assert profiles.customer_segments(purchases(spark, rows).where("false")).collect() == []


def test_buyers_are_handed_to_kmeans_as_plain_vectors(spark, monkeypatch):
    handed, fit = [], profiles.KMeans.fit

    def record(estimator, rows):
        handed.append((rows.columns, rows.storageLevel.useMemory))
        return fit(estimator, rows)

    monkeypatch.setattr(profiles.KMeans, "fit", record)
    rows = [(None, "order", user, CUT, 1, [1 + user % 2], []) for user in range(9)]
    assert len(profiles.customer_segments(purchases(spark, rows)).collect()) == 9
    # rows that are already stored would be unpacked again in every step of every run
    assert handed == [(["features"], False)] * 8


def _kmeans_cost(points, rng):
    centres, before = points[rng.choice(len(points), 10, replace=False)], None
    while True:
        near = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
        if before is not None and (near == before).all():
            return ((points - centres[near]) ** 2).sum()
        before = near
        centres = np.array([points[near == i].mean(0) if (near == i).any() else centres[i] for i in range(10)])


def test_segments_are_as_close_as_those_of_plain_runs(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/purchases.parquet")
    found = {row.user_id: row.segment for row in customers.customer_segments(spark, f"{data_root}/sf0.01").collect()}
    shares = collections.defaultdict(collections.Counter)
    for row in table.where("kind = 'order'").collect():
        for category in row.category_ids or ():
            if category is not None:
                shares[row.user_id][category] += 1
    assert set(found) == set(shares)
    categories = sorted({c for own in shares.values() for c in own})
    points = np.array([[shares[u][c] / shares[u].total() for c in categories] for u in found])
    own = np.array(list(found.values()))
    cost = sum(((points[own == i] - points[own == i].mean(0)) ** 2).sum() for i in set(own))
    rng = np.random.default_rng(0)
    assert cost <= 1.05 * min(_kmeans_cost(points, rng) for _ in range(10))


def test_billable_clicks_equal_a_plain_loop(spark):
    rng = random.Random(5)
    midnight = dt.datetime(2026, 3, 3, tzinfo=UTC)
    clicks = [(midnight + dt.timedelta(seconds=s), "A", "B", "1", "ad") for s in (0, 20, 40, 65)]
    for i in range(3000):
        time = midnight + dt.timedelta(seconds=rng.choice([1, 10, 600]) * rng.randrange(-400, 400))
        user = "hot" if i % 3 == 0 else str(rng.randrange(20))
        clicks += [(time, "A", rng.choice("BC"), user, f"ad{i % 2}")] * rng.choice([1, 1, 1, 2])
    want = collections.defaultdict(collections.Counter)
    for ts, *_, ad in clicks:
        want[ts.date(), ad]["clicks"] += 1
    last = {}
    for ts, _, _, user, ad in sorted(set(clicks)):
        free = (user, ad) in last and (ts - last[user, ad]).total_seconds() < 30
        want[ts.date(), ad]["repeated" if free else "billable"] += 1
        if not free:
            last[user, ad] = ts
    table = spark.createDataFrame(clicks, "ts timestamp, area string, city string, user_id string, ad_id string").repartition(5)
    found = {(row.day, row.ad_id): row for row in billing.billable_ad_clicks(table).collect()}
    assert set(found) == set(want) and found[midnight.date(), "ad"].billable == 2
    for key, row in found.items():
        assert (row.clicks, row.repeated, row.billable) == tuple(want[key][x] for x in ("clicks", "repeated", "billable"))
        assert row.clicks == row.resent + row.repeated + row.billable


def test_facts_of_odd_visits(spark):
    time, long = "2026-03-02 10:00:00", "9" * 30
    visits = [
        ("2026-03-09", 1, "s", 3, time, None, 5, -1, None, None, None, None, 1),
        ("2026-03-09", 1, "s", 3, time, None, 5, -1, None, None, None, None, 1),  # the same action
        (None, 2, "s", 3, time, "x", -1, -1, "4, 4,a," + long, None, "", None, 9),
        (None, 3, "s", 3, time, None, None, None, None, None, None, None, 1),
        (None, 3, "s", 3, "2026-03-02 25:00:00", None, None, None, None, None, None, None, 1),
        (None, 3, "s", 3, None, None, None, None, None, None, None, None, 1),
    ]
    visits = spark.createDataFrame(visits, USER_VISIT_INFO)
    users = spark.createDataFrame([(1, "", "", 30, "", "F"), (1, "", "", 30, "", None), (2, "", "", 40, "", "M")], USER_INFO)
    cities = spark.createDataFrame([(1, "Paris", "North")], CITY_INFO)
    facts = profiles.visit_facts(visits, users, cities).orderBy("user_id")
    found = facts.select("user_id", "kind", "category_ids", "product_ids", "city_name", "age", "gender").collect()
    assert [tuple(row) for row in found] == [
        (1, "click", [5], [], "Paris", 30, None), (2, "order", [4, 4], [], None, 40, "M"), (3, "none", [], [], "Paris", None, None)
    ]
    assert profiles.untimed_visits(visits).count() == 2


def test_a_profile_counts_only_clicks_under_the_exact_id(spark, data_root):
    users = spark.createDataFrame([(7, "", "", 30, "", "F")] * 2, USER_INFO)
    visits, cities = spark.createDataFrame([], USER_VISIT_INFO), spark.createDataFrame([], CITY_INFO)
    clicks = spark.createDataFrame([("7",), ("7",), ("07",), (" 7",), ("8",), ("x",)], "user_id string")
    bought = purchases(spark, [(1, "pay", 9, CUT, None, [], [])])
    found = profiles.user_profiles(users, visits, cities, clicks, bought).orderBy("user_id").collect()
    assert [tuple(row) for row in found] == [(7, True, 0, 0, None, None, None, 2, 0, 0), (9, False, 0, 0, None, None, None, 0, 0, 0)]


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_profiles_hold_every_visit(spark, data_root, table):
    found = customers.user_profiles(spark, f"{data_root}/{table}").agg({"actions": "sum"}).first()[0]
    assert found == spark.read.parquet(f"{data_root}/{table}/user_visit_info.parquet").count()
