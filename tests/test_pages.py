"""Page transitions and area top products on hand-made rows, and against a plain loop."""

import collections
import datetime as dt
import random

from shopflow.operators import pages, products
from shopflow.schemas import CITY_INFO, PRODUCT_INFO, USER_VISIT_INFO

from .conftest import rows


def _row(session, page, time, product=-1, city=1):
    return (time[:10] if time else None, 1, session, page, time, None, 1, product, None, None, None, None, city)


def _visits(spark, data):
    return spark.createDataFrame(data, USER_VISIT_INFO)


def test_transitions_hand_worked(spark):
    data = [
        _row("a", 1, "2026-03-01 10:00:00"),
        _row("a", 2, "2026-03-01 10:00:30"),
        _row("a", 3, "2026-03-01 10:05:00"),  # the next minute slab is four minutes later
        _row("a", 1, "2026-03-01 10:05:00"),  # same time: page 1 comes before page 3
        _row("a", 9, "not a time"),  # no valid time: not part of the flow
        _row("b", 2, "2026-03-01 23:59:59"),
        _row("b", 2, "2026-03-02 00:00:00"),  # crosses midnight
        _row("c", 1, "2026-03-01 08:00:00"),  # a session of one action has no transition
    ]
    got = pages.page_transitions(_visits(spark, data))
    # a: 1->2, 2->1, 1->3; b: 2->2. Valid visits: page 1 three, page 2 three, page 3 one
    assert rows(got) == [
        (1, 2, 1, 3, 1 / 3),
        (1, 3, 1, 3, 1 / 3),
        (2, 1, 1, 3, 1 / 3),
        (2, 2, 1, 3, 1 / 3),
    ]


def _plain_transitions(data):
    by_session = collections.defaultdict(list)
    for r in data:
        if r[4] is not None and r[4][:2] == "20":
            by_session[r[2]].append((r[4], r[3]))
    pairs = collections.Counter()
    visits = collections.Counter()
    for acts in by_session.values():
        acts.sort()
        for _, page in acts:
            visits[page] += 1
        for (_, a), (_, b) in zip(acts, acts[1:]):
            pairs[(a, b)] += 1
    return sorted((a, b, n, visits[a], n / visits[a]) for (a, b), n in pairs.items())


def test_transitions_equal_a_plain_loop(spark):
    rng = random.Random(7)
    data = []
    for i in range(400):
        # one session holds most rows and spans many minute slabs, some of them empty
        session = "hot" if i % 3 else f"s{i % 11}"
        minute, second = rng.randrange(0, 90), rng.randrange(0, 60)
        time = f"2026-03-01 {10 + minute // 60:02d}:{minute % 60:02d}:{second:02d}"
        data.append(_row(session, rng.randrange(1, 6), time if rng.random() > 0.05 else None))
    got = pages.page_transitions(_visits(spark, data)).collect()
    assert sorted(tuple(r) for r in got) == _plain_transitions(data)
    narrow = pages.page_transitions(_visits(spark, data), slab_ms=7_000).collect()
    assert sorted(tuple(r) for r in narrow) == _plain_transitions(data)


def test_area_top_products(spark):
    data = (
        [_row("s", 1, "2026-03-01 10:00:00", product=7, city=1)] * 3
        + [_row("s", 1, "2026-03-01 10:00:00", product=5, city=2)] * 3
        + [_row("s", 1, "2026-03-01 10:00:00", product=6, city=1)] * 2
        + [_row("s", 1, "2026-03-01 10:00:00", product=8, city=2)] * 2
        + [_row("s", 1, "2026-03-01 10:00:00", product=9, city=1)]
        + [_row("s", 1, "2026-03-01 10:00:00", product=4, city=3)]
        + [_row("s", 1, "2026-03-01 10:00:00", product=4, city=99)]  # unknown city: left out
        + [_row("s", 1, "2026-03-01 10:00:00", product=-1, city=1)] * 5  # no product click
        + [_row("s", 1, "2026-03-01 10:00:00", product=None, city=1)]
    )
    cities = spark.createDataFrame([(1, "Ost", "North"), (2, "Vel", "North"), (3, "Sud", "South")], CITY_INFO)
    prods = spark.createDataFrame(
        [(5, "lamp", '{"channel":"own"}'), (6, "desk", '{"channel":'), (7, "pen", None), (4, "cup", "{}")],
        PRODUCT_INFO,
    )
    got = products.area_top_products(_visits(spark, data), cities, prods, k=3)
    assert rows(got) == [
        ("North", 1, 5, "lamp", "own", 3),  # 5 and 7 tie at 3 clicks: the lower id ranks first
        ("North", 2, 7, "pen", None, 3),
        ("North", 3, 6, "desk", None, 2),  # 6 and 8 tie at 2; malformed channel JSON reads as NULL
        ("South", 1, 4, "cup", None, 1),
    ]


def test_daily_session_depth(spark):
    from shopflow.operators.sessions import daily_session_depth

    data = [
        _row("a", 1, "2026-03-01 23:59:00"),
        _row("a", 2, "2026-03-01 23:59:30"),
        _row("a", 2, "2026-03-01 23:59:40"),  # a repeated page counts once
        _row("a", 3, "2026-03-02 00:00:10"),  # after midnight: the session counts on both days
        _row("b", 5, "2026-03-01 10:00:00"),
        _row("c", 5, "2026-03-02 10:00:00"),
        (None, 1, "d", 4, "2026-03-02 11:00:00", None, 1, -1, None, None, None, None, 1),  # no date: left out
    ]
    got = rows(daily_session_depth(_visits(spark, data)))
    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    assert got == [(d1, 1, 1, 0.5), (d1, 2, 1, 0.5), (d2, 1, 2, 1.0)]
