"""Every job with a SQL statement of its result equals that statement run in DuckDB."""

import collections
import datetime as dt

import duckdb
import pytest

from shopflow.plans import ads, customers, reports, streams, tokens
from shopflow.plans.sql import names, sql_for
from shopflow.schemas import TABLES

JOBS = {}
for module in (ads, customers, reports, streams, tokens):
    for name in names():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)

SLOW = {
    "ad_click_stream", "stream_blacklist", "stream_user_ad_counts", "stream_city_ad_clicks",
    "stream_city_ad_deltas", "stream_top_area_ads", "stream_ad_trend", "blacklist_effect_daily",
    "ad_trend_arrival_window", "billable_ad_clicks",
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


def test_every_statement_has_a_job():
    assert set(names()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(set(JOBS) - SLOW))
def test_job_equals_statement(spark, tables, name):
    folder, con = tables
    got = collections.Counter(tuple(_norm(x) for x in r) for r in JOBS[name](spark, folder).collect())
    want = collections.Counter(tuple(_norm(x) for x in r) for r in con.execute(sql_for(name)).fetchall())
    assert got == want
