"""Watermarked daily city-ad totals: exact while clicks are on time, late clicks dropped."""

import datetime as dt

import pytest

from shopflow.streaming.city_totals import WatermarkedCityTotals
from tests.conftest import rows

SCHEMA = "ts timestamp, area string, city string, ad_id string"
D1 = dt.datetime(2026, 3, 1, 10, 0)


def _write(spark, folder, batches):
    for i, clicks in enumerate(batches):
        spark.createDataFrame(clicks, SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part-{i}")


def _run(spark, scratch, name, lateness, batches):
    _write(spark, f"{scratch}/{name}/in", batches)
    source = (
        spark.readStream.schema(SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .parquet(f"{scratch}/{name}/in")
    )
    totals = WatermarkedCityTotals(spark, f"{scratch}/{name}/out", lateness)
    query = totals.start(source, {"availableNow": True})
    query.awaitTermination()
    assert query.exception() is None
    return rows(totals.totals())


BATCHES = [
    [(D1, "N", "c1", "7"), (D1, "N", "c1", "7"), (D1 + dt.timedelta(days=1), "N", "c2", "7")],
    [(D1 + dt.timedelta(days=3), "S", "c3", "8")],
    [(D1 + dt.timedelta(days=3, hours=1), "S", "c3", "8")],
    # made up: a click three days old, arriving two micro-batches after the watermark passed it
    [(D1 + dt.timedelta(hours=1), "N", "c1", "7"), (D1 + dt.timedelta(days=3, hours=2), "S", "c3", "8")],
]


@pytest.mark.parametrize("lateness, day1_clicks", [("30 days", 3), ("1 day", 2)])
def test_late_clicks_beyond_the_limit_are_dropped(spark, scratch, lateness, day1_clicks):
    got = _run(spark, scratch, lateness.replace(" ", "_"), lateness, BATCHES)
    assert got == [
        (dt.date(2026, 3, 1), "N", "c1", "7", day1_clicks),
        (dt.date(2026, 3, 2), "N", "c2", "7", 1),
        (dt.date(2026, 3, 4), "S", "c3", "8", 3),
    ]
