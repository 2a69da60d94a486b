"""Daily city-ad totals with bounded state, as a native stateful streaming aggregation.

The admitted clicks are counted per (day window, area, city, ad) in Spark's
state store. A watermark on the event time lets Spark drop clicks later than
the lateness limit and evict the state of days that can no longer change,
so the state holds only the open days instead of every day ever seen. The
day is a grouping window on ``ts`` (not the ``day`` column), because only an
event-time window key lets the watermark evict state.

Output runs in update mode: each micro-batch upserts the keys it changed into
a version log keyed by ``batch_id``; the current table is each key's latest
version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.sources import sinks
from shopflow.sources.tables import read_written
from shopflow.streaming.ad_stream import latest_versions

KEYS = ["day", "area", "city", "ad_id"]


def watermarked_city_counts(clicks: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Streaming ``day, area, city, ad_id, clicks`` with state bounded by ``lateness``."""
    return (
        clicks.withWatermark("ts", lateness)
        .groupBy(F.window("ts", "1 day").alias("w"), "area", "city", "ad_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
        .select(F.to_date(F.col("w.start")).alias("day"), "area", "city", "ad_id", "clicks")
    )


class WatermarkedCityTotals:
    """Runs :func:`watermarked_city_counts` into ``<root>/totals``."""

    def __init__(self, spark: SparkSession, root: str, lateness: str = "1 day"):
        self.spark = spark
        self.root = root
        self.lateness = lateness

    def _upsert(self, changed: DataFrame, batch_id: int) -> None:
        sinks.write_keyed(
            changed.withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{self.root}/totals", ["batch_id"]
        )

    def start(self, clicks: DataFrame, trigger: dict | None = None):
        return (
            watermarked_city_counts(clicks, self.lateness)
            .writeStream.outputMode("update")
            .foreachBatch(self._upsert)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**(trigger or {"processingTime": "5 seconds"}))
            .start()
        )

    def totals(self) -> DataFrame:
        schema = "day date, area string, city string, ad_id string, clicks bigint, batch_id bigint"
        versions = read_written(self.spark, f"{self.root}/totals", schema)
        return latest_versions(versions, KEYS).select(*KEYS, "clicks")
