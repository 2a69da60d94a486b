"""Ad-log ingestion: parse a message stream into a click table and a quarantine table.

Each micro-batch is classified once and written to both tables under its
``batch_id`` with dynamic partition overwrite; the offsets live in the
query's checkpoint. A replayed micro-batch replaces its first attempt, so
every message lands in exactly one table exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import ads
from shopflow.schemas import AD_CLICK, AD_CLICK_COLUMNS
from shopflow.sources import sinks
from shopflow.sources.tables import read_written


class AdLogIngest:
    """Streams raw ad-log messages into ``<root>/clicks`` and ``<root>/quarantine``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def process_batch(self, messages: DataFrame, batch_id: int) -> None:
        classified = ads.classify_ad_log(messages).persist()
        try:
            tag = F.lit(batch_id).cast("bigint").alias("batch_id")
            accepted = classified.where(F.col("reason").isNull()).select(*AD_CLICK_COLUMNS, tag)
            rejected = classified.where(F.col("reason").isNotNull()).select("log_id", "value", "reason", tag)
            sinks.write_keyed(accepted, f"{self.root}/clicks", ["batch_id"])
            sinks.write_keyed(rejected, f"{self.root}/quarantine", ["batch_id"])
        finally:
            classified.unpersist()

    def start(self, messages: DataFrame, trigger: dict | None = None):
        return (
            messages.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"}))
            .start()
        )

    def clicks(self) -> DataFrame:
        return read_written(self.spark, f"{self.root}/clicks", AD_CLICK).select(*AD_CLICK_COLUMNS)

    def quarantine(self) -> DataFrame:
        return read_written(self.spark, f"{self.root}/quarantine", "log_id bigint, value string, reason string").drop("batch_id")
