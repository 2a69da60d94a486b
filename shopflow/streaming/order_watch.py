"""Orders and payments as a stream: which orders were paid in time, late or never.

Spark's state store keeps the first order time, the first payment time and the number of payments of every
order, so rows may come in any order and late ones correct what was said before. Each micro-batch
writes the orders that it changed under its own id, and an order stands as its latest version says. Rows
without an order id belong to no order; a second query sets them aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.purchases import order_status
from shopflow.schemas import PURCHASES
from shopflow.sources.sinks import write_keyed
from shopflow.sources.tables import read_written

_TIMES = "ordered_at timestamp, paid_at timestamp, payments bigint"


def order_times(purchases: DataFrame) -> DataFrame:
    """``order_id, ordered_at, paid_at, payments`` of every order, also over a stream."""
    ordered, paid = F.col("kind") == "order", F.col("kind") == "pay"
    return purchases.where("order_id IS NOT NULL").where(ordered | paid).groupBy("order_id").agg(
        F.min(F.when(ordered, F.col("action_ts"))).alias("ordered_at"),
        F.min(F.when(paid, F.col("action_ts"))).alias("paid_at"),
        F.count_if(paid).alias("payments"),
    )


class OrderWatch:
    """Runs the stream into ``<root>/orders`` and ``<root>/no_order_id``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _upsert(self, changed: DataFrame, batch_id: int) -> None:
        write_keyed(changed.withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{self.root}/orders", ["batch_id"])

    def start(self, purchases: DataFrame, trigger: dict | None = None) -> list:
        """Start both queries over ``purchases``; ``{"availableNow": True}`` takes what is there and stops."""
        trigger = trigger or {"processingTime": "5 seconds"}
        watch = order_times(purchases).writeStream.outputMode("update").foreachBatch(self._upsert)
        aside = purchases.where("order_id IS NULL").writeStream.format("parquet").option("path", f"{self.root}/no_order_id")
        return [
            writer.option("checkpointLocation", f"{self.root}/checkpoint_{name}").trigger(**trigger).start()
            for name, writer in (("orders", watch), ("aside", aside))
        ]

    def orders(self, limit_minutes: int = 15) -> DataFrame:
        """``order_id, status, ordered_at, paid_at, payments`` as they stand now."""
        versions = read_written(self.spark, f"{self.root}/orders", f"order_id bigint, {_TIMES}, batch_id bigint")
        now = versions.groupBy("order_id").agg(F.max_by(F.struct("ordered_at", "paid_at", "payments"), "batch_id").alias("x"))
        return now.select("order_id", "x.*").select("order_id", order_status(limit_minutes).alias("status"), "ordered_at", "paid_at", "payments")

    def without_order_id(self) -> DataFrame:
        """The rows that name no order."""
        return read_written(self.spark, f"{self.root}/no_order_id", PURCHASES)
