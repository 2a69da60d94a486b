"""Seeded running token counts as a stream.

Each micro-batch splits its lines into token occurrences, orders them by arrival
time, line id and position, and numbers them on from the counts that earlier
micro-batches carried over (or from the seeds). The numbering is that of
:func:`shopflow.operators.tokens.running_counts`: a token's occurrences are cut
into time slabs, so a frequent token is spread over many tasks.

The carried counts are a table keyed by micro-batch. Every :data:`FULL_EVERY`
micro-batches all tokens are written, in between only those that occurred, so the
work of a micro-batch doesn't grow with the stream's age. A replayed micro-batch
replaces its first attempt and reads earlier ones only, so a restart neither
recounts nor skips a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.tokens import running_counts, token_occurrences, token_totals
from shopflow.sources.sinks import write_keyed
from shopflow.sources.tables import read_written

#: Micro-batches from one writing of all tokens to the next.
FULL_EVERY = 100


class TokenStream:
    """Runs the token stream into ``<root>/counts`` with its checkpoint in ``<root>/checkpoint``."""

    def __init__(self, spark: SparkSession, root: str, seeds: DataFrame):
        self.spark = spark
        self.root = root
        self.seeds = seeds

    def _carried(self, batch_id: int) -> DataFrame:
        """``token, initial_count`` before micro-batch ``batch_id``."""
        if batch_id == 0:
            return self.seeds.select("token", "initial_count")
        full = (batch_id - 1) // FULL_EVERY * FULL_EVERY
        totals = self.spark.read.schema("token string, total bigint, batch_id bigint").parquet(f"{self.root}/totals")
        recent = totals.where(F.col("batch_id").between(full, batch_id - 1))
        return recent.groupBy("token").agg(F.max_by("total", "batch_id").alias("initial_count"))

    def process_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Number the occurrences of one micro-batch and carry the counts on."""
        occurrences, carried = token_occurrences(lines), self._carried(batch_id)
        totals = token_totals(occurrences, carried)
        if batch_id % FULL_EVERY:
            totals = totals.join(occurrences.select("token").distinct(), "token", "left_semi")
        numbered = running_counts(occurrences, carried)
        for rows, table in ((totals, "totals"), (numbered, "counts")):
            write_keyed(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{self.root}/{table}", ["batch_id"])

    def start(self, lines: DataFrame, trigger: dict | None = None):
        return (
            lines.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**(trigger or {"processingTime": "2 seconds"}))
            .start()
        )

    def counts(self) -> DataFrame:
        schema = "line_id bigint, position int, token string, running_count bigint, batch_id bigint"
        return read_written(self.spark, f"{self.root}/counts", schema).drop("batch_id")
