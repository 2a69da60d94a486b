"""Seeded running token counts over tab-separated text lines.

A token occurrence's running count is its seed plus the number of that
token's occurrences up to and including it, ordered by arrival time, line id
and position. A plain ``row_number`` per token would sort a hot token's
occurrences in one task. Instead occurrences are cut into time slabs: counts
per (token, slab) are pre-aggregated, a prefix sum over slabs gives each
slab's starting offset, and only a (token, slab) group is ranked in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLAB_SECONDS = 60


def token_occurrences(lines: DataFrame) -> DataFrame:
    """``line_id, arrival_ts, position, token``: one row per non-empty tab-separated piece."""
    tokens = F.filter(F.split(F.col("value"), "\t", -1), lambda t: t != F.lit(""))
    return lines.select("line_id", "arrival_ts", F.posexplode(tokens).alias("pos", "token")).select(
        "line_id", "arrival_ts", (F.col("pos") + 1).cast("int").alias("position"), "token"
    )


def running_counts(
    occurrences: DataFrame, start_counts: DataFrame, slab_seconds: int = SLAB_SECONDS
) -> DataFrame:
    """``line_id, position, token, running_count`` for every occurrence.

    ``start_counts`` holds ``token, initial_count``: the seed, or the state
    carried over from earlier input. Tokens absent from it start at 0.
    """
    slab = F.floor(F.unix_millis(F.col("arrival_ts")) / (slab_seconds * 1000)).cast("bigint")
    occ = occurrences.withColumn("slab", F.coalesce(slab, F.lit(2**63 - 1)))  # lines without a time come last
    per_slab = occ.groupBy("token", "slab").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(
        Window.partitionBy("token").orderBy("slab").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        per_slab.withColumn("before", F.coalesce(before, F.lit(0)))
        .join(start_counts.select("token", "initial_count"), "token", "left")
        .select("token", "slab", (F.col("before") + F.coalesce(F.col("initial_count"), F.lit(0))).alias("offset"))
    )
    rank = F.row_number().over(
        Window.partitionBy("token", "slab").orderBy("arrival_ts", "line_id", "position")
    )
    return (
        occ.withColumn("_rn", rank)
        .join(offsets, ["token", "slab"])
        .select("line_id", "position", "token", (F.col("offset") + F.col("_rn")).cast("bigint").alias("running_count"))
    )


def running_token_counts(lines: DataFrame, seeds: DataFrame, slab_seconds: int = SLAB_SECONDS) -> DataFrame:
    """Running count per token occurrence, starting from the seeded counts."""
    return running_counts(token_occurrences(lines), seeds, slab_seconds)


def token_totals(occurrences: DataFrame, start_counts: DataFrame) -> DataFrame:
    """``token, total``: start count plus occurrences, for every seeded or occurring token."""
    counted = occurrences.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    return counted.join(start_counts.select("token", "initial_count"), "token", "full_outer").select(
        "token",
        (F.coalesce(F.col("initial_count"), F.lit(0)) + F.coalesce(F.col("n"), F.lit(0))).cast("bigint").alias("total"),
    )


def token_state_snapshot(lines: DataFrame, seeds: DataFrame) -> DataFrame:
    """Final state per token: its seed plus all its occurrences."""
    return token_totals(token_occurrences(lines), seeds)
