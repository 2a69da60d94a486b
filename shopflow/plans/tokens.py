"""Token count jobs over the whole stored line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import tokens
from shopflow.session import use_utc
from shopflow.sources.tables import read_table


def running_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count per token occurrence, from the seeded counts."""
    use_utc(spark)
    return tokens.running_token_counts(
        read_table(spark, data_dir, "token_lines"), read_table(spark, data_dir, "token_seeds")
    )


def token_state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final count per token: seed plus all occurrences."""
    return tokens.token_state_snapshot(
        read_table(spark, data_dir, "token_lines"), read_table(spark, data_dir, "token_seeds")
    )
