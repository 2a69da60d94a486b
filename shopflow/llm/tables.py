"""Reading the text tables and keeping intermediate results between jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from shopflow.session import new_run_folder


def read(spark: SparkSession, data_dir: str, name: str, *columns: str | Column) -> DataFrame:
    """The named columns of ``<data_dir>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").select(*columns)


def keep(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs its running tasks only, and nothing upstream runs twice.
    """
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
