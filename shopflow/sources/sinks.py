"""Result sinks: keyed Parquet tables, managed tables, text folders and JDBC.

Writes that a retry may repeat are keyed: a batch or task writes its own
partition with dynamic partition overwrite, so a second attempt replaces the
first instead of adding to it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.session import new_run_folder
from shopflow.sources.tables import read_written


#: How many partitions a task may write side by side; rows of more partitions are sorted first.
OPEN_FILES = 40


@contextmanager
def fast_files(spark: SparkSession) -> Iterator[None]:
    """Within it, large partitioned tables are written faster.

    Rows go to their partition's file as they come instead of being sorted first, and timestamps are
    plain microseconds, which are also faster to read than Parquet's older format.
    """
    settings = {
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES),
    }
    usual = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)


def write_keyed(df: DataFrame, path: str, keys: Sequence[str], unique: Sequence[str] = ()) -> None:
    """Write ``df`` partitioned by ``keys``, replacing only the partitions it holds.

    For columns in ``unique``, where hardly any value comes twice, Parquet doesn't try to build a dictionary.
    """
    (
        df.write.mode("overwrite")
        .options(**{f"parquet.enable.dictionary#{name}": "false" for name in unique})
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )


def write_per_task(df: DataFrame, tasks: DataFrame, path: str) -> None:
    """Write ``df`` partitioned by ``task_id``, replacing the earlier rows of all ``tasks``, also of those without rows now.

    A partition is replaced only if something is written to it, so each task gets a row with
    its ``task_id`` alone beside its own. :func:`read_per_task` leaves these out.
    """
    rows = df.withColumn("_filled", F.lit(True)).unionByName(tasks.select("task_id").distinct(), allowMissingColumns=True)
    write_keyed(rows.repartition("task_id"), path, ["task_id"])


def read_per_task(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows that :func:`write_per_task` has stored, with the columns of ``schema``."""
    stored = read_written(spark, path, T.StructType([*schema.fields, T.StructField("_filled", T.BooleanType())]))
    return stored.where("_filled").select(*schema.names)


def append_table(df: DataFrame, path: str) -> None:
    """Append ``df`` to a Parquet table; the job commit publishes all files or none."""
    df.write.mode("append").parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_text(lines: DataFrame, path: str, column: str = "value") -> None:
    """Publish one text line per row (the ad-log wire format) to a folder."""
    lines.select(column).write.mode("overwrite").text(path)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append ``df`` to a relational table in one transaction.

    Spark commits a JDBC write per partition, so the rows go through a single
    partition (a result table holds a handful of ranked rows). Errors raise
    and fail the job.
    """
    props = {"isolationLevel": "READ_COMMITTED", **(properties or {})}
    df.coalesce(1).write.jdbc(url=url, table=table, mode="append", properties=props)


def replace_managed_table(spark: SparkSession, df: DataFrame, database: str, name: str) -> None:
    """Replace the rows of managed table ``database.name`` with ``df`` in one catalog step.

    The rows go to a new folder beside the table; once that write has committed, the table
    is pointed at it. So the table exists at every point, and a failed write leaves the old
    rows. The old folder stays for readers that are still in it. Columns that differ from
    the table's raise ``ValueError``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    table = f"`{database}`.`{name}`"
    if not spark.catalog.tableExists(table):
        df.write.format("parquet").saveAsTable(table)
        return
    if spark.table(table).dtypes != df.dtypes:
        raise ValueError(f"{database}.{name} has other columns than the rows to load")
    root = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    folder = f"{root}/{name}__{uuid.uuid4().hex}"
    df.write.parquet(folder)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")


def console_stream(df: DataFrame, rows: int = 10, trigger: dict | None = None):
    """Print each micro-batch's first ``rows`` rows of a streaming DataFrame; returns the query.

    For watching a stream by hand. Its checkpoint goes to a fresh folder under
    the shared checkpoint folder, like every other stream's.
    """
    writer = (
        df.writeStream.format("console")
        .option("numRows", rows)
        .option("truncate", "false")
        .option("checkpointLocation", f"{new_run_folder(df.sparkSession, 'console')}/checkpoint")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
