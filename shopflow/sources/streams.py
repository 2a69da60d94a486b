"""Live stream sources and sinks for the ad log and the token lines.

The streaming jobs take any streaming DataFrame with the declared columns.
These helpers build one from a Kafka topic (message value as the ad-log
line, the broker timestamp as arrival time) or from a text socket, and
publish formatted lines back to a Kafka topic. The Kafka connector must be
on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_messages(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """``log_id, arrival_ts, value`` from a Kafka topic; offsets are kept in the query checkpoint.

    ``log_id`` is derived from the partition and offset, which identify a
    message uniquely within the topic. ``max_offsets_per_trigger`` bounds a
    micro-batch, and with it the rows one key can bring to a stateful step,
    when the stream catches up on a backlog.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select(
        (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("log_id"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("value"),
    )


def random_id() -> Column:
    """Ids for the rows of a stream that have none. Spark can't number a stream's rows; 64 random bits don't repeat in practice."""
    return F.xxhash64(F.expr("uuid()"))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """``line_id, arrival_ts, value`` from a text socket, for demos; not fault tolerant."""
    raw = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return raw.select(
        random_id().alias("line_id"),
        F.current_timestamp().alias("arrival_ts"),
        F.col("value"),
    )


def publish_kafka(lines: DataFrame, servers: str, topic: str) -> None:
    """Write the ``value`` column of ``lines`` as unkeyed messages to a Kafka topic."""
    (
        lines.select(F.col("value").cast("string"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
