"""Session profiles: duration and depth of each visit session.

A session is all rows with one ``session_id``; there is no gap rule. The
statistics are min, max and count, so the shuffle carries partial aggregates
and a very long crawler session costs one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.parsing import strict_date, strict_time_ms

DURATION_LABELS = ("visit_less_{limit}", "visit_than_{limit}")
STEP_LABELS = ("step_less_{limit}", "step_than_{limit}")


def session_stats(visits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, session_id, user_id, duration_ms, steps`` per session.

    ``duration_ms`` spans the valid action times (0 with fewer than two);
    invalid times still count as steps. ``user_id`` is the smallest seen.
    """
    ms = strict_time_ms("action_time")
    return (
        visits.groupBy(*by, "session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.coalesce(F.max(ms) - F.min(ms), F.lit(0)).cast("bigint").alias("duration_ms"),
            F.count(F.lit(1)).cast("bigint").alias("steps"),
        )
    )


def session_distribution(
    stats: DataFrame, by: Sequence[str] = (), max_ms: int = 10_000, max_steps: int = 5
) -> DataFrame:
    """Sessions and share per bucket: ``*by, metric, bucket, sessions, share``.

    Each session falls in one duration bucket and one step bucket; a value
    equal to the limit belongs to the lower bucket. Only non-empty buckets
    appear. ``share`` divides by the number of sessions in the ``by`` group.
    """
    low_d, high_d = (label.format(limit=max_ms) for label in DURATION_LABELS)
    low_s, high_s = (label.format(limit=max_steps) for label in STEP_LABELS)
    duration_bucket = F.when(F.col("duration_ms") <= max_ms, F.lit(low_d)).otherwise(F.lit(high_d))
    step_bucket = F.when(F.col("steps") <= max_steps, F.lit(low_s)).otherwise(F.lit(high_s))
    buckets = stats.select(
        *by,
        F.explode(
            F.array(
                F.struct(F.lit("duration").alias("metric"), duration_bucket.alias("bucket")),
                F.struct(F.lit("steps").alias("metric"), step_bucket.alias("bucket")),
            )
        ).alias("b"),
    ).select(*by, "b.metric", "b.bucket")
    counted = buckets.groupBy(*by, "metric", "bucket").agg(F.count(F.lit(1)).alias("sessions"))
    total = F.sum("sessions").over(Window.partitionBy(*by, "metric"))
    return counted.select(
        *by, "metric", "bucket", "sessions", (F.col("sessions") / total).cast("double").alias("share")
    )


def session_duration_quantiles(
    stats: DataFrame, ps: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles of duration and steps: ``p, duration_ms, steps``.

    ``percentile_approx`` keeps a mergeable quantile sketch per task, so the
    whole session table is never sorted; each value returned is one that some
    session has, with rank error at most ``1 / accuracy``.
    """
    probs = F.array(*[F.lit(float(p)) for p in ps])
    sketch = stats.agg(
        F.percentile_approx("duration_ms", probs, accuracy).alias("d"),
        F.percentile_approx("steps", probs, accuracy).alias("s"),
    )
    return sketch.select(
        F.explode(F.arrays_zip(probs.alias("p"), F.col("d").alias("duration_ms"), F.col("s").alias("steps"))).alias("q")
    ).select(
        F.col("q.p").cast("double").alias("p"),
        F.col("q.duration_ms").cast("bigint").alias("duration_ms"),
        F.col("q.steps").cast("bigint").alias("steps"),
    )


def daily_session_depth(visits: DataFrame) -> DataFrame:
    """``day, pages, sessions, share``: sessions per day by the number of distinct pages they viewed.

    A session counts on each day it has rows (by the visit's ``date``, read
    strictly; rows without a valid date are left out), with the distinct
    pages of that day. ``share`` divides by the day's sessions. The distinct
    count runs as a partial aggregate on (day, session, page) before its
    shuffle, so a long session costs one row per page and task.
    """
    day = strict_date("date")
    pages = (
        visits.select(day.alias("day"), "session_id", "page_id")
        .where(F.col("day").isNotNull())
        .groupBy("day", "session_id")
        .agg(F.count_distinct("page_id").cast("bigint").alias("pages"))
    )
    counted = pages.groupBy("day", "pages").agg(F.count(F.lit(1)).cast("bigint").alias("sessions"))
    return counted.select(
        "day",
        "pages",
        "sessions",
        (F.col("sessions") / F.sum("sessions").over(Window.partitionBy("day"))).alias("share"),
    )
