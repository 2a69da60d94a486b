"""Which ads bring payments: each payment is credited to the last ad that its user clicked shortly before.

A user may have a large share of all clicks. So time is cut into days: within a day, a window finds the
last click before each payment; earlier days bring one row each, their last click.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def credited_ads(clicks: DataFrame, payments: DataFrame, days: int = 7) -> DataFrame:
    """``purchase_id, amount_cents, ad_id`` of each payment; the ad is NULL without a click in the ``days`` before.

    A click at the very moment of the payment counts, and so does one exactly ``days`` before. Of clicks at
    the same time, the one with the largest ``log_id`` is the last. ``clicks`` names users as text.
    """
    paid = payments.select(
        F.col("user_id").cast("string").alias("user_id"), F.unix_micros("action_ts").alias("at"), F.lit(None).cast("bigint").alias("log_id"),
        F.lit(None).cast("string").alias("ad_id"), "purchase_id", "amount_cents",
    )
    clicked = clicks.join(paid.select("user_id").distinct(), "user_id", "left_semi").select(
        "user_id", F.unix_micros("ts").alias("at"), "log_id", "ad_id", F.lit(None).cast("bigint").alias("purchase_id"), F.lit(None).cast("bigint").alias("amount_cents")
    )
    click = F.when(F.col("log_id").isNotNull(), F.struct("at", "log_id", "ad_id"))
    events = clicked.union(paid).select("*", click.alias("click"), F.floor(F.col("at") / 86_400_000_000).alias("day"))
    in_day = Window.partitionBy("user_id", "day").orderBy("at", F.asc_nulls_last("log_id"))
    placed = events.withColumn("latest", F.last("click", ignorenulls=True).over(in_day))
    last = events.groupBy("user_id", "day").agg(F.max("click").alias("click"))
    before = F.last("click", ignorenulls=True).over(Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    carried = last.select("user_id", "day", before.alias("before"))
    latest = F.coalesce("latest", "before")
    near = latest["at"] >= F.col("at") - days * 86_400_000_000
    return placed.where("purchase_id IS NOT NULL").join(carried, ["user_id", "day"]).select(
        "purchase_id", "amount_cents", F.when(near, latest["ad_id"]).alias("ad_id")
    )


def ad_credits(clicks: DataFrame, payments: DataFrame, days: int = 7) -> DataFrame:
    """``ad_id, clicks, payments, amount_cents`` of each clicked ad; the row without an ad holds the payments credited to none."""
    counts = clicks.groupBy("ad_id").agg(F.count("*").alias("clicks"), F.lit(0).cast("bigint").alias("payments"), F.lit(0).cast("bigint").alias("amount_cents"))
    credits = credited_ads(clicks, payments, days).groupBy("ad_id").agg(
        F.lit(0).cast("bigint").alias("clicks"), F.count("*").alias("payments"), F.coalesce(F.sum("amount_cents"), F.lit(0)).alias("amount_cents")
    )
    nobody = clicks.sparkSession.range(1).selectExpr("CAST(NULL AS string) AS ad_id", "0L AS clicks", "0L AS payments", "0L AS amount_cents")
    rows = counts.union(credits).union(nobody).groupBy("ad_id")
    return rows.agg(*[F.sum(x).alias(x) for x in ("clicks", "payments", "amount_cents")])
