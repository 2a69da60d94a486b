"""Which ad clicks an advertiser pays for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _billable(times: Column, pause_ms: int) -> Column:
    """Of ascending times, the first, and each one at least a pause after the last one taken."""
    none = F.array().cast("array<bigint>")

    def take(taken: Column, time: Column) -> Column:
        return F.when((F.size(taken) == 0) | (time - F.try_element_at(taken, F.lit(-1)) >= pause_ms), F.concat(taken, F.array(time))).otherwise(taken)

    return F.aggregate(times, none, take)


def billable_ad_clicks(clicks: DataFrame, pause_seconds: int = 30) -> DataFrame:
    """``day, ad_id, clicks, resent, repeated, billable`` over clicks that the blacklist has admitted.

    Clicks equal in everything but their message id are one click sent again. Of one user's clicks on one ad, each
    is billable that comes at least a pause after the last billable one. A click that follows a pause
    without any click is always billable, so clicks are cut into runs there, and only within a run is one
    taken after the other. The blacklist bounds how often one user can click one ad in a day.
    """
    pause_ms = pause_seconds * 1000
    own = ["user_id", "ad_id"]
    sent = clicks.select(*own, "area", "city", F.unix_millis("ts").alias("ms")).repartition(*own)
    once = sent.groupBy(*own, "ms", "area", "city").agg(F.count("*").alias("clicks"))
    at = once.groupBy(*own, "ms").agg(F.sum("clicks").alias("clicks"), F.count("*").alias("left"))
    in_order = Window.partitionBy(*own).orderBy("ms")
    after_pause = F.col("ms") - F.lag("ms").over(in_order) >= pause_ms
    marked = at.withColumn("begins", F.coalesce(after_pause, F.lit(True)).cast("int"))
    runs = marked.withColumn("run", F.sum("begins").over(in_order)).groupBy(*own, "run").agg(
        F.sort_array(F.collect_list(F.struct("ms", "clicks", "left"))).alias("at")
    )

    def row(ms: Column, clicks: Column, left: Column, billable: int) -> Column:
        return F.struct(F.to_date(F.timestamp_millis(ms)).alias("day"), clicks.alias("clicks"), left.alias("left"), F.lit(billable).alias("billable"))

    none = F.lit(0).cast("bigint")
    all_clicks = F.transform("at", lambda x: row(x["ms"], x["clicks"], x["left"], 0))
    paid = F.transform(_billable(F.col("at.ms"), pause_ms), lambda ms: row(ms, none, none, 1))
    rows = runs.select("ad_id", F.explode(F.concat(all_clicks, paid)).alias("x")).select("ad_id", "x.*")
    return rows.groupBy("day", "ad_id").agg(
        F.sum("clicks").alias("clicks"),
        (F.sum("clicks") - F.sum("left")).alias("resent"),
        (F.sum("left") - F.sum("billable")).alias("repeated"),
        F.sum("billable").alias("billable"),
    )
