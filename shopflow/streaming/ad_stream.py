"""The ad-click stream: parse, blacklist, count and publish, one micro-batch at a time.

A Structured Streaming query reads raw messages (``log_id, arrival_ts,
value``) and hands each micro-batch to :meth:`AdStream.process_batch`, which

1. writes the messages that do not parse to the quarantine table;
2. writes the clicks of users whom no earlier micro-batch banned. All that
   follows is found from these stored clicks, so messages are not parsed again;
3. runs the blacklist loop over the arrival batches (5 seconds each) inside the
   micro-batch, with the user-ad counts admitted so far;
4. writes the new bans, the count increments, the city-ad increments and the
   ad-minute increments of the admitted clicks under the micro-batch id;
5. rewrites the city totals and the top three ads of the days it touched,
   and the hourly trend of the latest hour.

The few stored clicks that follow a ban made in their own micro-batch are left
out whenever the table is read (:meth:`AdStream.admitted_rows`), which spares writing it twice.

A stream maintains only the reports that it is asked for. If others may edit the
blacklist while it runs, it reads their edits afresh for every micro-batch
(:mod:`shopflow.operators.live_blacklist`).

Every table is written with dynamic partition overwrite of its
``batch_id`` partition, and every read of earlier state takes only
``batch_id < N``. A replayed micro-batch therefore replaces its own first
attempt and never sees it, so a restart from the checkpoint neither loses
nor double-counts a batch.

The count increments are also partitioned by day (of the click, or of the
minute) and by group of micro-batches, and finished groups are rolled up
per day. A micro-batch reads only the days its own clicks fall on (for the
trend, the days of the hour before its latest click), as rollups of
finished groups plus the increments of its own group, so the work per
micro-batch does not grow with the stream's age. A ban records the arrival batch that tripped it,
so an arrival batch split over two micro-batches is still treated as one.
Micro-batches are expected in arrival order, as a log delivers them.

Keyed tables (city totals, top ads per day and area, the trend) are version
logs: each micro-batch writes the new rows of the keys it touched, and the
current table is, per key scope, the rows of the latest version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shopflow.operators import ads
from shopflow.operators.blacklist import (
    BATCH_SECONDS,
    USER_AD,
    admitted_clicks,
    arrival_batch,
    ban_batches,
    batch_start,
    blacklist_table,
    busy_users,
    city_ad_deltas,
    initial_bans,
    new_bans_of,
    open_clicks,
    reaching,
    user_ad_totals,
)
from shopflow.operators.live_blacklist import ban_events, edit_events, listed_users, open_batches
from shopflow.schemas import AD_CLICK_COLUMNS
from shopflow.session import checkpoint_dir
from shopflow.sources import sinks
from shopflow.sources.tables import read_written

_CLICK = "log_id bigint, ts timestamp, day date, area string, city string, user_id string, ad_id string"
_TAGS = "day date, batch_group bigint, batch_id bigint"

#: The columns of each table that the stream writes.
SCHEMAS = {
    "admitted": f"{_CLICK}, arrival_ts timestamp, batch bigint, batch_id bigint",
    "quarantine": "log_id bigint, value string, reason string, batch_id bigint",
    # cuts: whether clicks stored by the same micro-batch may follow the ban
    "bans": "user_id string, ban_batch bigint, banned_at timestamp, cuts boolean, batch_id bigint",
    "user_ad_counts": f"ad_id string, user_id string, clicks bigint, {_TAGS}",
    "city_deltas": f"batch_start timestamp, area string, city string, ad_id string, clicks bigint, {_TAGS}",
    "city_totals": "day date, area string, city string, ad_id string, clicks bigint, batch_id bigint",
    "top_area_ads": "day date, area string, payload string, batch_id bigint",
    "ad_trend": "ad_id string, payload string, batch_id bigint",
}

#: Reports kept beside the admitted clicks, the bans and the counts behind them.
REPORTS = ("city_deltas", "city_totals", "top_area_ads", "ad_trend")


@dataclass(frozen=True)
class AdStreamTables:
    """Folder layout of one ad stream's checkpoint and output tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"


def _alternatives(values) -> str:
    return "{" + ",".join(sorted(str(v) for v in values)) + "}"


def read_glob(spark: SparkSession, path: str, pattern: str) -> DataFrame | None:
    """Rows of the partition folders of ``path`` matching ``pattern``, or None if none match.

    Only the matching folders are listed, not the whole history of the table.
    ``day`` is read back as a date.
    """
    try:
        df = spark.read.option("basePath", path).parquet(f"{path}/{pattern}")
    except AnalysisException:
        return None
    return df.withColumn("day", F.col("day").cast("date"))


# count increments rolled up per group of micro-batches: table -> the columns they are summed by
ROLLUP_KEYS = {
    "user_ad_counts": ["day", "ad_id", "user_id"],
    "city_deltas": ["day", "area", "city", "ad_id"],
    "minute_deltas": ["day", "ad_id", "minute"],
}


def latest_versions(df: DataFrame, scope: list[str]) -> DataFrame:
    """Rows of the latest ``batch_id`` within each ``scope`` (the whole table if empty).

    The latest id per scope is a partial aggregate (one row per scope value),
    and the rows are kept by a semi join against it, so no task holds all
    versions of one scope value.
    """
    latest = df.groupBy(*scope).agg(F.max("batch_id").alias("batch_id"))
    return df.join(latest, [*scope, "batch_id"], "left_semi").drop("batch_id")


class AdStream:
    """Runs the ad stream into the tables of ``AdStreamTables(root)``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        blacklist: DataFrame,
        threshold: int = ads.DEFAULT_THRESHOLD,
        batch_seconds: int = BATCH_SECONDS,
        trend_minutes: int = 60,
        top_k: int = 3,
        rollup_batches: int = 720,
        reports: Collection[str] = REPORTS,
        changes: Callable[[], DataFrame] | None = None,
    ):
        """``changes`` reads the edits that others have made to the blacklist so far (``change_id, change_ts, user_id, action``)."""
        self.spark = spark
        checkpoint_dir(spark)
        self.tables = AdStreamTables(root)
        self.rollup_batches = rollup_batches
        self.blacklist = blacklist
        self.threshold = threshold
        self.batch_seconds = batch_seconds
        self.trend_minutes = trend_minutes
        self.top_k = top_k
        self.reports = reports
        self.changes = changes
        # epoch ms of the latest admitted minute so far; read from the tables
        # once per run, then carried from micro-batch to micro-batch
        self._latest_ms: int | None = None

    # -- count history ---------------------------------------------------------
    #
    # Count increments are partitioned by day, batch group (``batch_id //
    # rollup_batches``) and batch id. The first micro-batch of each group sums
    # the previous group's increments per day into one rollup partition, so a
    # micro-batch reads, for each day it needs, the rollups of the finished
    # groups and the increments of its own group only: at most a day's groups
    # plus ``rollup_batches`` folders, however long the stream has run. Nothing
    # is deleted; the increments stay as the change log. Keep
    # ``rollup_batches`` fixed for a set of tables, as the checkpoint is.

    def _group(self, batch_id: int) -> int:
        return batch_id // self.rollup_batches

    def _roll_up(self, batch_id: int) -> None:
        """At the first micro-batch of a group, sum the previous group's increments per day."""
        if batch_id == 0 or batch_id % self.rollup_batches:
            return
        done = self._group(batch_id) - 1
        for table, keys in ROLLUP_KEYS.items():
            deltas = read_glob(self.spark, self.tables.path(table), f"day=*/batch_group={done}")
            if deltas is None:
                continue
            summed = deltas.groupBy(*keys).agg(F.sum("clicks").cast("bigint").alias("clicks"))
            sinks.write_keyed(
                summed.withColumn("batch_group", F.lit(done).cast("bigint")),
                self.tables.path(f"{table}_rollup"),
                ["day", "batch_group"],
            )

    def history(self, table: str, days, batch_id: int, include_current: bool) -> DataFrame | None:
        """Count increments of ``table`` on ``days`` up to micro-batch ``batch_id``.

        Rows of the ``ROLLUP_KEYS`` columns and ``clicks``, to be summed by the
        caller; ``include_current`` takes micro-batch ``batch_id`` itself too.
        """
        if not days:
            return None
        keys = [*ROLLUP_KEYS[table], "clicks"]
        group = self._group(batch_id)
        on_days = f"day={_alternatives(d.isoformat() for d in days)}"
        parts = []
        rolled = read_glob(self.spark, self.tables.path(f"{table}_rollup"), f"{on_days}/batch_group=*")
        if rolled is not None:
            parts.append(rolled.where(F.col("batch_group") < group).select(*keys))
        current = read_glob(self.spark, self.tables.path(table), f"{on_days}/batch_group={group}")
        if current is not None:
            upto = F.col("batch_id") <= batch_id if include_current else F.col("batch_id") < batch_id
            parts.append(current.where(upto).select(*keys))
        if not parts:
            return None
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def _latest_minute_ms(self, batch_id: int) -> int | None:
        """Epoch ms of the latest minute admitted before micro-batch ``batch_id``."""
        if self._latest_ms is None:
            minute_ms = F.max(F.unix_millis(F.col("minute")))
            found = []
            rolled = read_glob(self.spark, self.tables.path("minute_deltas_rollup"), "day=*/batch_group=*")
            if rolled is not None:
                found.append(rolled.where(F.col("batch_group") < self._group(batch_id)).agg(minute_ms).first()[0])
            current = read_glob(
                self.spark, self.tables.path("minute_deltas"), f"day=*/batch_group={self._group(batch_id)}"
            )
            if current is not None:
                found.append(current.where(F.col("batch_id") < batch_id).agg(minute_ms).first()[0])
            found = [v for v in found if v is not None]
            return max(found) if found else None
        return self._latest_ms

    # -- the micro-batch -------------------------------------------------------

    def process_batch(self, messages: DataFrame, batch_id: int) -> None:
        self._roll_up(batch_id)
        kept = []

        def keep(df: DataFrame) -> DataFrame:
            """``df``, computed once. As its size is then known, Spark sends it to the clicks if it is small, and not the clicks to it."""
            few = df.coalesce(self.spark.sparkContext.defaultParallelism).persist()
            kept.append(few)
            few.count()
            return few

        try:
            tag, _ = self._tags(batch_id)
            sinks.write_keyed(ads.rejected_ad_lines(messages).select("*", tag), self.tables.path("quarantine"), ["batch_id"])
            batch = arrival_batch(F.col("arrival_ts"), self.batch_seconds)
            clicks = ads.parse_ad_log(messages, ("arrival_ts",)).withColumn("batch", batch)

            bans = keep(self._bans(batch_id))
            if self.changes is None:
                candidates = stored = self._write_clicks(open_clicks(clicks, bans), batch_id)
                walked = None
            else:
                edits = keep(edit_events(self.changes(), self.batch_seconds))
                edited = edits.select("user_id").distinct()
                theirs = keep(clicks.join(edited, "user_id", "left_semi"))
                events = edits.unionByName(ban_events(bans.join(edited, "user_id", "left_semi")))
                before = self.history("user_ad_counts", self._days(theirs), batch_id, include_current=False)
                if before is not None:
                    before = before.join(edited, "user_id", "left_semi").groupBy(*USER_AD).agg(F.sum("clicks").alias("clicks"))
                walked = keep(open_batches(theirs, events, before, self.threshold))
                others = open_clicks(clicks.join(edited, "user_id", "left_anti"), bans)
                admitted = theirs.join(walked.drop("banned"), ["user_id", "batch"], "left_semi")
                stored = self._write_clicks(others.unionByName(admitted), batch_id)
                candidates = stored.join(edited, "user_id", "left_anti")

            prior = self.history("user_ad_counts", self._days(candidates), batch_id, include_current=False)
            # only users with many clicks can be banned, so only theirs are counted by day and ad
            busy = keep(busy_users(candidates, prior, self.threshold))
            often = keep(candidates.join(busy, "user_id", "left_semi").select(*USER_AD, "batch"))
            often_before = None if prior is None else prior.join(busy, "user_id", "left_semi")
            reached = reaching(user_ad_totals(often, often_before), self.threshold)
            new_bans = new_bans_of(ban_batches(often, reached, self.threshold), bans)
            # read back, as Spark drops what it keeps from a table once that table is written to
            admitted = admitted_clicks(stored, self._write_bans(new_bans, walked, batch_id))
            self._write_reports(admitted, batch_id)
            self._write_counts(admitted, batch_id)
        finally:
            for df in kept:
                df.unpersist()

    def _table(self, name: str) -> DataFrame:
        return read_written(self.spark, self.tables.path(name), SCHEMAS[name])

    def _bans(self, batch_id: int | None = None) -> DataFrame:
        """``user_id, ban_batch`` of the stored blacklist and of the bans made before micro-batch ``batch_id``."""
        own = self._table("bans")
        own = own if batch_id is None else own.where(F.col("batch_id") < batch_id)
        return initial_bans(self.blacklist).unionByName(own.select("user_id", "ban_batch"))

    @staticmethod
    def _days(clicks: DataFrame) -> list[dt.date]:
        """The days of a micro-batch's clicks: a handful of values."""
        return [row.day for row in clicks.select("day").distinct().collect()]

    def _write_clicks(self, clicks: DataFrame, batch_id: int) -> DataFrame:
        """Write the clicks of users without a ban; returns them as stored, so that no later step parses messages."""
        path, (tag, _) = self.tables.path("admitted"), self._tags(batch_id)
        rows = clicks.select(*AD_CLICK_COLUMNS, "arrival_ts", "batch", tag)
        with sinks.fast_files(rows.sparkSession):
            sinks.write_keyed(rows, path, ["batch_id"], unique=["log_id", "ts", "arrival_ts", "user_id", "batch"])
        return read_written(self.spark, f"{path}/batch_id={batch_id}", SCHEMAS["admitted"]).drop("batch_id")

    def _write_bans(self, new_bans: DataFrame, walked: DataFrame | None, batch_id: int) -> DataFrame:
        """Write the bans; returns ``user_id, ban_batch`` of those that may cut clicks already stored.

        These are the bans of users without edits. For the others, only admitted clicks were stored.
        """
        tag, _ = self._tags(batch_id)
        rows = new_bans.select("user_id", "ban_batch", F.lit(True).alias("cuts"))
        if walked is not None:
            rows = rows.union(walked.where("banned").select("user_id", "batch", F.lit(False)))
        banned_at = batch_start(F.col("ban_batch") + 1, self.batch_seconds).alias("banned_at")
        path = self.tables.path("bans")
        sinks.write_keyed(rows.select("user_id", "ban_batch", banned_at, "cuts", tag), path, ["batch_id"])
        return read_written(self.spark, f"{path}/batch_id={batch_id}", SCHEMAS["bans"]).where("cuts").select("user_id", "ban_batch")

    def _write_counts(self, admitted: DataFrame, batch_id: int) -> None:
        tag, group = self._tags(batch_id)
        # each task writes a file for each day, so there are no more tasks than can run at once
        counts = ads.daily_user_ad_clicks(admitted).coalesce(self.spark.sparkContext.defaultParallelism)
        with sinks.fast_files(counts.sparkSession):
            sinks.write_keyed(
                counts.select("*", group, tag), self.tables.path("user_ad_counts"), ["day", "batch_group", "batch_id"], unique=["user_id"]
            )

    def _tags(self, batch_id: int) -> tuple[Column, Column]:
        return F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(self._group(batch_id)).cast("bigint").alias("batch_group")

    def _write_reports(self, admitted: DataFrame, batch_id: int) -> None:
        if not self.reports:
            return
        tag, group = self._tags(batch_id)
        # one small aggregate: the admitted days and this batch's latest minute
        days, last_ms = admitted.agg(F.collect_set("day"), F.max(F.unix_millis(ads.minute_of(F.col("ts"))))).first()
        if not days:
            return
        if {"city_deltas", "city_totals", "top_area_ads"} & set(self.reports):
            if "city_deltas" in self.reports:
                deltas = city_ad_deltas(admitted, self.batch_seconds)
            else:  # totals need no more than one increment for each day
                deltas = ads.daily_city_ad_clicks(admitted).withColumn("batch_start", F.lit(None).cast("timestamp"))
            deltas = deltas.coalesce(self.spark.sparkContext.defaultParallelism)
            with sinks.fast_files(deltas.sparkSession):
                sinks.write_keyed(
                    deltas.select("*", group, tag), self.tables.path("city_deltas"), ["day", "batch_group", "batch_id"]
                )
        if {"city_totals", "top_area_ads"} & set(self.reports):
            self._write_totals(days, tag, batch_id)
        if "ad_trend" in self.reports:
            self._write_trend(admitted, last_ms, batch_id)

    def _write_totals(self, days: list[dt.date], tag: Column, batch_id: int) -> None:
        t = self.tables
        city = self.history("city_deltas", days, batch_id, include_current=True)
        totals = (
            city.groupBy("day", "area", "city", "ad_id").agg(F.sum("clicks").cast("bigint").alias("clicks")).persist()
        )
        try:
            if "city_totals" in self.reports:
                sinks.write_keyed(totals.select("*", tag), t.path("city_totals"), ["batch_id"])
            if "top_area_ads" not in self.reports:
                return
            area = totals.groupBy("day", "area", "ad_id").agg(F.sum("clicks").cast("bigint").alias("clicks"))
            top = ads.top_area_ads_json(ads.top_area_ads(area, self.top_k))
            sinks.write_keyed(top.select("*", tag), t.path("top_area_ads"), ["batch_id"])
        finally:
            totals.unpersist()

    def _write_trend(self, admitted: DataFrame, last_ms: int, batch_id: int) -> None:
        tag, group = self._tags(batch_id)
        # the trend ends at the latest admitted minute of the whole stream, which
        # may lie on a later day than this batch's clicks; only its hour is read
        earlier = self._latest_minute_ms(batch_id)
        as_of_ms = last_ms if earlier is None else max(earlier, last_ms)
        since_ms = as_of_ms - (self.trend_minutes - 1) * ads.MS_PER_MINUTE
        first_day, last_day = (dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).date() for ms in (since_ms, as_of_ms))
        # the trend only moves forward, so older clicks can't enter it later either
        minute_counts = ads.ad_minute_clicks(admitted.where(F.unix_millis("ts") >= F.lit(since_ms)))
        sinks.write_keyed(
            minute_counts.withColumn("day", F.to_date("minute")).select("*", group, tag),
            self.tables.path("minute_deltas"),
            ["day", "batch_group", "batch_id"],
        )
        trend_days = [first_day + dt.timedelta(days=i) for i in range((last_day - first_day).days + 1)]
        minutes = self.history("minute_deltas", trend_days, batch_id, include_current=True).where(
            F.unix_millis(F.col("minute")) >= F.lit(since_ms)
        )
        per_minute = minutes.groupBy("ad_id", "minute").agg(F.sum("clicks").cast("bigint").alias("clicks"))
        trend = ads.ad_trend_json(ads.ad_trend(per_minute, None, self.trend_minutes))
        sinks.write_keyed(trend.select("*", tag), self.tables.path("ad_trend"), ["batch_id"])
        self._latest_ms = as_of_ms

    # -- running ---------------------------------------------------------------

    def start(self, messages: DataFrame, trigger: dict | None = None):
        """Start the streaming query over ``messages``; returns the ``StreamingQuery``.

        ``trigger`` defaults to a 5-second processing-time trigger; pass
        ``{"availableNow": True}`` to consume what is there and stop.
        """
        writer = (
            messages.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.tables.checkpoint)
            .trigger(**(trigger or {"processingTime": f"{self.batch_seconds} seconds"}))
        )
        return writer.start()

    # -- current tables -----------------------------------------------------------

    def admitted_rows(self, stored: DataFrame | None = None) -> DataFrame:
        """The admitted clicks with the columns of ``SCHEMAS["admitted"]``.

        ``stored`` may be a stream over the table of clicks, once this stream has ended.
        """
        stored = self._table("admitted") if stored is None else stored
        cuts = self._table("bans").where("cuts").select("user_id", "batch_id", "ban_batch")
        return admitted_clicks(stored, cuts, ["user_id", "batch_id"])

    def admitted_clicks(self) -> DataFrame:
        return self.admitted_rows().select(*AD_CLICK_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self._table("quarantine").select("log_id", "value", "reason")

    def blacklist_now(self) -> DataFrame:
        """``user_id, banned_at`` of a stream whose blacklist nobody else edits."""
        return blacklist_table(self.blacklist, self._table("bans").select("user_id", "ban_batch"), self.batch_seconds)

    def listed_now(self) -> DataFrame:
        """``user_id`` of the users on the blacklist, after all edits made so far."""
        events = ban_events(self._bans())
        return listed_users(events.unionByName(edit_events(self.changes(), self.batch_seconds)) if self.changes else events)

    def user_ad_counts(self) -> DataFrame:
        return self._table("user_ad_counts").groupBy("day", "ad_id", "user_id").agg(F.sum("clicks").alias("clicks"))

    def city_ad_deltas(self) -> DataFrame:
        """Increments per arrival batch, of a stream that keeps the report ``city_deltas``."""
        return self._table("city_deltas").select("batch_start", "day", "area", "city", "ad_id", "clicks")

    def city_ad_totals(self) -> DataFrame:
        return latest_versions(self._table("city_totals"), ["day"]).select("day", "area", "city", "ad_id", "clicks")

    def top_area_ads(self) -> DataFrame:
        return latest_versions(self._table("top_area_ads"), ["day"]).select("day", "area", "payload")

    def ad_trend(self) -> DataFrame:
        return latest_versions(self._table("ad_trend"), []).select("ad_id", "payload")
