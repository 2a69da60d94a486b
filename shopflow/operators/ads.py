"""Ad-click log: parsing, blacklist filtering, daily counts, top ads and trends.

A message is ``<epoch ms> <area> <city> <user id> <ad id>`` joined by single
spaces. Times are epoch milliseconds; days and minutes are derived by integer
arithmetic on them, so results are UTC whatever the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.payloads import pairs_payload
from shopflow.schemas import AD_CLICK_COLUMNS

MAX_EPOCH_MS = 253_402_300_799_999  # 9999-12-31 23:59:59.999 UTC
EPOCH_MS_PATTERN = r"^[0-9]{1,15}\z"
#: A time, and the spaces before four more fields.
ACCEPTED_PATTERN = r"^[0-9]{1,15} [^ ]*+ [^ ]*+ [^ ]*+ "
MS_PER_DAY = 86_400_000
MS_PER_MINUTE = 60_000
DEFAULT_THRESHOLD = 1000


def _fields(value: Column) -> Column:
    return F.split(value, " ", -1)


def _epoch_ms(value: Column) -> Column:
    return F.substring_index(value, " ", 1).try_cast("bigint")


def _accepted(value: Column) -> Column:
    """Whether a message parses, told from its text without cutting it into fields; never NULL."""
    return F.coalesce(value.rlike(ACCEPTED_PATTERN) & (_epoch_ms(value) <= F.lit(MAX_EPOCH_MS)), F.lit(False))


def classify_ad_log(log: DataFrame) -> DataFrame:
    """Every message with its parsed fields and a ``reason`` (NULL when accepted).

    Columns: ``log_id, value, reason`` plus the click columns. A message needs
    at least five fields and a first field of 1 to 15 ASCII digits no larger
    than the last millisecond of year 9999. Fields after the fifth are ignored.
    """
    extra = [c for c in ("arrival_ts",) if c in log.columns]
    # the message is cut and its time read in steps of their own, so that neither is done again for each column
    cut = log.select("log_id", *extra, "value", _fields(F.col("value")).alias("_fields"))
    first = F.get("_fields", F.lit(0))
    timed = cut.withColumn("_ms", F.when(first.rlike(EPOCH_MS_PATTERN), first.try_cast("bigint")))
    good_time = F.col("_ms") <= F.lit(MAX_EPOCH_MS)
    reason = (
        F.when(F.size("_fields") < 5, F.lit("too_few_fields"))
        .when(~F.coalesce(good_time, F.lit(False)), F.lit("bad_time"))
    )
    judged = timed.withColumn("reason", reason)
    accepted = F.col("reason").isNull()
    ms_ok = F.when(accepted, F.col("_ms"))
    return judged.select(
        "log_id",
        *extra,
        "value",
        "reason",
        F.timestamp_millis(ms_ok).alias("ts"),
        F.date_from_unix_date(F.floor(ms_ok / MS_PER_DAY).cast("int")).alias("day"),
        *[F.when(accepted, F.get("_fields", F.lit(i))).alias(c) for i, c in enumerate(("area", "city", "user_id", "ad_id"), 1)],
    )


def parse_ad_log(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted messages as clicks: ``log_id, ts, day, area, city, user_id, ad_id`` (+ ``keep``).

    Spark moves a filter on parsed fields below the parsing, and so parses twice. Messages are therefore chosen by their text.
    """
    timed = log.where(_accepted(F.col("value"))).select(
        "log_id", *keep, _epoch_ms(F.col("value")).alias("_ms"), _fields(F.col("value")).alias("_fields")
    )
    return timed.select(
        "log_id",
        F.timestamp_millis("_ms").alias("ts"),
        F.date_from_unix_date(F.floor(F.col("_ms") / MS_PER_DAY).cast("int")).alias("day"),
        *[F.get("_fields", F.lit(i)).alias(c) for i, c in enumerate(("area", "city", "user_id", "ad_id"), 1)],
        *keep,
    )


def rejected_ad_lines(log: DataFrame) -> DataFrame:
    """Messages that do not parse: ``log_id, value, reason`` (``too_few_fields`` or ``bad_time``)."""
    return classify_ad_log(log.where(~_accepted(F.col("value")))).select("log_id", "value", "reason")


def format_ad_log(clicks: DataFrame) -> DataFrame:
    """Clicks rendered back to message text: ``log_id, value``."""
    value = F.concat_ws(
        " ",
        F.unix_millis(F.col("ts")).cast("string"),
        F.col("area"),
        F.col("city"),
        F.col("user_id"),
        F.col("ad_id"),
    )
    return clicks.select("log_id", value.alias("value"))


def banned_users(blacklist: DataFrame) -> DataFrame:
    """Distinct banned user ids."""
    return blacklist.select("user_id").distinct()


def drop_blacklisted(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Clicks of users not on the blacklist (exact text match, every ad and day)."""
    return clicks.join(banned_users(blacklist), "user_id", "left_anti").select(*clicks.columns)


def daily_user_ad_clicks(clicks: DataFrame) -> DataFrame:
    """``day, ad_id, user_id, clicks``: the counter the blacklist is built on."""
    return clicks.groupBy("day", "ad_id", "user_id").agg(F.count(F.lit(1)).alias("clicks"))


def offender_detail(counts: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Rows of the daily user-ad counter that reach ``threshold`` (inclusive)."""
    return counts.where(F.col("clicks") >= F.lit(int(threshold)))


def find_offenders(counts: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Distinct users with some (day, ad) count at or above ``threshold``."""
    return offender_detail(counts, threshold).select("user_id").distinct()


def daily_city_ad_clicks(clicks: DataFrame) -> DataFrame:
    """``day, area, city, ad_id, clicks``; text groups exactly as stored."""
    return clicks.groupBy("day", "area", "city", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


def daily_area_ad_clicks(clicks: DataFrame) -> DataFrame:
    """``day, area, ad_id, clicks``."""
    return clicks.groupBy("day", "area", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


def top_area_ads(area_counts: DataFrame, k: int = 3) -> DataFrame:
    """``day, area, ad_id, clicks, rank``: the ``k`` most clicked ads per day and area.

    Ties go to the smaller ad id in binary text order. ``row_number() <= k``
    is planned as a group limit before the shuffle.
    """
    w = Window.partitionBy("day", "area").orderBy(F.desc("clicks"), F.asc("ad_id"))
    return (
        area_counts.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= k)
        .select("day", "area", "ad_id", "clicks", "rank")
    )


def top_area_ads_json(top: DataFrame) -> DataFrame:
    """``day, area, payload`` with payload like ``[{"17":40},{"3":22}]`` in rank order."""
    return top.groupBy("day", "area").agg(
        pairs_payload(F.col("rank"), F.col("ad_id"), F.col("clicks")).alias("payload")
    )


def minute_of(ts: Column) -> Column:
    """``ts`` truncated to the whole UTC minute."""
    return F.timestamp_millis(F.floor(F.unix_millis(ts) / MS_PER_MINUTE) * MS_PER_MINUTE)


def clock_label(ts: Column) -> Column:
    """``HH:mm`` of ``ts`` in UTC."""
    minute_of_day = F.pmod(F.floor(F.unix_millis(ts) / MS_PER_MINUTE), F.lit(1440))
    return F.format_string("%02d:%02d", (minute_of_day / 60).cast("int"), (minute_of_day % 60).cast("int"))


def ad_minute_clicks(clicks: DataFrame) -> DataFrame:
    """``ad_id, minute, clicks`` per ad and minute of event time; empty minutes absent."""
    return clicks.groupBy("ad_id", minute_of(F.col("ts")).alias("minute")).agg(
        F.count(F.lit(1)).alias("clicks")
    )


def ad_trend(
    minute_counts: DataFrame, as_of: dt.datetime | Column | None = None, minutes: int = 60
) -> DataFrame:
    """Rows of ``minute_counts`` in the ``minutes`` whole minutes ending with the minute of ``as_of``.

    By default ``as_of`` is the latest click, whose minute is the latest minute
    present; it is computed once as a scalar subquery.
    """
    if as_of is None:
        last = minute_counts.select(F.max("minute")).scalar()
    else:
        last = minute_of(as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp"))
    first = last - F.expr(f"INTERVAL {minutes - 1} MINUTES")
    return minute_counts.where((F.col("minute") >= first) & (F.col("minute") <= last)).select(
        "ad_id", "minute", "clicks"
    )


def ad_trend_json(trend: DataFrame) -> DataFrame:
    """``ad_id, payload`` like ``[{"23:59":3},{"00:00":5}]``, ordered by full minute."""
    return trend.groupBy("ad_id").agg(
        pairs_payload(F.col("minute"), clock_label(F.col("minute")), F.col("clicks")).alias("payload")
    )
