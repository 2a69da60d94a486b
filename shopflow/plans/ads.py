"""Ad-click jobs over the whole stored log: ``job(spark, data_dir, ...) -> DataFrame``.

These are the batch forms of the ad reports; the streaming forms, which
apply the blacklist batch by batch, live in :mod:`shopflow.streaming`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import ads
from shopflow.session import new_run_folder, use_utc
from shopflow.sources import sinks
from shopflow.sources.tables import read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "ad_log")


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.parse_ad_log(_log(spark, data_dir))


def parse_ad_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted ad-log messages as typed clicks."""
    return _clicks(spark, data_dir)


def rejected_ad_lines(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Messages that do not parse, written to a quarantine table with their reason."""
    path = quarantine_path or f"{new_run_folder(spark, 'rejected_ad_lines')}/quarantine"
    sinks.write_table(ads.rejected_ad_lines(_log(spark, data_dir)), path)
    return spark.read.parquet(path)


def format_ad_log(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Parsed clicks rendered back to message text, published as text lines to a folder."""
    lines = ads.format_ad_log(_clicks(spark, data_dir))
    sinks.write_text(lines, out_path or f"{new_run_folder(spark, 'format_ad_log')}/lines")
    return lines


def drop_blacklisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed clicks of users not on the stored blacklist."""
    return ads.drop_blacklisted(_clicks(spark, data_dir), read_table(spark, data_dir, "ad_blacklist"))


def daily_user_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per day, ad and user over all parsed clicks."""
    return ads.daily_user_ad_clicks(_clicks(spark, data_dir))


def find_offenders(spark: SparkSession, data_dir: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    """Users with some daily ad count at or above ``threshold``."""
    return ads.find_offenders(ads.daily_user_ad_clicks(_clicks(spark, data_dir)), threshold)


def offender_detail(spark: SparkSession, data_dir: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    """The (day, ad, user) counts at or above ``threshold``."""
    return ads.offender_detail(ads.daily_user_ad_clicks(_clicks(spark, data_dir)), threshold)


def daily_city_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per day, area, city and ad."""
    return ads.daily_city_ad_clicks(_clicks(spark, data_dir))


def daily_area_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per day, area and ad."""
    return ads.daily_area_ad_clicks(_clicks(spark, data_dir))


def top_area_ads(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most clicked ads per day and area."""
    return ads.top_area_ads(ads.daily_area_ad_clicks(_clicks(spark, data_dir)), k)


def top_area_ads_json(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per day and area, the top ads as one JSON payload."""
    return ads.top_area_ads_json(ads.top_area_ads(ads.daily_area_ad_clicks(_clicks(spark, data_dir)), k))


def ad_minute_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per ad and minute of event time."""
    return ads.ad_minute_clicks(_clicks(spark, data_dir))


def ad_trend(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Clicks per ad and minute over the hour ending with the minute of ``as_of``."""
    return ads.ad_trend(ads.ad_minute_clicks(_clicks(spark, data_dir)), as_of)


def ad_trend_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad, its last-hour minute counts as one JSON payload."""
    return ads.ad_trend_json(ads.ad_trend(ads.ad_minute_clicks(_clicks(spark, data_dir))))
