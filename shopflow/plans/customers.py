"""Jobs about users and what they buy: ``job(spark, data_dir, ...) -> DataFrame`` over the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import activity, ads, attribution, profiles, purchases, sales
from shopflow.session import use_utc
from shopflow.sources.tables import read_table


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions, sessions, and daily, weekly and four-weekly users of every day."""
    return activity.active_users(_read(spark, data_dir, "user_visit_info"))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many first-time visitors come back on each later day."""
    return activity.user_retention(_read(spark, data_dir, "user_visit_info"))


def inactivity_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Browsing sessions, which end with half an hour of inactivity."""
    return activity.inactivity_sessions(_read(spark, data_dir, "user_visit_info"), gap_minutes)


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches per term, and the share that a click soon follows."""
    return activity.search_terms(_read(spark, data_dir, "user_visit_info"))


def ad_purchase_attribution(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Clicks per ad, and the payments credited to it."""
    payments = _read(spark, data_dir, "purchases").where("kind = 'pay'")
    return attribution.ad_credits(ads.parse_ad_log(_read(spark, data_dir, "ad_log")), payments, days)


def products_bought_together(spark: SparkSession, data_dir: str, min_baskets: int = 5) -> DataFrame:
    """Pairs of products ordered together more often than by chance."""
    return purchases.products_bought_together(_read(spark, data_dir, "purchases"), min_baskets)


def customer_value_scores(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Paying customers, scored by how recently, how often and how much they paid."""
    return purchases.customer_value_scores(_read(spark, data_dir, "purchases"), as_of)


def category_top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most ordered and most paid products of each category."""
    return purchases.category_top_products(_read(spark, data_dir, "purchases"), _read(spark, data_dir, "product_info"), k)


def recommend_products(spark: SparkSession, data_dir: str, cut: dt.datetime = purchases.CUT) -> DataFrame:
    """Ten products for every buyer that it has not ordered yet."""
    return purchases.recommend_products(_read(spark, data_dir, "purchases"), cut)


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, payments, revenue and buyers of every day, compared with the week before."""
    return sales.daily_sales(_read(spark, data_dir, "purchases"))


def demand_forecast(spark: SparkSession, data_dir: str, cut: dt.datetime = purchases.CUT) -> DataFrame:
    """Pieces of each product to expect on each of the next seven days."""
    return sales.demand_forecast(_read(spark, data_dir, "purchases"), cut)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """All that visits, ad clicks and purchases tell about each user, in one row."""
    users, visits, cities, log, bought = (
        _read(spark, data_dir, name) for name in ("user_info", "user_visit_info", "city_info", "ad_log", "purchases")
    )
    return profiles.user_profiles(users, visits, cities, ads.parse_ad_log(log), bought)


def customer_segments(spark: SparkSession, data_dir: str, segments: int = 10) -> DataFrame:
    """Buyers in segments by the categories that they order from."""
    return profiles.customer_segments(_read(spark, data_dir, "purchases"), segments)
