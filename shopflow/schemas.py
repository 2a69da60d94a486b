"""Declared schemas of the raw input tables.

Every job reads its inputs through :func:`shopflow.sources.tables.read_table`,
which checks the stored Parquet schema against these declarations, so a
missing column or a changed type fails the job instead of being cast.
"""

from __future__ import annotations

from pyspark.sql import types as T

USER_VISIT_INFO = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("action_time", T.StringType()),
        T.StructField("search_keyword", T.StringType()),
        T.StructField("click_category_id", T.LongType()),
        T.StructField("click_product_id", T.LongType()),
        T.StructField("order_category_ids", T.StringType()),
        T.StructField("order_product_ids", T.StringType()),
        T.StructField("pay_category_ids", T.StringType()),
        T.StructField("pay_product_ids", T.StringType()),
        T.StructField("city_id", T.LongType()),
    ]
)

USER_INFO = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("professional", T.StringType()),
        T.StructField("gender", T.StringType()),
    ]
)

PRODUCT_INFO = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("extend_info", T.StringType()),
    ]
)

CITY_INFO = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("area", T.StringType()),
    ]
)

AD_LOG = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

AD_BLACKLIST = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("added_ts", T.TimestampType()),
    ]
)

TOKEN_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

TOKEN_SEEDS = T.StructType(
    [
        T.StructField("token", T.StringType()),
        T.StructField("initial_count", T.LongType()),
    ]
)

TASK_CONDITIONS = T.StructType(
    [
        T.StructField("task_id", T.StringType()),
        T.StructField("condition_json", T.StringType()),
        T.StructField("created_ts", T.TimestampType()),
    ]
)

PURCHASES = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("action_ts", T.TimestampType()),
        T.StructField("amount_cents", T.LongType()),
        T.StructField("category_ids", T.ArrayType(T.LongType())),
        T.StructField("product_ids", T.ArrayType(T.LongType())),
    ]
)

BAN_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("change_ts", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("action", T.StringType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "user_visit_info": USER_VISIT_INFO,
    "user_info": USER_INFO,
    "product_info": PRODUCT_INFO,
    "city_info": CITY_INFO,
    "ad_log": AD_LOG,
    "ad_blacklist": AD_BLACKLIST,
    "token_lines": TOKEN_LINES,
    "token_seeds": TOKEN_SEEDS,
    "task_conditions": TASK_CONDITIONS,
    "purchases": PURCHASES,
    "ban_changes": BAN_CHANGES,
}

# Parsed ad click: the typed form of one accepted ad-log message.
AD_CLICK = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("day", T.DateType()),
        T.StructField("area", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("ad_id", T.StringType()),
    ]
)

VISIT_COLUMNS = [f.name for f in USER_VISIT_INFO.fields]
AD_CLICK_COLUMNS = [f.name for f in AD_CLICK.fields]
