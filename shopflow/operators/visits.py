"""Visit filters and load checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.parsing import (
    has_bad_piece,
    has_click,
    is_present,
    strict_date,
    strict_time_day,
    strict_time_ms,
)
from shopflow.schemas import VISIT_COLUMNS

DEFAULT_START_DATE = "2026-03-05"
DEFAULT_END_DATE = "2026-03-20"
DEFAULT_START_AGE = 20
DEFAULT_END_AGE = 50


def _iso(d: str | dt.date) -> str:
    text = d.isoformat() if isinstance(d, dt.date) else str(d).strip()
    return dt.date.fromisoformat(text).isoformat()


def date_in_range(start_date: str | dt.date | None, end_date: str | dt.date | None) -> Column:
    """Predicate on the visit ``date`` text, both ends inclusive, missing ends unbounded.

    A NULL or malformed date fails any present bound. Besides the strict test
    the predicate carries a plain text range on the stored column: valid
    ``yyyy-MM-dd`` text sorts like the date it names, so the text range keeps
    the same rows and lets Parquet skip row groups.
    """
    cond = F.lit(True)
    parsed = strict_date("date")
    if start_date is not None:
        s = _iso(start_date)
        cond = cond & (F.col("date") >= F.lit(s)) & (parsed >= F.lit(s).cast("date"))
    if end_date is not None:
        e = _iso(end_date)
        cond = cond & (F.col("date") <= F.lit(e)) & (parsed <= F.lit(e).cast("date"))
    return cond


def age_in_range(start_age: int | None, end_age: int | None) -> Column:
    """Predicate on ``age``, both ends inclusive; a NULL age fails any present bound."""
    cond = F.lit(True)
    if start_age is not None:
        cond = cond & (F.col("age") >= F.lit(int(start_age)))
    if end_age is not None:
        cond = cond & (F.col("age") <= F.lit(int(end_age)))
    return cond


def filter_visits(
    visits: DataFrame,
    users: DataFrame,
    start_date: str | dt.date | None = DEFAULT_START_DATE,
    end_date: str | dt.date | None = DEFAULT_END_DATE,
    start_age: int | None = DEFAULT_START_AGE,
    end_age: int | None = DEFAULT_END_AGE,
) -> DataFrame:
    """Visits in a date range whose user is in an age range; the 13 visit columns.

    Inner join on ``user_id`` with every matching user row, so a user listed
    twice doubles its visits and unknown users drop out. Both filters are
    applied below the join; the join strategy is left to the optimizer, which
    broadcasts the user side only when its measured size allows.
    """
    kept_users = users.where(age_in_range(start_age, end_age)).select("user_id")
    return (
        visits.where(date_in_range(start_date, end_date))
        .join(kept_users, "user_id", "inner")
        .select(*VISIT_COLUMNS)
    )


VISIT_ISSUES = [
    "bad_action_time",
    "null_date",
    "date_mismatch",
    "unknown_user",
    "unknown_city",
    "bad_list_piece",
    "no_action",
    "multi_action",
    "repeated_row",
]


def validate_visits(visits: DataFrame, users: DataFrame, cities: DataFrame) -> DataFrame:
    """Count visit rows per data-quality issue: ``issue, rows``, all nine issues present.

    Rows are counted per user and city before the shuffle, and these counts are then
    looked up among the known users and cities. Repeats (all 13 columns equal, NULLs
    too) are counted by a SHA-256 digest of the row, so no whole row is shuffled.
    """
    known_users = users.select("user_id").distinct().withColumn("_known_user", F.lit(True))
    known_cities = cities.select("city_id").distinct().withColumn("_known_city", F.lit(True))
    signals = [
        F.col("search_keyword").isNotNull(),
        has_click(),
        is_present("order_category_ids"),
        is_present("pay_category_ids"),
    ]
    n_signals = sum(F.when(s, 1).otherwise(0) for s in signals)
    action_ms = strict_time_ms("action_time")
    date_parsed = strict_date("date")

    row_issues = {
        "bad_action_time": action_ms.isNull(),
        "null_date": F.col("date").isNull(),
        "date_mismatch": date_parsed.isNotNull()
        & action_ms.isNotNull()
        & (date_parsed != strict_time_day("action_time")),
        "bad_list_piece": has_bad_piece("order_category_ids")
        | has_bad_piece("order_product_ids")
        | has_bad_piece("pay_category_ids")
        | has_bad_piece("pay_product_ids"),
        "no_action": n_signals == 0,
        "multi_action": n_signals >= 2,
    }
    counted = visits.groupBy("user_id", "city_id").agg(
        F.count("*").alias("rows"), *[F.count_if(found).alias(issue) for issue, found in row_issues.items()]
    )
    looked_up = counted.join(known_users, "user_id", "left").join(known_cities, "city_id", "left")
    totals = {issue: F.sum(issue) for issue in row_issues}
    totals["unknown_user"] = F.sum(F.when(F.col("_known_user").isNull(), F.col("rows")))
    totals["unknown_city"] = F.sum(F.when(F.col("_known_city").isNull(), F.col("rows")))
    per_issue = looked_up.agg(*[F.coalesce(total, F.lit(0)).alias(issue) for issue, total in totals.items()])

    digest = F.unhex(F.sha2(F.to_json(F.struct(*VISIT_COLUMNS)), 256)).alias("digest")
    copies = visits.groupBy(digest).agg((F.count("*") - 1).alias("repeats"))
    repeated = copies.select(F.lit("repeated_row").alias("issue"), F.coalesce(F.sum("repeats"), F.lit(0)).alias("rows"))
    stacked = ", ".join(f"'{issue}', `{issue}`" for issue in VISIT_ISSUES[:-1])
    return per_issue.selectExpr(f"stack({len(totals)}, {stacked}) as (issue, rows)").union(repeated)


def user_info_conflicts(users: DataFrame) -> DataFrame:
    """User ids with two or more rows: ``user_id, rows, versions``.

    ``versions`` counts distinct whole rows (NULLs equal, text exact). Rows are
    first collapsed per distinct version, so the second aggregation sees one
    row per version rather than every copy.
    """
    cols = users.columns
    per_version = users.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_version.groupBy("user_id")
        .agg(
            F.sum("copies").cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("versions"),
        )
        .where(F.col("rows") >= 2)
    )
