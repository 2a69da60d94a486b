"""Category reports over visit rows.

Two rankings exist and deliberately differ:

* the category report counts clicks, payments and orders separately, with a
  row's kind chosen as click, then pay, then order, and ranks by
  (clicks, orders, payments);
* the top-sessions report counts touches (all kinds weigh the same), with a
  row's categories chosen as click, then order, then pay, ranks categories by
  their total touches and then sessions within each category.

Every function takes an optional ``by`` list of extra grouping columns (for
example ``["date"]`` for daily trends or ``["task_id"]`` for per-task reports),
so one plan serves all report variants.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.parsing import DIGITS_PATTERN, has_click, is_present


def action_kind() -> Column:
    """Kind of a visit row for the category report: click, pay, order, search or none."""
    return (
        F.when(has_click(), F.lit("click"))
        .when(is_present("pay_category_ids"), F.lit("pay"))
        .when(is_present("order_category_ids"), F.lit("order"))
        .when(F.col("search_keyword").isNotNull(), F.lit("search"))
        .otherwise(F.lit("none"))
    )


def _category_ids(visits: DataFrame, keep: Sequence, first: str, second: str) -> DataFrame:
    """Explode each row to the category ids it counts under: ``*keep, category_id``.

    A click row gives its click category; otherwise the first present list of
    ``first`` then ``second`` gives its ids (trimmed digit pieces, repeats kept).
    The pieces are exploded before they are checked, so the parsing runs as
    plain generated code rather than per-row array lambdas.
    """
    click = has_click()
    pieces = (
        F.when(click, F.array(F.lit(None).cast("string")))
        .when(is_present(first), F.split(F.col(first), ","))
        .when(is_present(second), F.split(F.col(second), ","))
    )
    exploded = visits.select(*keep, F.col("click_category_id"), F.explode(pieces).alias("_piece"))
    piece = F.trim(F.col("_piece"))
    category = F.when(has_click(), F.col("click_category_id")).otherwise(
        F.when(piece.rlike(DIGITS_PATTERN), piece.try_cast("bigint"))
    )
    return exploded.select(*keep, category.alias("category_id")).where(F.col("category_id").isNotNull())


def daily_action_counts(visits: DataFrame) -> DataFrame:
    """Visit rows per stored date text and action kind: ``date, kind, rows``."""
    return (
        visits.groupBy("date", action_kind().alias("kind"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def category_actions(visits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per (visit row, category id) it counts under, with the row's kind."""
    kind = (
        F.when(has_click(), F.lit("click"))
        .when(is_present("pay_category_ids"), F.lit("pay"))
        .when(is_present("order_category_ids"), F.lit("order"))
    )
    return _category_ids(
        visits.withColumn("kind", kind), [*by, "kind"], "pay_category_ids", "order_category_ids"
    )


def category_counts(visits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Clicks, orders and payments per category: ``*by, category_id, click_count, order_count, pay_count``.

    One aggregation with three conditional counts; the partial aggregate runs
    before the shuffle, so a hot category ships one row per map task.
    """
    return (
        category_actions(visits, by)
        .groupBy(*by, "category_id")
        .agg(
            F.count_if(F.col("kind") == "click").alias("click_count"),
            F.count_if(F.col("kind") == "order").alias("order_count"),
            F.count_if(F.col("kind") == "pay").alias("pay_count"),
        )
    )


def _count_order() -> list[Column]:
    return [
        F.desc("click_count"),
        F.desc("order_count"),
        F.desc("pay_count"),
        F.asc("category_id"),
    ]


def top_categories(counts: DataFrame, k: int = 10, task_id: str | None = None) -> DataFrame:
    """The first ``k`` categories by clicks, orders, payments (descending), then id.

    Output: ``task_id, rank, category_id, click_count, order_count, pay_count``,
    with ``task_id`` the caller's run id on every row. The limit runs as a
    distributed top-k; only ``k`` rows reach the ranking step.
    """
    top = counts.orderBy(*_count_order()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*_count_order())).cast("bigint"))
    return ranked.select(
        F.lit(task_id).cast("string").alias("task_id"),
        "rank",
        "category_id",
        "click_count",
        "order_count",
        "pay_count",
    )


def top_categories_per_group(counts: DataFrame, by: Sequence[str], k: int = 10) -> DataFrame:
    """Top ``k`` categories within each ``by`` group, in the order of :func:`top_categories`."""
    w = Window.partitionBy(*by).orderBy(*_count_order())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= k)
        .select(*by, "rank", "category_id", "click_count", "order_count", "pay_count")
    )


def category_session_counts(visits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Touches per category and session: ``*by, category_id, session_id, touches``."""
    return (
        _category_ids(visits, [*by, "session_id"], "order_category_ids", "pay_category_ids")
        .groupBy(*by, "category_id", "session_id")
        .agg(F.count(F.lit(1)).alias("touches"))
        .select(*by, "category_id", "session_id", "touches")
    )


def category_totals(session_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total touches per category over all sessions: ``*by, category_id, category_total``."""
    return session_counts.groupBy(*by, "category_id").agg(
        F.sum("touches").cast("bigint").alias("category_total")
    )


def top_categories_by_total(totals: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` categories by total touches, then id: ``rank, category_id, category_total``."""
    order = [F.desc("category_total"), F.asc("category_id")]
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
        "category_id",
        "category_total",
    )


def top_sessions_of_top_categories(
    counts: DataFrame, categories: int = 10, sessions: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """From ``*by, category_id, session_id, touches``: the top sessions of the top categories.

    Output: ``*by, category_id, category_total, session_id, session_count, rank``.
    Sessions are ordered by touches descending, then session id in binary text
    order, so the result does not depend on partitioning. The category cut
    keeps at most ``categories`` rows per group, so the join back onto the
    session counts has a small side of bounded size. The per-category
    ``row_number() <= sessions`` filter becomes a group limit that runs before
    the shuffle, so a hot category ships at most ``sessions`` rows per task.
    """
    totals = category_totals(counts, by)
    if by:
        wc = Window.partitionBy(*by).orderBy(F.desc("category_total"), F.asc("category_id"))
        top = totals.withColumn("crank", F.row_number().over(wc)).where(F.col("crank") <= categories).drop("crank")
        kept = counts.join(top, [*by, "category_id"])
    else:
        top = top_categories_by_total(totals, categories).drop("rank")
        kept = counts.join(F.broadcast(top), "category_id")
    ws = Window.partitionBy(*by, "category_id").orderBy(F.desc("touches"), F.asc("session_id"))
    return (
        kept.withColumn("rank", F.row_number().over(ws).cast("bigint"))
        .where(F.col("rank") <= sessions)
        .select(
            *by,
            "category_id",
            "category_total",
            "session_id",
            F.col("touches").alias("session_count"),
            "rank",
        )
    )


def top_category_sessions(
    visits: DataFrame, categories: int = 10, sessions: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """For the most touched categories, the sessions that touched each one most."""
    return top_sessions_of_top_categories(category_session_counts(visits, by), categories, sessions, by)


def _listed_ids(visits: DataFrame, column: str) -> DataFrame:
    """``session_id, category_id`` for each valid id in the comma list ``column``."""
    piece = F.trim(F.col("_piece"))
    return (
        visits.where(is_present(column))
        .select("session_id", F.explode(F.split(F.col(column), ",")).alias("_piece"))
        .select("session_id", F.when(piece.rlike(DIGITS_PATTERN), piece.try_cast("bigint")).alias("category_id"))
        .where(F.col("category_id").isNotNull())
    )


def category_conversion(visits: DataFrame) -> DataFrame:
    """Per category, sessions that clicked, ordered and paid it, and the click-to-order and click-to-pay shares.

    Output: ``category_id, clicked_sessions, ordered_sessions, paid_sessions,
    click_to_order, click_to_pay``. Each signal is read from its own column
    (a row with a click and an order list counts for both). ``click_to_order``
    is the share of the category's clicking sessions that also ordered it,
    NULL when no session clicked it. Signals are first reduced to one row per
    (category, session), a partial aggregate, so a hot category or session
    costs one row per task before the shuffle.
    """
    clicks = visits.where(has_click()).select("session_id", F.col("click_category_id").alias("category_id"))
    signals = (
        clicks.withColumn("kind", F.lit(1))
        .unionByName(_listed_ids(visits, "order_category_ids").withColumn("kind", F.lit(2)))
        .unionByName(_listed_ids(visits, "pay_category_ids").withColumn("kind", F.lit(3)))
    )
    per_session = signals.groupBy("category_id", "session_id").agg(
        *[F.max((F.col("kind") == k).cast("int")).alias(name) for k, name in ((1, "c"), (2, "o"), (3, "p"))]
    )
    counted = per_session.groupBy("category_id").agg(
        F.sum("c").cast("bigint").alias("clicked_sessions"),
        F.sum("o").cast("bigint").alias("ordered_sessions"),
        F.sum("p").cast("bigint").alias("paid_sessions"),
        F.sum(F.col("c") * F.col("o")).cast("bigint").alias("_co"),
        F.sum(F.col("c") * F.col("p")).cast("bigint").alias("_cp"),
    )
    clicked = F.col("clicked_sessions")
    return counted.select(
        "category_id",
        "clicked_sessions",
        "ordered_sessions",
        "paid_sessions",
        F.when(clicked > 0, F.col("_co") / clicked).alias("click_to_order"),
        F.when(clicked > 0, F.col("_cp") / clicked).alias("click_to_pay"),
    )
