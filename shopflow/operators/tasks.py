"""Per-task reports: one plan for all report tasks at once.

Each valid task selects visits by a date range and a user age range. Rather
than running one job per task, each distinct date in the visits is matched
with the tasks whose range holds it, and these pairs are equi-joined to the
rows on the date, then filtered on age. A row is repeated once per task
that selects it, and rows are never compared with tasks one by one. Tasks
without any date bound also take the visits whose date is missing or
malformed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.parsing import strict_date, strict_time_ms
from shopflow.operators.categories import (
    category_counts,
    category_session_counts,
    category_totals,
    top_categories_per_group,
)
from shopflow.operators.sessions import session_distribution
from shopflow.schemas import VISIT_COLUMNS

NO_DATE_KEY = ""


def _date_key(d):
    return F.coalesce(d.cast("string"), F.lit(NO_DATE_KEY))


def _age_ok():
    return (F.col("start_age").isNull() | (F.col("_age") >= F.col("start_age"))) & (
        F.col("end_age").isNull() | (F.col("_age") <= F.col("end_age"))
    )


def valid_tasks(conditions: DataFrame) -> DataFrame:
    """Rows of parsed conditions that are valid."""
    return conditions.where(F.col("valid")).drop("valid")


def task_days(dates: DataFrame, conditions: DataFrame) -> DataFrame:
    """``_dkey, task_id, start_age, end_age``: for each distinct ``date``, the tasks whose date range holds it."""
    days = dates.select(strict_date("date").alias("_vdate")).distinct()
    undated = F.col("start_date").isNull() & F.col("end_date").isNull()
    after_start = F.col("start_date").isNull() | (F.col("_vdate") >= F.col("start_date"))
    before_end = F.col("end_date").isNull() | (F.col("_vdate") <= F.col("end_date"))
    return days.join(valid_tasks(conditions), undated | (after_start & before_end)).select(
        "task_id", "start_age", "end_age", _date_key(F.col("_vdate")).alias("_dkey")
    )


def with_age(rows: DataFrame, users: DataFrame) -> DataFrame:
    """``rows`` with all that a task selects by, ``_dkey`` and ``_age``: once for every user row of their ``user_id``."""
    dated = rows.withColumn("_dkey", _date_key(strict_date("date")))
    return dated.join(users.select("user_id", F.col("age").alias("_age")), "user_id", "inner")


def repeat_per_task(aged: DataFrame, days: DataFrame) -> DataFrame:
    """Rows with ``_dkey`` and ``_age`` once per task of ``days`` that selects them; adds ``task_id``.

    ``days`` has a row for each date and task, so it is sent to the rows and not the rows to it.
    """
    kept = [c for c in aged.columns if c not in ("_dkey", "_age")]
    return aged.join(F.broadcast(days), "_dkey", "inner").where(_age_ok()).select("task_id", *kept)


def task_sets(days: DataFrame, users: DataFrame) -> DataFrame:
    """``_dkey, _age, task_set, task_ids``: the tasks that select a date and age, for those that any does.

    Dates and ages selected by the same tasks have the same number ``task_set``.
    """
    ages = users.select(F.col("age").alias("_age")).distinct()
    chosen = days.join(ages, _age_ok()).groupBy("_dkey", "_age").agg(F.sort_array(F.collect_list("task_id")).alias("task_ids"))
    return chosen.withColumn("task_set", F.dense_rank().over(Window.orderBy("task_ids")))


def attach_tasks(rows: DataFrame, users: DataFrame, conditions: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """``rows`` (which carry ``date`` and ``user_id``) repeated once per task selecting them.

    ``conditions`` is the output of ``parse_job_conditions``. A row joins every
    user row of its ``user_id`` (copies count again), and a NULL age fails any
    present age bound, exactly as the single-task filter does. Adds
    ``task_id``; the helper columns are dropped again. ``dates`` is a table with the
    same dates that is cheaper to read than ``rows``, if there is one.
    """
    days = task_days(rows if dates is None else dates, conditions)
    return repeat_per_task(with_age(rows, users), days).select("task_id", *rows.columns)


def task_visits(visits: DataFrame, users: DataFrame, conditions: DataFrame) -> DataFrame:
    """The 13 visit columns plus ``task_id``: each valid task's filtered visits."""
    return attach_tasks(visits, users, conditions).select("task_id", *VISIT_COLUMNS)


# The per-task reports below first aggregate the visits per (date, user) and
# report keys. Whether a task selects a row depends only on its date and user,
# so these partial aggregates are what gets repeated per task, not the visits.


def filter_visits_per_task(visits: DataFrame, users: DataFrame, conditions: DataFrame) -> DataFrame:
    """``task_id, visits, sessions, users`` per valid task, zeros for tasks keeping nothing."""
    partial = visits.groupBy("date", "user_id", "session_id").agg(F.count(F.lit(1)).alias("n"))
    sizes = attach_tasks(partial, users, conditions, visits).groupBy("task_id").agg(
        F.sum("n").alias("visits"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
    )
    return (
        valid_tasks(conditions)
        .select("task_id")
        .join(sizes, "task_id", "left")
        .select(
            "task_id",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("visits", "sessions", "users")],
        )
    )


def task_top_categories(visits: DataFrame, users: DataFrame, conditions: DataFrame, k: int = 10) -> DataFrame:
    """``task_id, rank, category_id, click_count, order_count, pay_count``: top ``k`` per task."""
    counts = ["click_count", "order_count", "pay_count"]
    partial = category_counts(visits, ["date", "user_id"])
    per_task = attach_tasks(partial, users, conditions, visits).groupBy("task_id", "category_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in counts]
    )
    return top_categories_per_group(per_task, ["task_id"], k)


def task_session_distribution(
    visits: DataFrame, users: DataFrame, conditions: DataFrame, max_ms: int = 10_000, max_steps: int = 5
) -> DataFrame:
    """``task_id, metric, bucket, sessions, share`` over each task's own sessions.

    The parts of a session are brought together before they are repeated per task. A task's sessions are then
    summed up where they are, and each part is shuffled once, however many tasks there are.
    """
    ms = strict_time_ms("action_time")
    partial = visits.groupBy("date", "user_id", "session_id").agg(
        F.min(ms).alias("first_ms"), F.max(ms).alias("last_ms"), F.count(F.lit(1)).alias("n")
    )
    together = with_age(partial, users).repartition("session_id")
    stats = (
        repeat_per_task(together, task_days(visits, conditions))
        .groupBy("task_id", "session_id")
        .agg(
            F.coalesce(F.max("last_ms") - F.min("first_ms"), F.lit(0)).cast("bigint").alias("duration_ms"),
            F.sum("n").cast("bigint").alias("steps"),
        )
    )
    return session_distribution(stats, ["task_id"], max_ms, max_steps)


def offline_report(
    visits: DataFrame, users: DataFrame, conditions: DataFrame, categories: int = 10, sessions: int = 10
) -> DataFrame:
    """``task_id, category_id, category_total, session_id, session_count, rank`` per task.

    A task takes or leaves all rows of one date and age, so rows are first counted by the set of tasks that
    select them. Nearly every session lies in one such set. Of these sessions only the first ones of each category and
    set can be among the first of a task, and they are picked before rows are repeated per task. Sessions in several sets all stay.
    """
    sets = task_sets(task_days(visits, conditions), users)
    members = F.broadcast(sets.dropDuplicates(["task_set"]).select("task_set", F.explode("task_ids").alias("task_id")))
    touches, session = F.sum("touches").cast("bigint").alias("touches"), ["category_id", "session_id"]
    aged = with_age(category_session_counts(visits, ["date", "user_id"]), users).withColumnRenamed("_age", "_own_age")
    selected = aged.join(F.broadcast(sets), (aged["_dkey"] == sets["_dkey"]) & F.col("_own_age").eqNullSafe(F.col("_age")))
    # all that is asked of single sessions below finds them in one place, so they are shuffled once for it
    counts = selected.repartition("session_id").groupBy("task_set", *session).agg(touches)

    totals = counts.groupBy("task_set", "category_id").agg(touches).join(members, "task_set")
    by_total = Window.partitionBy("task_id").orderBy(F.desc("category_total"), F.asc("category_id"))
    top = category_totals(totals, ["task_id"]).withColumn("crank", F.row_number().over(by_total)).where(F.col("crank") <= categories)

    placed = counts.withColumn("sets", F.count("*").over(Window.partitionBy(*session)))
    first = Window.partitionBy("task_set", "category_id").orderBy(F.desc("touches"), F.asc("session_id"))
    whole = placed.where("sets = 1").withColumn("first", F.row_number().over(first)).where(F.col("first") <= sessions)
    candidates = whole.select(*counts.columns).unionByName(placed.where("sets > 1").select(*counts.columns))
    kept = candidates.join(members, "task_set").groupBy("task_id", *session).agg(touches)
    by_touches = Window.partitionBy("task_id", "category_id").orderBy(F.desc("touches"), F.asc("session_id"))
    return (
        kept.join(F.broadcast(top.drop("crank")), ["task_id", "category_id"])
        .withColumn("rank", F.row_number().over(by_touches).cast("bigint"))
        .where(F.col("rank") <= sessions)
        .select("task_id", "category_id", "category_total", "session_id", F.col("touches").alias("session_count"), "rank")
    )
