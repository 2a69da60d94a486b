"""Offline report jobs: each reads the raw tables from a folder and returns its result.

Every job is ``job(spark, data_dir, ...) -> DataFrame`` over the whole tables
in ``data_dir`` (``<data_dir>/<table>.parquet``). Jobs with a sink write it
under a fresh folder below the session's shared checkpoint folder and return
what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import categories as cat
from shopflow.operators import pages as pg
from shopflow.operators import products as prd
from shopflow.operators import profiles
from shopflow.operators import sessions as ses
from shopflow.operators import tasks as tsk
from shopflow.operators import visits as vis
from shopflow.operators.conditions import parse_job_conditions as _parse_conditions
from shopflow.session import new_run_folder, use_utc
from shopflow.sources import sinks
from shopflow.sources.tables import read_catalog_table, read_table


def _visits(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "user_visit_info")


def _task_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    visits = _visits(spark, data_dir)
    users = read_table(spark, data_dir, "user_info")
    conditions = _parse_conditions(read_table(spark, data_dir, "task_conditions"))
    return visits, users, conditions


# --- visit filters and checks -------------------------------------------------


def filter_visits(
    spark: SparkSession,
    data_dir: str,
    start_date: str | None = vis.DEFAULT_START_DATE,
    end_date: str | None = vis.DEFAULT_END_DATE,
    start_age: int | None = vis.DEFAULT_START_AGE,
    end_age: int | None = vis.DEFAULT_END_AGE,
) -> DataFrame:
    """Visits in the date range whose user is in the age range."""
    return vis.filter_visits(
        _visits(spark, data_dir),
        read_table(spark, data_dir, "user_info"),
        start_date,
        end_date,
        start_age,
        end_age,
    )


def validate_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit rows per data-quality issue."""
    return vis.validate_visits(
        _visits(spark, data_dir),
        read_table(spark, data_dir, "user_info"),
        read_table(spark, data_dir, "city_info"),
    )


def user_info_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids listed more than once, with their row and version counts."""
    return vis.user_info_conflicts(read_table(spark, data_dir, "user_info"))


def parse_job_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed and validated bounds of every report task."""
    return _parse_conditions(read_table(spark, data_dir, "task_conditions"))


def filter_visits_per_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, sessions and users kept by each valid task."""
    return tsk.filter_visits_per_task(*_task_inputs(spark, data_dir))


# --- pages and products ----------------------------------------------------------


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, sessions that clicked, ordered and paid it, with click-to-order and click-to-pay shares."""
    return cat.category_conversion(_visits(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-to-page transitions inside sessions, with their conversion rate."""
    return pg.page_transitions(_visits(spark, data_dir))


def area_top_products(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most clicked products of each area, with name and sales channel."""
    return prd.area_top_products(
        _visits(spark, data_dir),
        read_table(spark, data_dir, "city_info"),
        read_table(spark, data_dir, "product_info"),
        k,
    )


# --- sessions ------------------------------------------------------------------


def session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration and steps of every session."""
    return ses.session_stats(_visits(spark, data_dir))


def session_distribution(
    spark: SparkSession, data_dir: str, max_ms: int = 10_000, max_steps: int = 5
) -> DataFrame:
    """Sessions and share per duration bucket and per step bucket."""
    return ses.session_distribution(ses.session_stats(_visits(spark, data_dir)), (), max_ms, max_steps)


def task_session_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session distribution of each valid task's visits."""
    return tsk.task_session_distribution(*_task_inputs(spark, data_dir))


def daily_session_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per day by the number of distinct pages they viewed that day."""
    return ses.daily_session_depth(_visits(spark, data_dir))


def session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of session duration and steps."""
    return ses.session_duration_quantiles(ses.session_stats(_visits(spark, data_dir)))


# --- categories ----------------------------------------------------------------


def daily_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit rows per day and action kind."""
    return cat.daily_action_counts(_visits(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, orders and payments per category."""
    return cat.category_counts(_visits(spark, data_dir))


def daily_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, orders and payments per day and category."""
    return cat.category_counts(_visits(spark, data_dir), ["date"])


DEFAULT_RUN_ID = "adhoc"


def top_categories(
    spark: SparkSession, data_dir: str, k: int = 10, task_id: str | None = None, jdbc_url: str | None = None
) -> DataFrame:
    """The top ``k`` categories, appended with a run id to the category result table.

    With ``jdbc_url`` the rows go to table ``category_top`` of that database in
    one transaction; otherwise to a Parquet result table in the run folder.
    The rows written are returned.
    """
    run_id = task_id or DEFAULT_RUN_ID
    top = cat.top_categories(cat.category_counts(_visits(spark, data_dir)), k, run_id)
    if jdbc_url:
        sinks.append_jdbc(top, jdbc_url, "category_top")
        return top
    path = f"{new_run_folder(spark, 'top_categories')}/category_top"
    sinks.append_table(top, path)
    return spark.read.schema(top.schema).parquet(path).where(F.col("task_id") == run_id)


def task_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top ten categories of each valid task, stored under the task id."""
    path = f"{new_run_folder(spark, 'task_top_categories')}/category_top"
    visits, users, conditions = _task_inputs(spark, data_dir)
    top = tsk.task_top_categories(visits, users, conditions)
    sinks.write_per_task(top, conditions, path)
    return sinks.read_per_task(spark, path, top.schema)


def category_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Touches per category and session."""
    return cat.category_session_counts(_visits(spark, data_dir))


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total touches per category."""
    return cat.category_totals(cat.category_session_counts(_visits(spark, data_dir)))


def top_categories_by_total(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most touched categories."""
    return cat.top_categories_by_total(
        cat.category_totals(cat.category_session_counts(_visits(spark, data_dir))), k
    )


def top_category_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten sessions touching each of the ten most touched categories most."""
    return cat.top_category_sessions(_visits(spark, data_dir))


def offline_report(spark: SparkSession, data_dir: str, result_path: str | None = None) -> DataFrame:
    """Per valid task, the top sessions of its top categories, stored keyed by task id.

    Rows are written partitioned by ``task_id`` with dynamic overwrite, so a
    rerun of a task replaces its earlier rows and leaves other tasks alone.
    Invalid tasks are reported in a ``invalid_tasks`` table beside it.
    """
    visits, users, conditions = _task_inputs(spark, data_dir)
    folder = result_path or new_run_folder(spark, "offline_report")
    sinks.write_table(conditions.where(~F.col("valid")).select("task_id"), f"{folder}/invalid_tasks")
    report = tsk.offline_report(visits, users, conditions)
    sinks.write_per_task(report, conditions, f"{folder}/category_sessions")
    return sinks.read_per_task(spark, f"{folder}/category_sessions", report.schema)


# --- warehouse -----------------------------------------------------------------

WAREHOUSE_TABLES = ("user_visit_info", "user_info", "product_info", "city_info")


def warehouse_load(
    spark: SparkSession, data_dir: str, database: str = "shopflow_warehouse", location: str | None = None
) -> DataFrame:
    """Replace the four raw tables as managed tables of ``database``; rows written per table.

    Each table is read under its declared schema (a missing column or changed
    type fails the load), written unchanged to a staging table and swapped in.
    A new database is placed at ``location`` (by default a fresh folder under
    the shared checkpoint folder). The returned counts are read back from the
    managed tables.
    """
    folder = location or new_run_folder(spark, "warehouse")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{folder}'")
    for name in WAREHOUSE_TABLES:
        sinks.replace_managed_table(spark, read_table(spark, data_dir, name), database, name)
        spark.sql(f"ALTER TABLE `{database}`.`{name}` SET TBLPROPERTIES ('loaded_from' = '{data_dir}')")
    counts = None
    for name in WAREHOUSE_TABLES:
        one = spark.table(f"`{database}`.`{name}`").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


def _is_loaded(spark: SparkSession, data_dir: str, database: str) -> bool:
    """Whether ``database`` holds visits and users that were loaded from ``data_dir``."""
    for name in ("user_visit_info", "user_info"):
        table = f"`{database}`.`{name}`"
        if not spark.catalog.tableExists(table):
            return False
        if spark.sql(f"SHOW TBLPROPERTIES {table} ('loaded_from')").first()["value"] != data_dir:
            return False
    return True


def warehouse_reports(
    spark: SparkSession, data_dir: str, database: str = "shopflow_warehouse", result_path: str | None = None
) -> DataFrame:
    """All three reports of every valid task, over the managed tables: ``task_id, report, item, value``.

    The tables are loaded first if ``database`` has none from ``data_dir``. Each report goes to a
    result table of its own, where a rerun of a task replaces its earlier rows. ``report`` is
    ``sessions`` (a bucket and its sessions), ``categories`` (a category and its clicks) or
    ``category_sessions`` (``category:session`` and how often that session touched it).
    """
    use_utc(spark)
    if not _is_loaded(spark, data_dir, database):
        warehouse_load(spark, data_dir, database)
    visits, users = (read_catalog_table(spark, database, name) for name in ("user_visit_info", "user_info"))
    conditions = _parse_conditions(read_table(spark, data_dir, "task_conditions"))
    category = F.col("category_id").cast("string")
    reports = {
        "sessions": (tsk.task_session_distribution, F.col("bucket"), "sessions"),
        "categories": (tsk.task_top_categories, category, "click_count"),
        "category_sessions": (tsk.offline_report, F.concat(category, F.lit(":"), "session_id"), "session_count"),
    }
    folder, stored = result_path or new_run_folder(spark, "warehouse_reports"), []
    for report, (job, item, value) in reports.items():
        rows = job(visits, users, conditions)
        sinks.write_per_task(rows, conditions, f"{folder}/{report}")
        kept = sinks.read_per_task(spark, f"{folder}/{report}", rows.schema)
        stored.append(kept.select("task_id", F.lit(report).alias("report"), item.alias("item"), F.col(value).alias("value")))
    return stored[0].union(stored[1]).union(stored[2])


def visit_facts(spark: SparkSession, data_dir: str, database: str = "shopflow_warehouse") -> DataFrame:
    """The managed table ``visit_facts`` of ``database``, made anew: every visit action once, typed, with its city and user.

    Actions without a valid time go to ``visit_facts_untimed``. A rerun replaces both tables.
    """
    use_utc(spark)
    visits, users, cities = (read_table(spark, data_dir, name) for name in ("user_visit_info", "user_info", "city_info"))
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE `{database}` LOCATION '{new_run_folder(spark, 'warehouse')}'")
    sinks.replace_managed_table(spark, profiles.untimed_visits(visits), database, "visit_facts_untimed")
    sinks.replace_managed_table(spark, profiles.visit_facts(visits, users, cities), database, "visit_facts")
    return spark.table(f"`{database}`.`visit_facts`")
