"""Reading and writing tables: schema checks, managed-table replacement and the console sink."""

import os

import pytest
from pyspark.sql import functions as F

from shopflow.plans import reports
from shopflow.schemas import USER_INFO
from shopflow.sources import sinks
from shopflow.sources.streams import random_id
from shopflow.sources.tables import SchemaMismatch, check_schema, read_catalog_table, read_table
from tests.conftest import rows


def test_schema_check_rejects_changed_type_and_missing_column(spark):
    df = spark.createDataFrame([(1, "u", "n", 30, "p", "f")], USER_INFO)
    assert check_schema(df.select("*", F.lit(1).alias("extra")), USER_INFO).columns == USER_INFO.names
    with pytest.raises(SchemaMismatch, match="age is string"):
        check_schema(df.withColumn("age", F.col("age").cast("string")), USER_INFO)
    with pytest.raises(SchemaMismatch, match="missing column gender"):
        check_schema(df.drop("gender"), USER_INFO)


def test_warehouse_load_replaces_tables_and_reads_back(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    database = f"wh_{os.path.basename(scratch).replace('-', '_')}"
    location = f"{scratch}/warehouse"
    first = dict(reports.warehouse_load(spark, folder, database, location).collect())
    again = dict(reports.warehouse_load(spark, folder, database, location).collect())
    assert first == again
    for name, count in again.items():
        assert count == read_table(spark, folder, name).count()
        stored = read_catalog_table(spark, database, name)
        assert stored.schema == read_table(spark, folder, name).schema
        assert stored.exceptAll(read_table(spark, folder, name)).count() == 0
    assert not [t for t in spark.catalog.listTables(database) if "staging" in t.name]


def test_a_failed_load_leaves_the_old_rows(spark, scratch):
    database = f"wh_{os.path.basename(scratch).replace('-', '_')}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch}/warehouse'")
    sinks.replace_managed_table(spark, spark.range(5), database, "numbers")
    broken = spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).alias("id"))
    with pytest.raises(Exception, match="stop"):
        sinks.replace_managed_table(spark, broken, database, "numbers")
    assert spark.table(f"{database}.numbers").count() == 5
    with pytest.raises(ValueError, match="other columns"):
        sinks.replace_managed_table(spark, spark.range(3).withColumnRenamed("id", "n"), database, "numbers")
    sinks.replace_managed_table(spark, spark.range(7), database, "numbers")
    assert spark.table(f"{database}.numbers").count() == 7


def test_console_stream_runs_over_a_file_stream(spark, data_root):
    folder = f"{data_root}/sf0.001"
    lines = (
        spark.readStream.schema(read_table(spark, folder, "token_lines").schema)
        .option("pathGlobFilter", "token_lines.parquet")
        .parquet(folder)
    )
    query = sinks.console_stream(lines, rows=3, trigger={"availableNow": True})
    query.awaitTermination()
    assert query.exception() is None


def test_a_task_without_rows_loses_its_earlier_ones(spark, scratch):
    schema = "task_id string, n bigint"
    tasks = spark.createDataFrame([("007",), ("b",), ("c",)], "task_id string")
    first = spark.createDataFrame([("007", 1), ("b", 2), ("b", 3)], schema)
    sinks.write_per_task(first, tasks, f"{scratch}/t")
    assert rows(sinks.read_per_task(spark, f"{scratch}/t", first.schema)) == [("007", 1), ("b", 2), ("b", 3)]
    sinks.write_per_task(first.where("task_id = 'c'"), tasks.where("task_id <> '007'"), f"{scratch}/t")
    assert rows(sinks.read_per_task(spark, f"{scratch}/t", first.schema)) == [("007", 1)]


def test_warehouse_reports_read_the_catalog_and_follow_a_new_load(spark, data_root, scratch):
    database = f"reports_{os.path.basename(scratch).replace('-', '_')}"
    for name in ("user_visit_info", "user_info", "product_info", "city_info", "task_conditions"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    first = rows(reports.warehouse_reports(spark, scratch, database, f"{scratch}/out"))
    assert {row[1] for row in first} == {"sessions", "categories", "category_sessions"}
    spark.read.parquet(f"{data_root}/sf0.001/user_visit_info.parquet").limit(0).write.mode("overwrite").parquet(f"{scratch}/user_visit_info.parquet")
    assert rows(reports.warehouse_reports(spark, scratch, database, f"{scratch}/out")) == first  # the files don't count, the tables do
    reports.warehouse_load(spark, scratch, database)
    assert rows(reports.warehouse_reports(spark, scratch, database, f"{scratch}/out")) == []


def test_ids_of_streamed_lines_do_not_repeat(spark, scratch):
    for k in range(3):
        spark.range(50).selectExpr("CAST(id AS string) AS value").repartition(4).write.mode("append").text(f"{scratch}/in")
    lines = spark.readStream.option("maxFilesPerTrigger", 4).text(f"{scratch}/in").select(random_id().alias("line_id"), "value")
    query = lines.writeStream.format("parquet").option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/c").trigger(availableNow=True).start()
    query.awaitTermination()
    assert len(query.recentProgress) >= 3
    assert spark.read.parquet(f"{scratch}/out").select("line_id").distinct().count() == 150
