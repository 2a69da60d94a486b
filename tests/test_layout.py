"""Stored results keep their types, and streams don't depend on how a table is cut into files."""

import collections
import datetime as dt
import shutil

from pyspark.sql import functions as F

from shopflow.plans import reports, streams, tokens


def _copy(spark, data_root, scratch, *tables):
    for name in tables:
        shutil.copy(f"{data_root}/sf0.001/{name}.parquet", f"{scratch}/{name}.parquet")


def test_task_ids_stay_text_and_no_valid_task_gives_no_rows(spark, data_root, scratch):
    _copy(spark, data_root, scratch, "user_visit_info", "user_info")
    for name, condition in (("good", "{}"), ("bad", "not json")):
        folder = f"{scratch}/{name}"
        rows = [("007", condition, dt.datetime(2026, 3, 1))]
        spark.createDataFrame(rows, "task_id string, condition_json string, created_ts timestamp").write.parquet(f"{folder}/task_conditions.parquet")
        for table in ("user_visit_info", "user_info"):
            shutil.copy(f"{scratch}/{table}.parquet", f"{folder}/{table}.parquet")
        for job in (reports.task_top_categories, reports.offline_report):
            assert {row.task_id for row in job(spark, folder).collect()} == ({"007"} if name == "good" else set())


def test_streams_over_shuffled_part_files(spark, data_root, scratch):
    _copy(spark, data_root, scratch, "ad_blacklist", "token_seeds")
    for table in ("ad_log", "token_lines"):
        stored = spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet")
        stored.repartition(4, F.rand(5)).write.parquet(f"{scratch}/{table}.parquet")
    source = f"{data_root}/sf0.001"
    whole, parts = (collections.Counter(streams.ad_click_stream(spark, x, threshold=5).collect()) for x in (source, scratch))
    assert whole == parts
    counts = [collections.Counter(job(spark, x).collect()) for job, x in ((tokens.running_token_counts, source), (streams.stream_token_counts, scratch))]
    assert counts[0] == counts[1]
