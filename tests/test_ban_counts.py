"""How the ad stream counts a micro-batch's clicks to find users to ban. All clicks are made up for the tests."""

import datetime as dt
import glob

from pyspark.sql import functions as F
from shopflow.operators.ads import classify_ad_log, parse_ad_log, rejected_ad_lines
from shopflow.schemas import AD_BLACKLIST, AD_LOG
from shopflow.streaming.ad_stream import AdStream

DAY = dt.date(2026, 3, 2)


def test_a_micro_batch_writes_few_count_files_for_each_day(spark, scratch):
    start = dt.datetime(2026, 3, 2)
    ms = int(start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    log = [(i, start, f"{ms + i % 3 * 86_400_000} N a u{i} 1") for i in range(3000)]
    stream = AdStream(spark, f"{scratch}/out", spark.createDataFrame([], AD_BLACKLIST), reports=())
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 100)
    try:
        stream.process_batch(spark.createDataFrame(log, AD_LOG), 0)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    files = glob.glob(f"{stream.tables.path('user_ad_counts')}/**/*.parquet", recursive=True)
    assert 3 <= len(files) <= 3 * spark.sparkContext.defaultParallelism
    assert stream.user_ad_counts().agg(F.sum("clicks")).first()[0] == 3000


def test_messages_chosen_by_their_text_are_those_that_parse(spark):
    times = ["1", "", "x", "+1", " 1", "1\n", "253402300799999", "253402300800000", "999999999999999", "1234567890123456", "٣"]
    values = [f"{time}{rest}" for time in times for rest in ("", " N a u", " N a u ", " N a u 1", "    ", " N a u 1 more", "\nN a u 1 2")] + [None]
    log = spark.createDataFrame(list(enumerate(values)), "log_id bigint, value string")
    reasons = {r.log_id: r.reason for r in classify_ad_log(log).collect()}
    assert sorted(r.log_id for r in parse_ad_log(log).collect()) == [i for i, reason in reasons.items() if reason is None]
    assert {r.log_id: r.reason for r in rejected_ad_lines(log).collect()} == {i: reason for i, reason in reasons.items() if reason}


def test_a_micro_batch_reads_its_messages_twice_at_most(spark, scratch):
    start = dt.datetime(2026, 3, 2)
    ms = int(start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    log = spark.createDataFrame([(i, start, f"{ms} N a u{i % 7} 1") for i in range(300)], AD_LOG)
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    stream = AdStream(spark, f"{scratch}/out", spark.createDataFrame([], AD_BLACKLIST), 20)
    stream.process_batch(log.mapInArrow(count, AD_LOG), 0)
    assert stream.admitted_clicks().count() == 300
    assert read.value <= 2 * 300  # once for those that don't parse, once for the clicks


def test_clicks_after_a_ban_in_the_same_micro_batch_are_left_out(spark, scratch):
    start = dt.datetime(2026, 3, 2)
    ms = int(start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    log = [(i, start + dt.timedelta(seconds=5 * i), f"{ms} N a u 1") for i in range(6)]
    stream = AdStream(spark, f"{scratch}/out", spark.createDataFrame([], AD_BLACKLIST), 3)
    stream.process_batch(spark.createDataFrame(log, AD_LOG), 0)
    assert sorted(r.log_id for r in stream.admitted_clicks().collect()) == [0, 1, 2]
    assert [r.clicks for r in stream.user_ad_counts().collect()] == [r.clicks for r in stream.city_ad_totals().collect()] == [3]
