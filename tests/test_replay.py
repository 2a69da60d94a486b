import datetime as dt
import glob

from shopflow.plans import streams
from shopflow.schemas import AD_LOG

START = dt.datetime(2026, 3, 2)


def test_a_slice_is_one_micro_batch_of_many_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(streams, "FILE_ROWS", 50)
    data = [(i, START + dt.timedelta(seconds=(i * 37) % 2000), f"message {i}") for i in range(2000)]
    spark.createDataFrame(data, AD_LOG).write.parquet(f"{scratch}/ad_log.parquet")
    taken = []

    def take(messages, batch_id):
        rows = messages.select("arrival_ts", "log_id").collect()
        taken.append((batch_id, min(rows)[0], max(rows)[0], [r.log_id for r in rows]))

    def start(messages, trigger):
        return messages.writeStream.foreachBatch(take).option("checkpointLocation", f"{scratch}/checkpoint").trigger(**trigger).start()

    streams.replay(spark, scratch, "ad_log", start)
    assert [batch_id for batch_id, *_ in taken] == list(range(streams.SLICES))
    assert all(last[2] < first[1] for last, first in zip(taken, taken[1:]))
    assert sorted(i for *_, ids in taken for i in ids) == list(range(2000))
    slices = streams.slice_log(spark.read.parquet(f"{scratch}/ad_log.parquet"), f"{scratch}/slices")
    assert all(len(glob.glob(f"{scratch}/slices/slice={i}/*.parquet")) > 1 for i in range(slices))


def test_an_empty_log_gives_empty_tables(spark, scratch):
    spark.createDataFrame([], AD_LOG).write.parquet(f"{scratch}/ad_log.parquet")
    spark.createDataFrame([], "user_id string, added_ts timestamp").write.parquet(f"{scratch}/ad_blacklist.parquet")
    for job in (streams.ad_click_stream, streams.stream_city_ad_clicks_watermarked, streams.ingest_ad_log_stream):
        assert job(spark, scratch).count() == 0
