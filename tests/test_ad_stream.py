import datetime as dt
import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopflow.operators import ads
from shopflow.operators.ads import parse_ad_log
from shopflow.schemas import AD_BLACKLIST, AD_LOG
from shopflow.streaming.ad_stream import AdStream
from tests.ad_log_rows import FIXTURE, log_rows, simulate, write_files
from tests.conftest import rows


def blacklist(spark, users=()):
    return spark.createDataFrame([(u, dt.datetime(2019, 1, 1)) for u in users], AD_BLACKLIST)


def run_files(spark, root, folder, users=(), threshold=2, rollup_batches=720):
    stream = AdStream(spark, root, blacklist(spark, users), threshold=threshold, rollup_batches=rollup_batches)
    source = spark.readStream.schema(AD_LOG).option("maxFilesPerTrigger", 1).parquet(folder)
    q = stream.start(source, {"availableNow": True})
    q.awaitTermination()
    assert q.exception() is None
    return stream


def test_fixture_stream(spark, scratch):
    data = log_rows(FIXTURE)
    groups = [[i for i, (b, _) in enumerate(FIXTURE) if b == k] for k in range(3)]
    write_files(f"{scratch}/log", data, groups)
    stream = run_files(spark, f"{scratch}/out", f"{scratch}/log")
    assert {r[0] for r in stream.blacklist_now().collect()} == {"u1", "u2"}
    banned_at = dict(stream.blacklist_now().collect())
    assert banned_at["u1"] == dt.datetime(2019, 1, 10, 10, 0, 5)
    assert banned_at["u2"] == dt.datetime(2019, 1, 10, 10, 0, 10)
    assert rows(stream.city_ad_totals()) == sorted(
        [
            (dt.date(2019, 1, 10), "N", "a", "1", 4),
            (dt.date(2019, 1, 10), "N", "b", "2", 2),
            (dt.date(2019, 1, 10), "N", "a", "3", 1),
            (dt.date(2019, 1, 10), "N", "a", "4", 1),
            (dt.date(2019, 1, 11), "S", "c", "3", 1),
        ]
    )
    top = {(r[0], r[1]): r[2] for r in stream.top_area_ads().collect()}
    assert top[(dt.date(2019, 1, 10), "N")] == '[{"1":4},{"2":2},{"3":1}]'
    assert rows(stream.ad_trend()) == [("3", '[{"10:00":1}]')]
    assert rows(stream.quarantine(), "value", "reason") == [("oops N a", "too_few_fields")]
    deltas = stream.city_ad_deltas().groupBy("day", "area", "city", "ad_id").agg(F.sum("clicks"))
    assert rows(deltas) == rows(stream.city_ad_totals())


def test_trend_after_second_batch(spark, scratch):
    data = log_rows(FIXTURE)
    first_two = [[i for i, (b, _) in enumerate(FIXTURE) if b == k] for k in range(2)]
    write_files(f"{scratch}/log", data, first_two)
    stream = run_files(spark, f"{scratch}/out", f"{scratch}/log")
    assert rows(stream.ad_trend()) == [
        ("1", '[{"10:00":4}]'),
        ("2", '[{"10:01":2}]'),
        ("3", '[{"10:01":1}]'),
        ("4", '[{"10:01":1}]'),
    ]


def random_log(seed, n=400):
    rnd = random.Random(seed)
    msgs = []
    for _ in range(n):
        batch = rnd.randint(0, 30)
        day_ms = 1547114400000 + rnd.choice([0, 0, 0, 86_400_000])
        user = rnd.choice(["u1", "u2", "u3", "u4", "u5", "u6"])
        ad = rnd.choice(["1", "2", "10"])
        value = f"{day_ms + rnd.randint(0, 3_000_000)} A c{rnd.randint(1, 3)} {user} {ad}"
        if rnd.random() < 0.03:
            value = "junk"
        msgs.append((batch, value))
    msgs.sort(key=lambda m: m[0])
    return msgs


# a rollup group of 720 micro-batches is never finished here; groups of 2 and 1 are rolled up as the stream runs
@pytest.mark.parametrize("seed, rollup_batches", [(4, 720), (5, 2), (6, 1)])
def test_stream_equals_loop_for_any_micro_batches(spark, scratch, seed, rollup_batches):
    msgs = random_log(seed)
    data = log_rows(msgs)
    # cut the log into micro-batches at random points, also inside an arrival batch
    rnd = random.Random(seed)
    cuts = sorted(rnd.sample(range(1, len(data)), 5))
    groups = [list(range(a, b)) for a, b in zip([0] + cuts, cuts + [len(data)])]
    write_files(f"{scratch}/log", data, groups)
    stream = run_files(
        spark, f"{scratch}/out", f"{scratch}/log", users=["u6"], threshold=6, rollup_batches=rollup_batches
    )
    expected_admitted, expected_bans = simulate(data, {"u6"}, threshold=6)
    assert {r[0] for r in stream.admitted_clicks().select("log_id").collect()} == expected_admitted
    assert {r[0] for r in stream.blacklist_now().collect()} == set(expected_bans) | {"u6"}
    # the kept tables, built batch by batch from day-pruned reads, equal one pass over all admitted clicks
    admitted = stream.admitted_clicks()
    assert rows(stream.city_ad_totals()) == rows(ads.daily_city_ad_clicks(admitted))
    area = ads.daily_area_ad_clicks(admitted)
    assert rows(stream.top_area_ads()) == rows(ads.top_area_ads_json(ads.top_area_ads(area, 3)))
    assert rows(stream.ad_trend()) == rows(ads.ad_trend_json(ads.ad_trend(ads.ad_minute_clicks(admitted))))
    assert rows(stream.user_ad_counts()) == rows(ads.daily_user_ad_clicks(admitted))


def test_restart_and_replayed_batch_change_nothing(spark, scratch):
    msgs = random_log(9)
    data = log_rows(msgs)
    groups = [list(range(0, 150)), list(range(150, 260)), list(range(260, len(data)))]
    write_files(f"{scratch}/log", data, groups[:2])
    run_files(spark, f"{scratch}/out", f"{scratch}/log", threshold=6, rollup_batches=2)
    write_files(f"{scratch}/more", data, groups)
    import shutil

    shutil.copy(f"{scratch}/more/part-0002.parquet", f"{scratch}/log/part-0002.parquet")
    stream = run_files(spark, f"{scratch}/out", f"{scratch}/log", threshold=6, rollup_batches=2)
    expected_admitted, _ = simulate(data, set(), threshold=6)
    assert {r[0] for r in stream.admitted_clicks().select("log_id").collect()} == expected_admitted
    before = rows(stream.user_ad_counts())
    last = spark.createDataFrame([data[i] for i in groups[2]], AD_LOG)
    stream.process_batch(last, 2)
    assert rows(stream.user_ad_counts()) == before
    assert {r[0] for r in stream.admitted_clicks().select("log_id").collect()} == expected_admitted


def test_log_stored_as_a_folder_streams_in_several_micro_batches(spark, data_root, scratch):
    from shopflow.plans import streams

    source = f"{data_root}/sf0.01"
    log = pq.read_table(f"{source}/ad_log.parquet").to_pylist()
    log.sort(key=lambda r: (r["arrival_ts"], r["log_id"]))
    data = [(r["log_id"], r["arrival_ts"], r["value"]) for r in log]
    quarter = len(data) // 4 + 1
    write_files(f"{scratch}/tables/ad_log.parquet", data, [range(i, min(i + quarter, len(data))) for i in range(0, len(data), quarter)])
    shutil.copy(f"{source}/ad_blacklist.parquet", f"{scratch}/tables/ad_blacklist.parquet")
    stream = streams.run_ad_stream(spark, f"{scratch}/tables")
    micro_batches = spark.read.parquet(stream.tables.path("admitted")).select("batch_id").distinct().count()
    assert micro_batches == 4
    whole = streams.ad_click_stream(spark, source)
    assert rows(stream.admitted_clicks()) == rows(whole)
