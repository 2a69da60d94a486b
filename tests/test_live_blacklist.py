"""The ad stream while others edit its blacklist, against a plain loop over batches."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from shopflow.plans import streams
from shopflow.schemas import AD_BLACKLIST, AD_LOG, BAN_CHANGES
from shopflow.streaming.ad_stream import AdStream
from tests.ad_log_rows import START, log_rows, write_files
from tests.conftest import rows


def loop(log, listed, changes, threshold):
    """Admitted log ids, and the list at the end."""
    batches, listed, counts, admitted = defaultdict(list), set(listed), defaultdict(int), set()
    for log_id, arrival, value in log:
        ms, _, _, user, ad = value.split(" ")
        batches[int(arrival.timestamp()) // 5].append((log_id, user, (int(ms) // 86_400_000, ad, user)))
    coming = sorted(changes, key=lambda c: (c[1], c[0]))

    def apply(until=None):
        while coming and (until is None or coming[0][1].timestamp() < until):
            _, _, user, action = coming.pop(0)
            if action == "ban":
                listed.add(user)
            elif action == "lift":
                listed.discard(user)

    for batch in sorted(batches):
        apply(5 * (batch + 1))
        clicked = {key for log_id, user, key in batches[batch] if user not in listed}
        for log_id, user, key in batches[batch]:
            if user not in listed:
                admitted.add(log_id)
                counts[key] += 1
        listed |= {key[2] for key in clicked if counts[key] >= threshold}
    apply()
    return admitted, listed


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_the_loop_for_any_micro_batches_and_restarts(spark, scratch, seed):
    rng = random.Random(seed)
    users = [f"u{i}" for i in range(8)]
    sent = sorted((rng.randrange(60), f"{1547114400000 + rng.choice([0, 86_400_000]) + i} N a {'u0' if i % 3 == 0 else rng.choice(users)} {rng.randrange(2)}") for i in range(900))
    log = log_rows(sent)
    stamps = [START + dt.timedelta(seconds=rng.randrange(300), milliseconds=rng.choice([0, 0, 999])) for _ in range(40)]
    changes = [(i, at, rng.choice(users[:6]), rng.choice(["ban", "lift", "lift", "review"])) for i, at in enumerate(stamps)]
    spark.createDataFrame(changes, BAN_CHANGES).write.parquet(f"{scratch}/changes")
    blacklist = spark.createDataFrame([("u1", START), ("u1", START), ("u7", START)], AD_BLACKLIST)
    cuts = [0, *sorted(rng.sample(range(1, len(log)), 4)), len(log)]
    groups = [range(a, b) for a, b in zip(cuts, cuts[1:])]

    def run(parts):
        write_files(f"{scratch}/log", log, parts)
        stream = AdStream(spark, f"{scratch}/out", blacklist, threshold=12, reports=(), changes=lambda: spark.read.parquet(f"{scratch}/changes"))
        stream.start(spark.readStream.schema(AD_LOG).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/log"), {"availableNow": True}).awaitTermination()
        return stream

    run(groups[:2])
    stream = run(groups)  # goes on after the first two
    admitted, listed = loop(log, {"u1", "u7"}, changes, 12)
    assert {row.log_id for row in stream.admitted_clicks().collect()} == admitted and 0 < len(admitted) < len(log)
    assert {row.user_id for row in stream.listed_now().collect()} == listed
    last = spark.createDataFrame([log[i] for i in groups[-1]], AD_LOG)
    stream.process_batch(last, len(groups) - 1)  # replayed after a failure
    assert stream.admitted_clicks().count() == len(admitted)


def test_job_over_the_tables(spark, data_root):
    source = f"{data_root}/sf0.001"
    got = [row.log_id for row in streams.ad_stream_live_blacklist(spark, source, threshold=5).select("log_id").collect()]
    good = {row.log_id for row in spark.read.parquet(f"{source}/ad_log.parquet").join(streams.ingest_ad_log_stream(spark, source).select("log_id"), "log_id").collect()}
    log = [tuple(row) for row in spark.read.parquet(f"{source}/ad_log.parquet").select("log_id", "arrival_ts", "value").collect() if row.log_id in good]
    log = [(i, at.replace(tzinfo=dt.timezone.utc), " ".join(value.split(" ")[:5])) for i, at, value in log]
    changes = [(i, at.replace(tzinfo=dt.timezone.utc), user, action) for i, at, user, action in spark.read.parquet(f"{source}/ban_changes.parquet").collect()]
    listed = {row.user_id for row in spark.read.parquet(f"{source}/ad_blacklist.parquet").collect()}
    assert sorted(got) == sorted(loop(log, listed, changes, 5)[0])


def test_log_without_a_good_message_gives_empty_tables(spark, scratch):
    spark.createDataFrame([(1, START, "no click"), (2, START, "")], AD_LOG).write.parquet(f"{scratch}/ad_log.parquet")
    spark.createDataFrame([("u1", START)], AD_BLACKLIST).write.parquet(f"{scratch}/ad_blacklist.parquet")
    spark.createDataFrame([], BAN_CHANGES).write.parquet(f"{scratch}/ban_changes.parquet")
    jobs = [
        streams.ad_click_stream, streams.ad_stream_live_blacklist, streams.stream_user_ad_counts, streams.stream_city_ad_clicks, streams.stream_city_ad_deltas,
        streams.stream_top_area_ads, streams.stream_ad_trend, streams.blacklist_effect_daily, streams.stream_city_ad_clicks_watermarked,
        streams.ad_trend_arrival_window, streams.ingest_ad_log_stream,
    ]
    assert [job(spark, scratch).collect() for job in jobs] == [[]] * len(jobs)
    assert rows(streams.stream_blacklist(spark, scratch), "user_id") == [("u1",)]
