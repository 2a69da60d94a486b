import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from shopflow.operators.tokens import running_token_counts, token_state_snapshot
from shopflow.schemas import TOKEN_LINES, TOKEN_SEEDS
from shopflow.streaming import token_stream
from shopflow.streaming.token_stream import TokenStream
from tests.conftest import rows

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, tzinfo=UTC)


def seeds(spark, pairs=(("hello", 1), ("world", 1))):
    return spark.createDataFrame(list(pairs), TOKEN_SEEDS)


def test_seeded_counts(spark):
    lines = spark.createDataFrame(
        [(1, T0, "hello\thello\tspark"), (2, T0 + dt.timedelta(seconds=3), "spark")], TOKEN_LINES
    )
    got = rows(running_token_counts(lines, seeds(spark)))
    assert got == [(1, 1, "hello", 2), (1, 2, "hello", 3), (1, 3, "spark", 1), (2, 1, "spark", 2)]
    snap = dict(token_state_snapshot(lines, seeds(spark)).collect())
    assert snap == {"hello": 3, "spark": 2, "world": 1}


def random_lines(seed, n=300):
    rnd = random.Random(seed)
    vocab = ["hello", "Hello", "a b", "ß", "x", "world", ""]
    out = []
    for i in range(n):
        toks = [rnd.choice(vocab) for _ in range(rnd.randint(0, 6))]
        # arrival times repeat so that line id breaks ties
        out.append((1000 - i, T0 + dt.timedelta(seconds=rnd.randint(0, 400)), "\t".join(toks)))
    out.append((5000, T0, "hello\t\t\thello"))
    return out


def brute_force(lines, seed_counts):
    counts = dict(seed_counts)
    out = []
    for line_id, _, value in sorted(lines, key=lambda r: (r[1], r[0])):
        toks = [t for t in value.split("\t") if t != ""]
        for pos, tok in enumerate(toks, start=1):
            counts[tok] = counts.get(tok, 0) + 1
            out.append((line_id, pos, tok, counts[tok]))
    return sorted(out)


def test_running_counts_match_brute_force(spark):
    data = random_lines(3)
    lines = spark.createDataFrame(data, TOKEN_LINES)
    got = rows(running_token_counts(lines, seeds(spark), slab_seconds=60))
    assert got == brute_force(data, {"hello": 1, "world": 1})


def write_line_files(folder, data, groups):
    os.makedirs(folder, exist_ok=True)
    for n, idx in enumerate(groups):
        part = [data[i] for i in idx]
        table = pa.table(
            {
                "line_id": pa.array([r[0] for r in part], pa.int64()),
                "arrival_ts": pa.array([r[1] for r in part], pa.timestamp("us", tz="UTC")),
                "value": pa.array([r[2] for r in part], pa.string()),
            }
        )
        path = f"{folder}/part-{n:04d}.parquet"
        pq.write_table(table, path)
        os.utime(path, (1_600_000_000 + n * 10, 1_600_000_000 + n * 10))


def run(spark, root, folder):
    stream = TokenStream(spark, root, seeds(spark))
    source = spark.readStream.schema(TOKEN_LINES).option("maxFilesPerTrigger", 1).parquet(folder)
    q = stream.start(source, {"availableNow": True})
    q.awaitTermination()
    assert q.exception() is None
    return stream


def test_stream_over_triggers_and_restart(spark, scratch):
    data = sorted(random_lines(5), key=lambda r: (r[1], r[0]))
    groups = [list(range(0, 100)), list(range(100, 200)), list(range(200, len(data)))]
    write_line_files(f"{scratch}/lines", data, groups[:2])
    run(spark, f"{scratch}/out", f"{scratch}/lines")
    write_line_files(f"{scratch}/rest", data, groups)
    os.replace(f"{scratch}/rest/part-0002.parquet", f"{scratch}/lines/part-0002.parquet")
    stream = run(spark, f"{scratch}/out", f"{scratch}/lines")
    assert rows(stream.counts()) == brute_force(data, {"hello": 1, "world": 1})


def test_stream_keeps_no_group_per_token_and_carries_counts(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_stream, "FULL_EVERY", 2)
    data = sorted(random_lines(8), key=lambda r: (r[1], r[0])) + [(7000, None, "hello\tlate"), (7001, None, "hello")]
    write_line_files(f"{scratch}/lines", data, [range(k, min(k + 61, len(data))) for k in range(0, len(data), 61)])
    stream = TokenStream(spark, f"{scratch}/out", seeds(spark))
    source = spark.readStream.schema(TOKEN_LINES).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/lines")
    query = stream.start(source, {"availableNow": True})
    query.awaitTermination()
    assert len(query.recentProgress) >= 5
    assert all(not progress["stateOperators"] for progress in query.recentProgress)
    timed = brute_force(data[:-2], {"hello": 1, "world": 1})
    hello = max(count for *_, token, count in timed if token == "hello")
    assert rows(stream.counts()) == sorted([*timed, (7000, 1, "hello", hello + 1), (7000, 2, "late", 1), (7001, 1, "hello", hello + 2)])
