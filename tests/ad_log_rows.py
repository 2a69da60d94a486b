"""Made-up ad-log messages, their arrival batches, and the blacklist loop written as a plain Python loop."""

import datetime as dt
import os
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

UTC = dt.timezone.utc
START = dt.datetime(2019, 1, 10, 10, 0, 0, tzinfo=UTC)

# (arrival batch, message) for a threshold of 2
FIXTURE = [
    (0, "1547114400000 N a u1 1"),
    (0, "1547114401000 N a u1 1"),
    (0, "1547114402000 N a u1 1"),
    (0, "1547114403000 N a u2 1"),
    (0, "1547114460000 N b u2 2"),
    (1, "1547114461000 N a u1 2"),
    (1, "1547114462000 N b u2 2"),
    (1, "1547114463000 N a u3 3"),
    (1, "1547114464000 N a u3 4"),
    (1, "oops N a"),
    (2, "1547200800000 N a u1 1"),
    (2, "1547200801000 S c u3 3"),
]


def log_rows(messages, seconds=5):
    """``(log_id, arrival_ts, value)`` with batch ``b`` arriving ``b * seconds`` after START."""
    out = []
    for i, (batch, value) in enumerate(messages):
        out.append((i + 1, START + dt.timedelta(seconds=batch * seconds, milliseconds=10 * i), value))
    return out


def write_files(folder, rows, groups):
    """Write ``rows`` as one Parquet file per group of indexes, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    for n, idx in enumerate(groups):
        part = [rows[i] for i in idx]
        table = pa.table(
            {
                "log_id": pa.array([r[0] for r in part], pa.int64()),
                "arrival_ts": pa.array([r[1] for r in part], pa.timestamp("us", tz="UTC")),
                "value": pa.array([r[2] for r in part], pa.string()),
            }
        )
        path = f"{folder}/part-{n:04d}.parquet"
        pq.write_table(table, path)
        os.utime(path, (1_600_000_000 + n * 10, 1_600_000_000 + n * 10))


def simulate(rows, banned, threshold, seconds=5):
    """The blacklist loop batch by batch: admitted log ids and ban batch per user."""
    batches = defaultdict(list)
    for log_id, arrival, value in rows:
        parts = value.split(" ")
        if len(parts) < 5 or not parts[0].isascii() or not parts[0].isdigit() or len(parts[0]) > 15:
            continue
        ms = int(parts[0])
        if ms > 253402300799999:
            continue
        batch = int(arrival.timestamp() * 1000) // (seconds * 1000)
        day = ms // 86_400_000
        batches[batch].append((log_id, day, parts[3], parts[4]))
    banned = set(banned)
    counts = defaultdict(int)
    admitted, bans = set(), {}
    for batch in sorted(batches):
        for log_id, day, user, ad in batches[batch]:
            if user in banned:
                continue
            admitted.add(log_id)
            counts[(day, ad, user)] += 1
        for (day, ad, user), n in counts.items():
            if n >= threshold and user not in banned:
                banned.add(user)
                bans[user] = batch
    return admitted, bans
