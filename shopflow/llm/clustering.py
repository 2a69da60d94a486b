"""Lloyd's k-means over whole-number vectors, sharded by dimension.

Vectors are stored in chunks, and a chunk in blocks of columns. A block needs only its own
slice of the centroids to work out its share of all distances, exactly. The shares of a
chunk's blocks are added up, and the least sum names each vector's cluster. Then each
slice of the centroids is moved by the sums of its own columns. No task holds more than
a chunk and a slice, and the driver holds neither vectors nor centroids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.tables import keep

#: Columns in a block.
BLOCK_COLUMNS = 16
#: Vectors in a chunk, and distances (vectors times clusters), at most.
CHUNK_ROWS = 4096
CHUNK_DISTANCES = 1 << 20
#: Components must be smaller, so that every distance fits in a long.
TOO_LARGE = 1 << 27


def _blocks(vectors: DataFrame, clusters: int) -> DataFrame:
    """``chunk, block, ids, cells``: the ids stand with a chunk's first block."""
    rows = max(1, min(CHUNK_ROWS, CHUNK_DISTANCES // clusters))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                cells = pc.list_flatten(part.column("vector")).to_numpy().reshape(part.num_rows, -1)
                if (np.abs(cells) >= TOO_LARGE).any():
                    raise ValueError(f"a component is not smaller than {TOO_LARGE}")
                slices = [cells[:, x : x + BLOCK_COLUMNS] for x in range(0, cells.shape[1], BLOCK_COLUMNS)]
                ids = [part.column("id").to_pylist(), *[None] * (len(slices) - 1)]
                columns = [
                    pa.array([chunk] * len(slices), pa.int64()),
                    pa.array(range(len(slices)), pa.int32()),
                    pa.array(ids, pa.list_(pa.int64())),
                    pa.array([x.astype(np.int32).tobytes() for x in slices], pa.binary()),
                ]
                yield pa.record_batch(columns, names=["chunk", "block", "ids", "cells"])
                chunk += 1

    return vectors.select("id", "vector").mapInArrow(cut, "chunk bigint, block int, ids array<bigint>, cells binary")


def _assign(blocks: DataFrame, slices: DataFrame) -> DataFrame:
    """``chunk, ids, cluster, distance``: the nearest centroid of each vector of a chunk, the first of equally near ones."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                centroids = np.array(row["centroids"], np.int64)
                cells = np.frombuffer(row["cells"], np.int32).reshape(-1, centroids.shape[1]).astype(np.int64)
                shares = (cells**2).sum(axis=1)[:, None] - 2 * cells @ centroids.T + (centroids**2).sum(axis=1)
                columns = [[row["chunk"]], [row["ids"]], [len(centroids)], [shares.tobytes()]]
                kinds = [pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.binary()]
                yield pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, kinds)], names=["chunk", "ids", "clusters", "shares"])

    def nearest(chunk: pa.Table) -> pa.Table:
        sums = sum(np.frombuffer(x, np.int64) for x in chunk["shares"].to_pylist()).reshape(-1, chunk["clusters"][0].as_py())
        ids = next(x for x in chunk["ids"].to_pylist() if x is not None)
        columns = [[chunk["chunk"][0].as_py()], [ids], [sums.argmin(axis=1)], [sums.min(axis=1)]]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64())]
        return pa.table([pa.array(x, kind) for x, kind in zip(columns, kinds)], names=["chunk", "ids", "cluster", "distance"])

    placed = blocks.join(F.broadcast(slices), "block")  # a row for each block, together as large as the centroids
    shares = placed.mapInArrow(partial, "chunk bigint, ids array<bigint>, clusters int, shares binary")
    return shares.groupBy("chunk").applyInArrow(nearest, "chunk bigint, ids array<bigint>, cluster array<int>, distance array<bigint>")


def _move(blocks: DataFrame, slices: DataFrame, assigned: DataFrame, clusters: int) -> DataFrame:
    """``block, centroids``: each centroid's slice at the mean of its vectors, rounded down; empty ones stay."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                cluster = np.array(row["cluster"])
                cells = np.frombuffer(row["cells"], np.int32).reshape(len(cluster), -1)
                counted = np.column_stack([np.ones(len(cluster), np.int64), cells])
                own = sums.setdefault(row["block"], np.zeros((clusters, counted.shape[1]), np.int64))
                np.add.at(own, cluster, counted)
        columns = [pa.array(sums, pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())]
        yield pa.record_batch(columns, names=["block", "sums"])

    def move(old: pa.Table, added: pa.Table) -> pa.Table:
        centroids = np.array(old["centroids"][0].as_py(), np.int64)
        sums = sum(np.frombuffer(x, np.int64) for x in added["sums"].to_pylist()).reshape(clusters, -1)
        filled = sums[:, 0] > 0
        centroids[filled] = sums[filled, 1:] // sums[filled, :1]
        return pa.table([old["block"], pa.array([centroids.tolist()], pa.list_(pa.list_(pa.int64())))], names=["block", "centroids"])

    sums = blocks.select("chunk", "block", "cells").join(assigned.select("chunk", "cluster"), "chunk")
    sums = sums.mapInArrow(add, "block int, sums binary").groupBy("block")
    return slices.groupBy("block").cogroup(sums).applyInArrow(move, "block int, centroids array<array<bigint>>")


def lloyd(vectors: DataFrame, starts: DataFrame, rounds: int) -> tuple[DataFrame, DataFrame]:
    """Cluster ``vectors`` (unique ``id bigint``, ``vector array<bigint>``, all equally long).

    ``starts`` has the first centroids: ``cluster`` from 0 without gaps, and ``vector``. They must be few
    enough to be held by every task. Each round assigns every vector to the nearest centroid (squared
    distance; of equally near ones the first) and moves the centroids to the means, rounded
    down; then all vectors are assigned once more. Returns ``id, cluster, distance`` of each vector
    and ``cluster, vector`` of each centroid. Without vectors or starts, the first has no rows.
    """
    starts = keep(starts.select(F.col("cluster").cast("int").alias("cluster"), "vector"), "centroids")
    clusters = starts.count()
    blocks = keep(_blocks(vectors, max(clusters, 1)), "vector_blocks")
    block = F.sequence(F.lit(0), F.floor((F.size("vector") - 1) / BLOCK_COLUMNS).cast("int"))
    cut = F.transform(block, lambda x: F.slice("vector", x * BLOCK_COLUMNS + 1, F.lit(BLOCK_COLUMNS)))
    parts = starts.select("cluster", F.posexplode(cut).alias("block", "part"))
    ordered = F.sort_array(F.collect_list(F.struct("cluster", "part")))
    slices = keep(parts.groupBy("block").agg(F.transform(ordered, lambda x: x["part"]).alias("centroids")), "centroids")
    if not blocks.isEmpty():
        for _ in range(rounds):
            slices = keep(_move(blocks, slices, _assign(blocks, slices), clusters), "centroids")
    each = F.explode(F.arrays_zip("ids", "cluster", "distance")).alias("x")
    found = keep(_assign(blocks, slices).select(each).select(F.col("x.ids").alias("id"), "x.cluster", "x.distance"), "clusters")
    parts = slices.select("block", F.posexplode("centroids").alias("cluster", "part"))
    ordered = F.sort_array(F.collect_list(F.struct("block", "part")))
    return found, parts.groupBy("cluster").agg(F.flatten(F.transform(ordered, lambda x: x["part"])).alias("vector"))
