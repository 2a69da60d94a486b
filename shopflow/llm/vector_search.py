"""Exact search for the highest inner products, by branch and bound over dimensions.

Queries and candidates are packed into blocks, and each pair of blocks is scored on
its own. A block of candidates is stored dimension by dimension. A query adds up
its scores over a few dimensions at a time; before the next few, it drops the
candidates that could not reach its k-th best score even if their remaining parts
pointed its way. The longest such reach is the product of the remaining lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS_AT_ONCE = 16
QUERIES_IN_BLOCK = 512
CANDIDATES_IN_BLOCK = 4096
#: Candidate blocks that one task scores against a block of queries.
BLOCKS_IN_GROUP = 8

_LONGEST = 2**63 - 1


def _unpack(rows: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors (one per column) of a packed block; short vectors end in zeros."""
    rows = rows.values
    ids = rows.field("id").to_numpy(zero_copy_only=False)
    lists = rows.field("vector")
    sizes = np.diff(lists.offsets.to_numpy())
    cells = lists.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((sizes.max(initial=0), len(ids)), np.int64)
    row = np.repeat(np.arange(len(ids)), sizes)
    out[np.arange(len(cells)) - np.repeat(np.cumsum(sizes) - sizes, sizes), row] = cells
    return ids, out


def _fit(vectors: np.ndarray, dimensions: int, exact_floats: bool) -> np.ndarray:
    padded = np.zeros((dimensions, vectors.shape[1]), np.int64)
    padded[: len(vectors)] = vectors
    return padded.astype(np.float64 if exact_floats else object)


def _tails(vectors: np.ndarray) -> np.ndarray:
    """Length of each vector's part from each group of dimensions on."""
    squares = np.cumsum(np.square(vectors.astype(np.float64))[::-1], axis=0)[::-1]
    return np.sqrt(squares[::DIMENSIONS_AT_ONCE])


def best_of_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, best: list[list[tuple[int, int]]]
) -> None:
    """Merge a block of candidates into ``best``, each query's ``(-score, id)`` in order."""
    dimensions = max(len(queries), len(vectors), 1)
    largest = max(abs(int(x)) for y in (queries, vectors) for x in (y.max(initial=0), y.min(initial=0)))
    exact = dimensions * largest * largest < 2**53
    queries, vectors = _fit(queries, dimensions, exact), _fit(vectors, dimensions, exact)
    reach, own_reach = _tails(vectors), _tails(queries)
    for n, query_id in enumerate(query_ids):
        left = np.flatnonzero(ids != query_id)
        scores = np.zeros(len(left), vectors.dtype)
        least = -best[n][-1][0] if len(best[n]) == k else None
        for step, low in enumerate(range(0, dimensions, DIMENSIONS_AT_ONCE)):
            if least is not None:
                bound = scores.astype(np.float64) + reach[step, left] * own_reach[step, n]
                keep = bound >= least - 1e-9 * abs(least) - 1
                left, scores = left[keep], scores[keep]
            part = slice(low, low + DIMENSIONS_AT_ONCE)
            columns = vectors[part] if len(left) == vectors.shape[1] else vectors[part][:, left]
            scores = scores + queries[part, n] @ columns
        top = np.lexsort((ids[left], -scores))[:k] if exact else sorted(range(len(left)), key=lambda i: (-scores[i], ids[left[i]]))[:k]
        best[n] = sorted([*best[n], *((-int(scores[i]), int(ids[left[i]])) for i in top)])[:k]


def highest_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each query, the ``k`` rows other than itself with the highest inner products.

    ``vectors`` has a unique ``id bigint`` and ``vector array<bigint>``; rows where
    ``is_query`` holds are the queries, and all rows are candidates. Returns
    ``query_id, rank, id, score``, ties going to the smaller id; fewer than ``k`` rows
    if there are fewer candidates. Rows with a null id, a null vector or a null in
    the vector take no part. Vectors of different lengths compare as if the
    shorter ended in zeros. Scores beyond a bigint are returned as its limits.
    """
    whole = F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    rows = vectors.where(whole).select("id", "vector", F.coalesce(is_query, F.lit(False)).alias("asks"))
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    query_blocks = max(1, -(-n_queries // QUERIES_IN_BLOCK))
    blocks = max(1, -(-n_rows // CANDIDATES_IN_BLOCK))
    groups = -(-blocks // BLOCKS_IN_GROUP)

    def packed(part: DataFrame, name: str, count: int) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
        return part.groupBy(block.alias("block")).agg(F.collect_list(F.struct("id", "vector")).alias(name))

    def spread(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    asking = packed(rows.where("asks"), "queries", query_blocks).select(
        F.col("block").alias("query_block"), "queries", spread(groups).alias("group")
    )
    asked = packed(rows, "rows", blocks).select(
        (F.col("block") % groups).alias("group"), "rows", spread(query_blocks).alias("query_block")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[np.ndarray, np.ndarray, list[list[tuple[int, int]]]]] = {}
        for batch in batches:
            for block, queries, candidates in zip(*batch.columns, strict=True):
                if (key := block.as_py()) not in found:
                    ids, packed_queries = _unpack(queries)
                    found[key] = ids, packed_queries, [[] for _ in ids]
                ids, packed_queries, best = found[key]
                best_of_block(ids, packed_queries, *_unpack(candidates), k, best)
        hits = [(q, i, -s) for ids, _, best in found.values() for q, own in zip(ids.tolist(), best, strict=True) for s, i in own]
        columns = zip(*((q, i, max(-_LONGEST - 1, min(_LONGEST, s))) for q, i, s in hits)) if hits else ([], [], [])
        yield pa.record_batch([pa.array(x, pa.int64()) for x in columns], names=["query_id", "id", "score"])

    pairs = asked.join(asking, ["query_block", "group"]).select("query_block", "queries", "rows")
    hits = pairs.mapInArrow(search, "query_id bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
