"""Sharded k-means against a plain loop over all vectors."""

import hashlib
import math
import random

import pytest

from shopflow.llm import jobs

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def plain(vectors, clusters=16, rounds=3):
    """Vectors by id; the clusters, distances and centroids after all rounds."""
    kept = {i: [math.floor(64 * x) for x in v] for i, v in vectors if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:clusters]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for i, v in kept.items()}

    for _ in range(rounds):
        homes = assign()
        for k in range(len(centroids)):
            own = [kept[i] for i, (_, home) in homes.items() if home == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    return assign(), centroids


@pytest.mark.parametrize("count", [0, 5, 300])
def test_equals_the_plain_loop(spark, scratch, count):
    rng = random.Random(count)
    centres = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(4)]
    # a third of all vectors are equal, which leaves some clusters empty
    rows = [(7 * i, centres[0] if i % 3 == 0 else [x + rng.gauss(0, 0.2) for x in centres[i % 4]], i % 4) for i in range(count)]
    odd = [None, [], [1.0] * 63, [1.0] * 65, [None] + [1.0] * 63, [math.nan] * 64, [math.inf] + [0.0] * 63]
    rows += [(10_000 + i, v, None) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    table.write.parquet(f"{scratch}/embeddings.parquet")
    stored = [(row.vec_id, row.embedding) for row in table.collect()]
    homes, centroids = plain(stored)
    found = jobs.cluster_embeddings(spark, scratch).collect()
    assert {row.vec_id: (row.distance, row.cluster) for row in found} == homes and len(found) == len(homes)
    for row in found:
        own = sum(distance for distance, cluster in homes.values() if cluster == row.cluster)
        digest = hashlib.sha256(",".join(map(str, centroids[row.cluster])).encode()).hexdigest()
        assert row[3:] == (own, sum(distance for distance, _ in homes.values()), digest)
