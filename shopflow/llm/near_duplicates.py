"""Near-duplicate documents by HyperMinHash registers, banding and an exact check.

A document is the set of its word shingles. A shingle's hash chooses one of 256
buckets; a bucket keeps the smallest hash as a register of 16 bits: its count of leading
zeros and the ten bits after the first one. An empty bucket copies another. Six
registers make a band, and documents that share a band are candidates: nearly no
unlike ones do, and of two that share four fifths of their shingles, all 42 bands
differ about three times in a million. A candidate pair whose sizes rule it out, or whose
registers agree far too rarely, chance agreement taken off, is dropped; for the
others, the full sets are compared.

Documents with equal sets stand for one another throughout, so exact copies cost no
comparisons. In a band, each set is first compared with one leader only. Once the
links found so far have joined sets into components, links between the sets of a band that still
lie in different components are sought by their rare shingles, so no link between
components is missed for want of a comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.components import connected_components
from shopflow.llm.fingerprints import fill_empty_bins
from shopflow.llm.rare_shingles import links_across
from shopflow.llm.tables import keep
from shopflow.llm.words import distinct_per_text, mix64, shingle_sets, text_slices

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
BAND_REGISTERS = 6
#: Chance that two registers of unlike sets agree: half the width of a mantissa step, summed over the exponents.
CHANCE = 2 / 3 / (1 << MANTISSA_BITS)
#: Standard errors by which an estimate may fall short before a pair is dropped.
MARGIN = 4
#: Orders in which a band's leader may come first. Few, so that similar sets have few leaders between them.
ORDERS = 4


def registers(hashes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """A row of :data:`BUCKETS` registers for each set of hashes."""
    count = len(cuts) - 1
    least = np.full(count * BUCKETS, 2**64 - 1, np.uint64)
    text = np.repeat(np.arange(count), np.diff(cuts))
    rest = (hashes << np.uint64(BUCKET_BITS)) >> np.uint64(1)  # under the mark of an empty bucket
    np.minimum.at(least, text * BUCKETS + (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), rest)
    least = least.reshape(count, BUCKETS)
    fill_empty_bins(least, least != 2**64 - 1)
    kept = least >> np.uint64(BUCKET_BITS)
    length = np.frexp(kept.astype(np.float64))[1]  # bits from the first one on
    length = np.where(length > 0, length - ((kept >> np.maximum(length - 1, 0).astype(np.uint64)) == 0), 0)
    below = np.maximum(length - 1 - MANTISSA_BITS, 0).astype(np.uint64)
    mantissa = (kept >> below) & np.uint64((1 << MANTISSA_BITS) - 1)
    zeros = np.minimum(64 - BUCKET_BITS - 1 - length, 62).astype(np.uint64)
    packed = (zeros << np.uint64(MANTISSA_BITS)) | mantissa
    return packed.astype(np.uint16)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, registers`` of each text; equal sets have equal keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, cuts = shingle_sets(batch.column("text"), size)
            counts = np.diff(cuts)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix64(hashes ^ np.uint64(salt)))]) for salt in (1, 2)]
            keys = np.column_stack([counts.astype(np.uint64), *(x[cuts[1:]] - x[cuts[:-1]] for x in sums)])
            columns = [
                batch.column("doc_id"),
                pa.array(counts, pa.int64()),
                pa.array([x.tobytes() for x in keys], pa.binary()),
                pa.array([x.tobytes() for x in registers(hashes, cuts)], pa.binary()),
            ]
            yield pa.record_batch(columns, names=["doc_id", "n_shingles", "set_key", "registers"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id bigint, n_shingles bigint, set_key binary, registers binary"
    )


def _likely(threshold: float) -> Column:
    """Whether two sets of registers (``ra``, ``rb``) of ``na`` and ``nb`` shingles may be similar."""

    @F.pandas_udf("boolean")
    def likely(a: pd.Series, b: pd.Series, n: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=bool)
        left, right = (np.frombuffer(b"".join(x), np.uint16).reshape(-1, BUCKETS) for x in (a, b))
        estimate = ((left == right).mean(axis=1) - CHANCE) / (1 - CHANCE)
        error = np.sqrt(threshold * (1 - threshold) / np.minimum(n, BUCKETS / 2))
        return pd.Series(estimate >= threshold - MARGIN * error)

    fits = F.least("na", "nb") >= threshold * F.greatest("na", "nb") - 1e-6
    return fits & likely("ra", "rb", F.least("na", "nb"))


def _compare(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have ``100 * common >= percent * union``."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(text_slices(batches, "ta"), "tb"):
            (left, at), (right, to) = (shingle_sets(batch.column(x), size) for x in ("ta", "tb"))
            pair = np.concatenate([np.repeat(np.arange(batch.num_rows), np.diff(x)) for x in (at, to)])
            _, union = distinct_per_text(*_grouped(np.concatenate([left, right]), pair, batch.num_rows))
            both, union = np.diff(at) + np.diff(to), np.diff(union)
            linked = 100 * (both - union) >= percent * union
            yield pa.record_batch([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(linked))

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("ta"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("tb"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "ta", "tb").mapInArrow(confirm, "a bigint, b bigint")


def _grouped(hashes: np.ndarray, group: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(group, kind="stable")
    return hashes[order], np.searchsorted(group[order], np.arange(count + 1))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group near-duplicate documents: ``doc_id, n_shingles, component_id, kept``.

    ``docs`` has a unique ``doc_id bigint`` and ``text``; other columns are ignored. Two
    documents are linked if their sets of ``size``-word shingles (A-Z in lower case; a
    shorter text is one shingle) share at least ``percent`` percent of their union.
    ``component_id`` is the smallest ``doc_id`` reached over links, and the document
    that has it is ``kept``. Documents without words, or null, are linked with nothing.
    So are documents with a null ``doc_id``: their ``component_id`` is null, and all are kept.
    """
    signed = keep(signatures(docs, size), "signatures")
    some = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = keep(some.groupBy("set_key").agg(F.min(F.struct("doc_id", "registers", "n_shingles")).alias("x")).select("x.*"), "sets")

    width = 2 * BAND_REGISTERS
    band = F.explode(
        F.transform(
            F.sequence(F.lit(0), F.lit(BUCKETS // BAND_REGISTERS - 1)),
            lambda i: F.struct(i.alias("i"), F.substring("registers", i * width + 1, F.lit(width)).alias("part")),
        )
    )
    bands = (
        sets.select("doc_id", band.alias("band")).select("doc_id", F.xxhash64("band.i", "band.part").alias("key"))
    )
    turn = F.struct(F.xxhash64(F.pmod("key", F.lit(ORDERS)), "doc_id").alias("turn"), "doc_id")
    shared = bands.groupBy("key").agg(F.min(turn)["doc_id"].alias("leader"), F.count("*").alias("n")).where("n > 1")
    members = keep(bands.join(shared.select("key", "leader"), "key"), "bands")

    own = sets.select(F.col("doc_id").alias("a"), F.col("registers").alias("ra"), F.col("n_shingles").alias("na"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("registers").alias("rb"), F.col("n_shingles").alias("nb"))

    pairs = members.select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b"))
    likely = pairs.where("a < b").distinct().join(own, "a").join(other, "b").where(_likely(percent / 100))
    likely = keep(likely.select("a", "b"), "pairs")
    asked = members.select("doc_id").distinct()  # both comparisons read these texts, not all
    texts = keep(docs.select("doc_id", "text").join(asked, "doc_id", "left_semi"), "texts")
    found = keep(_compare(likely, texts, size, percent), "links")

    groups = connected_components(found)
    placed = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    more = links_across(keep(placed, "placed"), sets, texts, size, percent, lambda pairs: _compare(pairs, texts, size, percent))
    if not more.isEmpty():
        groups = connected_components(found.union(more))

    joined = groups.select(F.col("node").alias("first"), "component")
    firsts = some.groupBy("set_key").agg(F.min("doc_id").alias("first")).join(joined, "first", "left")
    named = F.col("doc_id").isNotNull()
    component = F.when(named, F.coalesce("component", "first", "doc_id"))
    return signed.join(firsts, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (~named | (component == F.col("doc_id"))).alias("kept")
    )
