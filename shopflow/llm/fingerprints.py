"""Document fingerprints: one-permutation MinHash with optimal densification and packed bits.

Every five-word shingle is hashed once. The top bits of the hash choose a bin, and
each bin keeps its smallest hash. An empty bin takes the value of a bin that a fixed
sequence of tries, the same for all texts, finds filled. Only the low-order byte of
each bin is stored. Two fingerprints agree in a bin by chance once in 256 times,
which the likeness corrects for.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.words import mix64, shingle_hashes, split_words, text_slices, word_hashes

SHINGLE_WORDS = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
_CHANCE = 1 / 256
_EMPTY = np.uint64(2**64 - 1)


def fill_empty_bins(least: np.ndarray, filled: np.ndarray) -> None:
    """Give each empty bin of a row the value of a filled one, in place; rows without any stay as they are.

    The tries depend on the bin alone, so rows that are alike mostly copy the same bins.
    """
    rows, bins = np.nonzero(~filled & filled.any(axis=1)[:, None])
    count, turn = np.uint64(least.shape[1]), 0
    while len(rows):
        turn += 1
        tried = (mix64(bins.astype(np.uint64) + np.uint64(turn << 16)) % count).astype(np.int64)
        found = filled[rows, tried]
        least[rows[found], bins[found]] = least[rows[found], tried[found]]
        rows, bins = rows[~found], bins[~found]


def fingerprints(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One row of :data:`BINS` bytes for each text, and which texts have words.

    Texts without words have a row of zeros.
    """
    words = split_words(texts)
    hashes, cuts = shingle_hashes(word_hashes(words), words.first, SHINGLE_WORDS)
    least = np.full(len(texts) * BINS, _EMPTY)
    text = np.repeat(np.arange(len(texts)), np.diff(cuts))
    np.minimum.at(least, text * BINS + (hashes >> np.uint64(64 - BIN_BITS)).astype(np.int64), hashes)
    least = least.reshape(-1, BINS)
    filled = least != _EMPTY
    some = filled.any(axis=1)
    fill_empty_bins(least, filled)
    least[~some] = 0
    return (mix64(least) & np.uint64(255)).astype(np.uint8) * some[:, None], some


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Estimated Jaccard similarity of the shingle sets, row by row, from 0 to 1.

    Two texts without words are alike; one without words is unlike any with words.
    """
    same = (a[0] == b[0]).mean(axis=1)
    return np.where(a[1] & b[1], np.clip((same - _CHANCE) / (1 - _CHANCE), 0, 1), a[1] == b[1])


def with_next(docs: DataFrame, ranges: int) -> DataFrame:
    """``docs`` (unique ``doc_id`` and other columns) parted and sorted so that each row's
    successor by ``doc_id`` follows it in its partition; the first follows the last.

    The ids are cut into about ``ranges`` ranges at ids that occur. The row that
    begins a range is also sent to the end of the range before, marked ``borrowed``.
    Only the ids at the cuts pass through the driver.
    """
    at = [i / ranges for i in range(1, ranges)] or [0.5]
    low, cuts = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", at, ranges * 20)).first()
    begins = np.unique(np.array([low, *(cuts or [])] if low is not None else [0], np.int64))

    @F.pandas_udf("array<int>")
    def parts(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(begins, ids, "right") - 1
        first = begins[own] == ids
        return pd.Series([[x, (x - 1) % len(begins)] if y else [x] for x, y in zip(own.tolist(), first, strict=True)])

    sent = docs.select("*", F.posexplode(parts("doc_id")).alias("borrowed", "range"))
    return sent.repartition("range").sortWithinPartitions("range", "borrowed", "doc_id")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edit of it whose second half comes from the next document.

    ``docs`` has a unique ``doc_id`` and ``text`` (null counts as empty). In the edit,
    the last half of the code points, rounded down, gives way to as many from the
    start of the next document by ``doc_id``, or to all it has. Returns ``doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in text_slices(batches):
            rows = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks().to_batches()[0]
            last = rows.slice(rows.num_rows - 1)
            texts = [text or "" for text in rows.column("text").to_pylist()]
            edits = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(texts, texts[1:])]
            marks = fingerprints(rows.column("text"))
            own, following = (marks[0][:-1], marks[1][:-1]), (marks[0][1:], marks[1][1:])
            edited = fingerprints(pa.array(edits, pa.large_string()))
            columns = {
                "doc_id": rows.column("doc_id")[:-1],
                "n_chars": pa.array(map(len, texts[:-1]), pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edits], pa.string()),
                "fingerprint": pa.array([base64.b64encode(x).decode() for x in own[0]], pa.string()),
                "edited_fingerprint": pa.array([base64.b64encode(x).decode() for x in edited[0]], pa.string()),
                "near_edited": pa.array(likeness(own, edited), pa.float64()),
                "near_next": pa.array(likeness(own, following), pa.float64()),
            }
            owned = pa.array(rows.column("borrowed").to_numpy()[:-1] == 0)
            yield pa.record_batch(list(columns.values()), names=list(columns)).filter(owned)

    return with_next(docs.select("doc_id", "text"), ranges).mapInArrow(
        compare,
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
