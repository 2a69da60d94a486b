"""Removal of passages that stand earlier in the corpus, by super-k-mer partitioning.

A window is a run of consecutive words of one document. Its minimiser is the least
hash among its short word runs. Neighbouring windows mostly share their minimiser;
such a stretch is a super-k-mer. It travels as one packed string to the bucket of
its minimiser, where all windows with the same words meet and sorting finds the
earliest of each. Every later one is a repeat, and the words it covers go.

A minimiser that stands in a large share of all stretches would fill one bucket.
Stretches with such a minimiser are sent window by window, to the bucket of the
window's own hash. Before anything is sent, stretches that repeat within a slice of
documents are settled on the spot, so a passage in very many documents is sent about
once for each slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.words import Words, mix64, shingle_hashes, split_bytes, split_words, text_slices, word_hashes

#: Words in the runs that minimisers are chosen from.
MINIMISER_WORDS = 4
#: A minimiser in more than one of so many stretches is dealt out by window. There are at most twice as many.
HOT_SHARE = 2000
#: Packed text that a bucket should hold. A stretch repeats about two thirds of its words in its neighbours.
BUCKET_BYTES = 24 << 20
STRETCHED = 3

_PACKED = "bucket int, packed binary, spans binary, repeats binary"
_SPAN = np.dtype([("doc_id", np.int64), ("start", np.int32), ("length", np.int32)])
_REPEAT = np.dtype([("doc_id", np.int64), ("start", np.int32), ("stop", np.int32)])


def _stretches(words: Words, size: int, hot: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last window of each stretch, its text, and the hash that chooses its bucket."""
    hashes = word_hashes(words)
    runs, _ = shingle_hashes(hashes, np.array([0, len(hashes)]), MINIMISER_WORDS)
    counts = np.maximum(words.counts() - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    windows = np.arange(len(text)) + np.repeat(words.first[:-1] - np.cumsum(counts) + counts, counts)
    if not len(windows):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    width, least = 1, runs
    while 2 * width <= size - MINIMISER_WORDS + 1:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[windows], least[windows + size - MINIMISER_WORDS + 1 - width])
    single = np.isin(least, hot)
    if single.any():
        at = windows[single]
        own = np.zeros(len(at), np.uint64)
        for k in range(size):
            own = mix64(own + hashes[at + k] + np.uint64(k + 1))
        least[single] = own
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | single[1:]
    begins = np.flatnonzero(new)
    return windows[begins], windows[np.append(begins[1:], len(least)) - 1], text[begins], least[begins]


def _hot_minimisers(docs: DataFrame, size: int) -> np.ndarray:
    """Minimisers of a large share of all stretches, from counts over every text.

    A minimiser counts in the slices of documents where its share is at least half
    of the one asked for, which bounds what a slice reports and what comes back.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            *_, least = _stretches(split_words(batch.column("text")), size, np.zeros(0, np.uint64))
            found, counts = np.unique(least, return_counts=True)
            often = counts * 2 * HOT_SHARE >= len(least)
            columns = [np.append(found[often].view(np.int64), 0), np.append(counts[often], 0), np.append(0 * counts[often], len(least))]
            yield pa.record_batch([pa.array(x, pa.int64()) for x in columns], names=["minimiser", "n", "total"])

    counted = docs.select("text").mapInArrow(count, "minimiser bigint, n bigint, total bigint")
    sums = counted.groupBy("minimiser").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    total = sums.agg(F.sum("total")).first()[0] or 0
    # Small corpora have no hot buckets worth splitting: a few hundred stretches fit anywhere.
    hot = sums.where((F.col("n") > 256) & (F.col("n") * 2 * HOT_SHARE >= total)).select("minimiser").collect()
    return np.array([row.minimiser for row in hot], np.int64).view(np.uint64)


def _pack(docs: DataFrame, size: int, buckets: int, hot: np.ndarray) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3).compress
        for batch in text_slices(batches):
            batch = batch.take(pa.array(np.argsort(batch.column("doc_id").to_numpy(zero_copy_only=False), kind="stable")))
            words, doc_ids = split_words(batch.column("text")), batch.column("doc_id").to_numpy(zero_copy_only=False)
            first, last, text, least = _stretches(words, size, hot)
            if not len(first):
                continue
            whole, stop = words.data.tobytes(), last + size
            packed = [whole[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[stop - 1].tolist(), strict=True)]
            seen: dict[bytes, int] = {}
            fresh = np.array([seen.setdefault(x, i) == i for i, x in enumerate(packed)])
            start = first - words.first[text]
            repeats = np.zeros(int((~fresh).sum()), _REPEAT)
            repeats["doc_id"], repeats["start"] = doc_ids[text[~fresh]], start[~fresh]
            repeats["stop"] = repeats["start"] + (stop - first)[~fresh]
            bucket = (mix64(least) % np.uint64(buckets)).astype(np.int64)
            order = np.flatnonzero(fresh)[np.argsort(bucket[fresh], kind="stable")]
            rows = []
            for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                texts = [packed[i] for i in part]
                spans = np.zeros(len(part), _SPAN)
                spans["doc_id"], spans["start"], spans["length"] = doc_ids[text[part]], start[part], list(map(len, texts))
                rows.append((int(bucket[part[0]]), squeeze(b"".join(texts)), squeeze(spans.tobytes()), b"" if rows else repeats.tobytes()))
            yield pa.record_batch(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 3), strict=True)],
                names=["bucket", "packed", "spans", "repeats"],
            )

    return docs.select("doc_id", "text").mapInArrow(pack, _PACKED)


def _later_windows(data: bytes, spans: np.ndarray, size: int) -> np.ndarray:
    """Repeats among the stretches of one bucket: windows whose words start earlier elsewhere."""
    words = split_bytes(np.frombuffer(data, np.uint8), np.concatenate([[0], np.cumsum(spans["length"], dtype=np.int64)]))
    hashes, cuts = shingle_hashes(word_hashes(words), words.first, size)
    stretch = np.repeat(np.arange(len(spans)), np.diff(cuts))
    start = spans["start"][stretch] + np.arange(len(hashes)) - cuts[stretch]
    window = words.first[stretch] + np.arange(len(hashes)) - cuts[stretch]
    doc_id = spans["doc_id"][stretch]
    exact, numbers = np.zeros(len(hashes), np.int64), {}

    def sequence(first: int, last: int) -> list[bytes]:
        return data[words.starts[window[first]] : words.ends[window[last] + size - 1]].split()

    while True:
        order = np.lexsort((start, doc_id, exact, hashes))
        new = np.ones(len(order), bool)
        new[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (exact[order[1:]] != exact[order[:-1]])
        earliest = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        later, source = order[~new], earliest[~new]
        by_place = np.argsort(later)
        later, source = later[by_place], source[by_place]
        joined = np.zeros(len(later), bool)
        joined[1:] = (np.diff(later) == 1) & (np.diff(stretch[later]) == 0)
        steady = joined.copy()
        steady[1:] &= (np.diff(source) == 1) & (np.diff(stretch[source]) == 0)

        # Equal hashes are held against the words themselves, a run of windows at a time.
        heads = np.flatnonzero(~steady)
        runs = zip(heads.tolist(), np.append(heads[1:], len(later)).tolist(), strict=True) if len(heads) else ()
        unlike = [hashes[later[a:b]] for a, b in runs if sequence(later[a], later[b - 1]) != sequence(source[a], source[b - 1])]
        if not unlike:
            break
        for i in np.flatnonzero(np.isin(hashes, np.concatenate(unlike))).tolist():  # these are told apart by their words
            exact[i] = numbers.setdefault(b" ".join(sequence(i, i)), len(numbers) + 1)
    out = np.zeros(int((~joined).sum()), _REPEAT)
    heads = np.flatnonzero(~joined)
    out["doc_id"], out["start"] = doc_id[later[heads]], start[later[heads]]
    out["stop"] = start[later[np.append(heads[1:], len(later)) - 1]] + size if len(heads) else 0
    return out


def repeated_spans(docs: DataFrame, size: int = 20) -> DataFrame:
    """``doc_id, start, stop``: word ranges covered by windows that also start earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the same one.
    Ranges of a document may overlap. Together they cover every word of every such
    window, and no other.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = -(-total * STRETCHED // BUCKET_BYTES) + 1

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        bucket, parts = None, []

        def found() -> pa.RecordBatch:
            spans = np.concatenate([np.frombuffer(expand(x), _SPAN) for _, x in parts])
            return _records(_later_windows(b"".join(expand(x) for x, _ in parts), spans, size))

        for batch in batches:
            for row in batch.to_pylist():
                if row["bucket"] != bucket and parts:
                    yield found()
                    parts = []
                bucket = row["bucket"]
                parts.append((row["packed"], row["spans"]))
                if row["repeats"]:
                    yield _records(np.frombuffer(row["repeats"], _REPEAT))
        if parts:
            yield found()

    packed = _pack(docs, size, buckets, _hot_minimisers(docs, size))
    dealt = packed.repartition(buckets, "bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(settle, "doc_id bigint, start int, stop int")


def _records(repeats: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(repeats[name].copy()) for name in _REPEAT.names], names=list(_REPEAT.names))


def remove_repeats(docs: DataFrame, size: int = 20) -> DataFrame:
    """Drop the words of windows of ``size`` words that stand earlier in the corpus.

    ``docs`` has a unique ``doc_id bigint`` and ``text``; other columns are ignored. Returns
    ``doc_id, n_words, n_removed, text``, where the text is what is left, joined by
    single spaces. All windows are judged on the texts as given. Texts that are null,
    empty or shorter than a window keep all their words.
    """
    merged = repeated_spans(docs, size).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            counts, removed, texts = [], [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                words = (text or "").encode().split()
                counts.append(len(words))
                if spans:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, [x["start"] for x in spans], 1)
                    np.add.at(edges, [x["stop"] for x in spans], -1)
                    left = np.cumsum(edges)[:-1] == 0
                    words = [words[i] for i in np.flatnonzero(left)]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words).decode())
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())]
            yield pa.record_batch(columns, names=["doc_id", "n_words", "n_removed", "text"])

    return (
        docs.select("doc_id", "text")
        .join(merged, "doc_id", "left")
        .mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, text string")
    )

