"""Scoring documents by the cross-entropy difference of two word n-gram models.

The target model is counted over the documents one wants more of, the background
model over all documents. Both know every run of one to three words that occurs, in
one shared vocabulary that grows with the corpus. A document whose mean loss is lower
under the target model than under the background model is like the target. Its own
words are taken out of both models before it is scored, so that no document is found
to be like the target merely for having been counted in it.

Documents are dealt into blocks. A block sends each n-gram that it holds once, with
its counts, to the part of the vocabulary that the n-gram's hash falls in. There the
counts of all blocks are summed and each block is answered, in the order in which it
asked. So neither the driver nor any task ever holds the whole model. Hashes have 56
bits: among a hundred billion n-grams, one in a million shares its hash with another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.words import Words, mix64, text_buffers, word_hashes

#: The most words of an n-gram.
LONGEST = 3
#: Observations that the shorter context counts for when a longer one is rare.
PRIOR = 50.0
#: The background's share in the target model's single words.
SHARED = 0.1
#: Text in a block, about, and the least number of parts of the vocabulary for each length.
BLOCK_BYTES = 14 << 20
LEAST_PARTS = 64

_HASH_BITS = 56
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _pack(numbers: np.ndarray) -> bytes:
    """Small numbers take little room: their bytes are put in order of weight and compressed."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * count, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<u8").ravel()


#: Space and control characters 0, ASCII punctuation 1, letters, digits and all others 2.
_KINDS = np.array([0 if x == 32 or 9 <= x <= 13 else 2 if x > 127 or chr(x).isalnum() else 1 for x in range(256)], np.uint8)


def _tokens(texts: pa.Array) -> Words:
    """The words of each text, and the runs of punctuation beside them."""
    data, offsets = text_buffers(texts)
    kinds = _KINDS[data]
    edges = np.ones(len(data) + 1, bool)
    edges[1:-1] = kinds[1:] != kinds[:-1]
    edges[offsets] = True
    cuts = np.flatnonzero(edges)
    solid = kinds[cuts[:-1]] > 0
    starts = cuts[:-1][solid]
    return Words(data, starts, cuts[1:][solid], np.searchsorted(starts, offsets))


def _hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, and where each text's words begin."""
    words = _tokens(texts)
    return word_hashes(words), words.first


def _ngrams(single: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """By length, the hashes of all n-grams and the places of their last words."""
    run = single
    place = (np.arange(len(single)) - np.repeat(first[:-1], np.diff(first))).astype(np.int32)
    for length in range(1, LONGEST + 1):
        if length > 1:
            run = np.concatenate([run[:1], mix64(run[:-1] * _ODD + single[1:])])
        ends = np.flatnonzero(place >= length - 1)
        yield run[ends] >> np.uint64(64 - _HASH_BITS), ends


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where each distinct value of an ordered array begins."""
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(new)


def _counted(grams: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-grams in order, how often each occurs, and how often where ``chosen``."""
    marked = np.sort(grams << np.uint64(1) | chosen.astype(np.uint64))
    starts = _starts(marked >> np.uint64(1))
    wanted = np.add.reduceat(marked & np.uint64(1), starts) if len(starts) else marked
    return marked[starts] >> np.uint64(1), np.diff(np.append(starts, len(marked))).astype(np.uint64), wanted


def _documents(block: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The documents of a block, and whether each is a target."""
    marks = block.column("is_target").to_numpy()
    docs, ids = block.filter(pa.array(~marks)), block.column("doc_id")
    targets = ids.filter(pa.array(marks)).drop_null()
    return docs, pc.is_in(docs.column("doc_id"), value_set=targets.combine_chunks()).to_numpy()


def _text(docs: pa.Table) -> pa.Array:
    return pa.concat_arrays([x.cast(pa.large_string()) for x in docs.column("text").chunks] or [pa.array([], pa.large_string())])


_ASKED = "block int, part int, n int, grams binary, total binary, target binary"
_ANSWERED = "block int, part int, n int, total binary, target binary, words bigint, target_words bigint, distinct bigint"


def _losses(docs: pa.Table, is_target: np.ndarray, answers: pa.Table, parts: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The number of words of each document, and its mean loss under the target and the background model."""
    single, first = _hashed(_text(docs))
    lengths = np.diff(first)
    doc = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    rows = sorted(answers.to_pylist(), key=lambda row: row["part"])
    words, target_words, distinct = (sum(row[x] for row in rows if row["part"] < parts) for x in ("words", "target_words", "distinct"))
    background = ratio = np.zeros(0)
    before: list[np.ndarray] = []
    for length, (grams, ends) in enumerate(_ngrams(single, first)):
        order = np.argsort(grams, kind="stable")  # so the documents of an n-gram are in order too
        grams, ends_by_gram = grams[order], ends[order]
        owner = doc[ends_by_gram]
        starts = _starts(grams)
        repeats = np.diff(np.append(starts, len(grams)))
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
        del grams, order
        runs = np.flatnonzero(new)
        own = np.diff(np.append(runs, len(new))).astype(np.int32)
        own = np.repeat(own, own)
        given = [row for row in rows if row["part"] // parts == length]
        counts = []
        for name, counted in (("target", is_target[owner]), ("total", np.ones(len(owner), bool))):
            sums = np.concatenate([_unpack(row[name], row["n"]) for row in given]).astype(np.int64)
            if len(starts):
                sums += np.add.reduceat(counted, starts, dtype=np.int64)
            counts.append(np.zeros(len(doc), np.float32))
            counts[-1][ends_by_gram] = np.repeat(sums, repeats) - own * counted
        del owner, own, ends_by_gram, new, runs
        if not length:
            background = (counts[1] + 1) / (words - lengths + distinct + 1)[doc]
            others = np.maximum(target_words - lengths * is_target, 0)[doc]
            ratio = np.divide(counts[0], others * background, out=np.ones(len(doc)), where=others > 0)
            ratio = (1 - SHARED) * ratio + SHARED
        else:
            seen, context = before[0][ends - 1], before[1][ends - 1]
            background[ends] = (counts[1][ends] + PRIOR * background[ends]) / (context + PRIOR)
            ratio[ends] = (counts[0][ends] / background[ends] + PRIOR * ratio[ends]) / (seen + PRIOR)
        before = counts
    return lengths, [-np.bincount(doc, np.log(x), len(lengths)) / np.maximum(lengths, 1) for x in (background * ratio, background)]


def score(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, target_loss, background_loss, score`` of every whole text.

    ``docs`` has ``doc_id bigint`` and ``text``, ``targets`` the ``doc_id`` of the target documents.
    Tokens are words. Losses are means per token, in nats; ``score`` is the background's
    less the target's, so higher is more like the target. Without words, all three are null.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(docs.sparkSession.sparkContext.defaultParallelism, size // BLOCK_BYTES + 1)
    bits = max(LEAST_PARTS, blocks - 1).bit_length() - (blocks <= LEAST_PARTS)
    parts = 1 << bits

    def ask(block: pa.Table) -> pa.Table:
        rows = []
        held, is_target = _documents(block)
        single, first = _hashed(_text(held))
        chosen = np.repeat(is_target, np.diff(first))
        floors = np.arange(parts, dtype=np.uint64) << np.uint64(_HASH_BITS - bits)
        for length, (grams, ends) in enumerate(_ngrams(single, first)):
            known, total, wanted = _counted(grams, chosen[ends])
            cuts = np.append(np.searchsorted(known, floors), len(known))
            for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                steps = np.diff(known[a:b], prepend=floors[k])
                rows.append((block["block"][0].as_py(), length * parts + k, b - a, _pack(steps), _pack(total[a:b]), _pack(wanted[a:b])))
        kinds = [pa.int32()] * 3 + [pa.binary()] * 3
        names = ["block", "part", "n", "grams", "total", "target"]
        return pa.table([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=names)

    def answer(asked: pa.Table) -> pa.Table:
        rows = asked.to_pylist()
        floor = np.uint64(rows[0]["part"] % parts) << np.uint64(_HASH_BITS - bits)
        grams = np.concatenate([floor + np.cumsum(_unpack(row["grams"], row["n"])) for row in rows])
        order = np.argsort(grams, kind="stable")
        starts = _starts(grams[order])
        repeats = np.diff(np.append(starts, len(grams)))
        cuts = np.cumsum([row["n"] for row in rows])[:-1]
        sums, others = [], []
        for name in ("total", "target"):
            own = np.concatenate([_unpack(row[name], row["n"]) for row in rows])
            everywhere = np.zeros_like(own)
            if len(own):
                everywhere[order] = np.repeat(np.add.reduceat(own[order], starts), repeats)
            sums.append(int(own.sum()))
            others.append([_pack(x) for x in np.split(everywhere - own, cuts)])
        columns = [*others, *([x] * len(rows) for x in (*sums, len(starts)))]
        kinds = [pa.binary()] * 2 + [pa.int64()] * 3
        names = ["block", "part", "n", "total", "target", "words", "target_words", "distinct"]
        return pa.table([*(asked[x] for x in names[:3]), *(pa.array(x, kind) for x, kind in zip(columns, kinds))], names=names)

    def rate(block: pa.Table, answers: pa.Table) -> pa.Table:
        held, is_target = _documents(block)
        lengths, (target, background) = _losses(held, is_target, answers, parts)
        columns = [pa.array(x, pa.float64(), mask=lengths == 0) for x in (target, background, background - target)]
        names = ["doc_id", "n_tokens", "target_loss", "background_loss", "score"]
        return pa.table([held["doc_id"], pa.array(lengths, pa.int64()), *columns], names=names)

    marks = targets.select("doc_id", F.lit(None).cast("string").alias("text"), F.lit(True).alias("is_target"))
    rows = docs.select("doc_id", "text", F.lit(False).alias("is_target")).union(marks)
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")).groupBy("block")
    answers = dealt.applyInArrow(ask, _ASKED).groupBy("part").applyInArrow(answer, _ANSWERED)
    return dealt.cogroup(answers.groupBy("block")).applyInArrow(
        rate, "doc_id bigint, n_tokens bigint, target_loss double, background_loss double, score double"
    )
