"""Toxic spans by a linear-chain conditional random field, and document scores from them.

Labels say only which documents are toxic. A word of a toxic document is taken for a
toxic token if it, or its beginning or end, is much commoner in toxic documents
than in clean ones. From these labelled tokens a two-state chain learns weights for
spellings and for how toxic tokens follow each other. Forward-backward then gives
each word its probability; a document's score rests on its likeliest word, on how
many such words it has, and on its length. The words over one half are the offending spans.

The model is fitted on a bounded sample of labelled documents. Every document is
scored on its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.words import span_hasher, text_buffers, text_slices

#: Labelled documents of each class that the model is fitted on, at most.
SAMPLE_PER_CLASS = 2000
#: Longer texts are left out of the sample (not of the scoring), so that it fits in the driver's memory.
SAMPLE_TEXT_BYTES = 1 << 16
#: Words in a chain. Longer texts are several chains.
CHAIN = 64
FEATURE_BITS = 18
#: How many times commoner in toxic texts than in clean ones a spelling must be, and by what log-likelihood.
LIFT = 4.0
SURPRISE = 6.0
#: Text that is scored at a time, which bounds the memory of its arrays.
_SLICE = 1 << 18


@dataclass
class Tokens:
    """Letter runs of some texts: character places, text numbers and hashed spellings."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    features: np.ndarray  # a row for each kind of spelling


def tokens(texts: pa.Array) -> Tokens:
    """Runs of letters, in lower case; every character beyond ASCII counts as a letter."""
    data, offsets = text_buffers(texts)
    data = data + np.uint8(32) * ((data - np.uint8(65)) < 26)
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & ((data[1:] - np.uint8(0x80)) < 0x1F)
    data = data + np.uint8(32) * accented
    letter = ((data - np.uint8(97)) < 26) | (data >= 128)
    begins, stops = letter.copy(), letter.copy()
    begins[1:] &= ~letter[:-1]
    stops[:-1] &= ~letter[1:]
    filled = np.diff(offsets) > 0
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[heads], stops[tails] = letter[heads], letter[tails]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashed = span_hasher(data)
    spans = [(starts, ends)]
    spans += [(starts, np.minimum(starts + n, ends)) for n in (3, 4, 5, 6, 7)]
    spans += [(np.maximum(ends - n, starts), ends) for n in (4, 6)]
    kinds = [(hashed(a, b) + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) for n, (a, b) in enumerate(spans)]
    features = np.array([x >> np.uint64(64 - FEATURE_BITS) for x in kinds]).astype(np.int32).reshape(len(spans), -1)
    first = np.searchsorted(starts, offsets)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    base = np.repeat(characters[offsets[:-1]], np.diff(first))
    return Tokens(characters[starts] - base, characters[ends] - base, first, features)


def _chains(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Row and column of each token when texts are laid out in rows of :data:`CHAIN`."""
    counts = np.diff(first)
    rows = -(-counts // CHAIN)
    within = np.arange(first[-1]) - np.repeat(first[:-1], counts)
    return np.repeat(np.cumsum(rows) - rows, counts) + within // CHAIN, within % CHAIN, int(rows.sum())


@dataclass
class Crf:
    """Weights of spellings for the toxic state, and the log weights of the four moves."""

    weights: np.ndarray
    moves: np.ndarray
    document: np.ndarray  # turns a document's features into its log-odds

    def marginals(self, found: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Each token's probability of the toxic state, and the expected number of each move."""
        row, column, rows = _chains(found.first)
        odds = np.ones((CHAIN, rows, 2))
        odds[column, row, 1] = np.exp(np.clip(self.weights[found.features].sum(axis=0), -30, 30))
        real = np.zeros((CHAIN, rows, 1), bool)
        real[column, row] = True
        step = np.exp(self.moves)
        ahead, behind = np.empty_like(odds), np.ones_like(odds)
        now = odds[0] if rows else odds[0, :0]
        for t in range(CHAIN):
            now = now if t == 0 else (now @ step) * odds[t]
            now = now / now.sum(axis=1, keepdims=True)
            ahead[t] = now
        for t in range(CHAIN - 2, -1, -1):
            back = (odds[t + 1] * behind[t + 1]) @ step.T
            behind[t] = np.where(real[t + 1], back / back.sum(axis=1, keepdims=True), 1.0)
        both = ahead * behind
        pairs = ahead[:-1, :, :, None] * step * (odds * behind)[1:, :, None, :]
        pairs = pairs / pairs.sum(axis=(2, 3), keepdims=True)
        return (both[..., 1] / both.sum(axis=2))[column, row], (pairs * real[1:, ..., None]).sum(axis=(0, 1))

    def scores(self, found: Tokens, chance: np.ndarray) -> np.ndarray:
        logits = _document_features(found, chance) @ self.document
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _document_features(found: Tokens, chance: np.ndarray) -> np.ndarray:
    counts = np.diff(found.first)
    text = np.repeat(np.arange(len(counts)), counts)
    top = np.full(len(counts), 1e-6)
    np.maximum.at(top, text, chance)
    top = np.clip(top, 1e-6, 1 - 1e-6)
    likely = np.bincount(text, np.where(chance > 0.5, chance, 0), minlength=len(counts))
    return np.column_stack([np.ones(len(counts)), np.log(top / (1 - top)) / 5, np.log1p(likely), np.log1p(counts) / 5])


def _parts(texts: pa.Array, toxic: np.ndarray) -> list[tuple[Tokens, np.ndarray]]:
    """The tokens and labels of some texts, a slice of texts at a time, which bounds the memory."""
    whole = pa.RecordBatch.from_arrays([texts, pa.array(toxic)], names=["text", "toxic"])
    slices = text_slices(iter([whole]), limit=_SLICE)
    return [(tokens(x.column("text")), x.column("toxic").to_numpy(zero_copy_only=False)) for x in slices]


def _token_labels(parts: list[tuple[Tokens, np.ndarray]]) -> list[np.ndarray]:
    """Tokens of toxic texts with a spelling that is much commoner in toxic texts."""
    if not parts:
        return []
    toxic = np.concatenate([known for _, known in parts])
    odds, size = toxic.sum() / max(1, (~toxic).sum()), 1 << FEATURE_BITS
    texts = [np.repeat(np.arange(len(known)), np.diff(found.first)) for found, known in parts]
    guilty = [np.zeros(len(text), bool) for text in texts]
    for kind in range(len(parts[0][0].features) if parts else 0):
        bad, good = np.zeros(size), np.zeros(size)
        for (found, known), text in zip(parts, texts, strict=True):
            seen = np.unique(text.astype(np.int64) * size + found.features[kind])
            of_toxic = known[seen // size]
            bad += np.bincount((seen % size)[of_toxic], minlength=size)
            good += np.bincount((seen % size)[~of_toxic], minlength=size)
        expected = np.maximum((bad + good) * toxic.mean(), 1e-9)
        surprise = bad * np.log(np.maximum(bad, 1) / expected) - (bad - expected)
        telling = (bad >= LIFT * (good + 0.5) * odds) & (surprise > SURPRISE)
        for (found, _), own in zip(parts, guilty, strict=True):
            own |= telling[found.features[kind]]
    return [own & known[text] for (_, known), text, own in zip(parts, texts, guilty, strict=True)]


def _logistic(inputs: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small ridge, by Newton steps that never lose ground."""

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return float(np.logaddexp(0, logits).sum() - logits[known].sum() + weights @ weights / 2)

    weights = np.zeros(inputs.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        bend = (inputs.T * (chance * (1 - chance))) @ inputs + np.eye(len(weights))
        step = np.linalg.solve(bend, inputs.T @ (known - chance) - weights)
        while loss(weights + step) > loss(weights) and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights + step
    return weights


def fit(texts: pa.Array, toxic: np.ndarray, rounds: int = 12) -> Crf:
    """Fit the chain on two thirds of the texts and the document scores on the others."""
    if not len(texts):  # nothing to learn from: no document is taken for toxic
        return Crf(np.full(1 << FEATURE_BITS, -0.5), np.zeros((2, 2)), np.array([-5.0, 0.0, 0.0, 0.0]))
    own = np.arange(len(texts)) % 3 != 0
    parts = _parts(texts.filter(pa.array(own)), toxic[own])
    labels = [x.astype(float) for x in _token_labels(parts)]
    size = 1 << FEATURE_BITS
    model = Crf(np.full(size, -0.5), np.zeros((2, 2)), np.zeros(4))
    observed = np.zeros((2, 2))
    for (found, _), label in zip(parts, labels, strict=True):
        row, column, rows = _chains(found.first)
        state = np.full((CHAIN, rows), -1)
        state[column, row] = label
        real = state[1:] >= 0
        observed += np.bincount(2 * state[:-1][real] + state[1:][real], minlength=4).reshape(2, 2)
    squares, moved = np.full(size, 1e-6), np.full((2, 2), 1e-6)
    for _ in range(rounds):
        slope, turn = -0.01 * (model.weights + 0.5), observed - 0.01 * model.moves
        for (found, _), label in zip(parts, labels, strict=True):
            chance, expected = model.marginals(found)
            turn = turn - expected
            for kind in found.features:
                slope += np.bincount(kind, label - chance, minlength=size)
        squares += slope**2
        model.weights += 0.3 * slope / np.sqrt(squares)
        moved += turn**2
        model.moves += 0.1 * turn / np.sqrt(moved)
    known, inputs = toxic[~own], [np.zeros((0, 4))]
    for found, _ in _parts(texts.filter(pa.array(~own)), known):
        inputs.append(_document_features(found, model.marginals(found)[0]))
    inputs = np.concatenate(inputs)
    model.document = _logistic(inputs, known)
    return model


def train(docs: DataFrame, labels: DataFrame) -> Crf:
    """Fit on ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic`` 0 or 1) covers.

    At most :data:`SAMPLE_PER_CLASS` documents of each class are used, those with the
    smallest hashes of their ids, so reruns use the same. Rows without a label or a text, and texts over
    :data:`SAMPLE_TEXT_BYTES`, are left out.
    """
    known = labels.where(F.col("toxic").isin(0, 1))
    chosen = [known.where(F.col("toxic") == x).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS) for x in (0, 1)]
    picked = F.broadcast(chosen[0].union(chosen[1]).select("doc_id", "toxic"))  # at most twice SAMPLE_PER_CLASS rows
    short = F.octet_length("text") <= SAMPLE_TEXT_BYTES
    sample = docs.select("doc_id", "text").where(short).join(picked, "doc_id").toArrow().sort_by("doc_id")
    model = fit(sample.column("text").combine_chunks(), sample.column("toxic").to_numpy() == 1)
    del sample
    pa.default_memory_pool().release_unused()  # later jobs share the driver's memory
    return model


def score(docs: DataFrame, model: Crf) -> DataFrame:
    """``doc_id, score, spans`` of every whole text; a null text counts as empty.

    ``score`` is the probability that the document is toxic; ``spans`` are the places of
    the words that are more likely toxic than not, in characters, end exclusive.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=_SLICE):
            found = tokens(batch.column("text"))
            chance, _ = model.marginals(found)
            bad = np.flatnonzero(chance > 0.5)
            cuts = np.searchsorted(bad, found.first).astype(np.int32)
            places = pa.StructArray.from_arrays(
                [pa.array(x[bad].astype(np.int32)) for x in (found.starts, found.ends)], names=["start", "end"]
            )
            columns = [batch.column("doc_id"), pa.array(model.scores(found, chance)), pa.ListArray.from_arrays(pa.array(cuts), places)]
            yield pa.record_batch(columns, names=["doc_id", "score", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        scored, "doc_id bigint, score double, spans array<struct<start:int,end:int>>"
    )


def toxicity(text: Column, model: Crf) -> Column:
    """The score alone, as a column, for filtering documents where they are."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        whole = pa.RecordBatch.from_arrays([texts], names=["text"])
        parts = [np.zeros(0)]
        for batch in text_slices([whole], limit=_SLICE):
            found = tokens(batch.column("text"))
            parts.append(model.scores(found, model.marginals(found)[0]))
        return pa.array(np.concatenate(parts))

    return scored(text)
