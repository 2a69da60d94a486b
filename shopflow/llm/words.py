"""Words and word shingles of whole texts, as NumPy arrays over Arrow batches.

A word is a longest run of characters other than space and the five ASCII
control characters from tab to carriage return. These are single bytes in
UTF-8, so the texts are cut as bytes, without decoding them. Hashes are 64
bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 4 << 20
_SEGMENT = 1 << 20
#: Longer words are hashed one by one: sums of powers modulo 2**64 can't tell some long words of two letters apart.
LONG_WORD = 32
_BASE = 0x9E3779B97F4A7C15 | 3  # odd, so it has an inverse modulo 2**64


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value over the whole word (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@dataclass
class Words:
    """The words of a run of texts: byte spans in ``data``, texts cut at ``first``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and where each begins; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find the words of each text; ``lower`` turns A-Z into a-z first."""
    return split_bytes(*text_buffers(texts), lower=lower)


def split_bytes(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """As :func:`split_words`, for texts that lie end to end and begin at ``offsets``."""
    if lower:
        data = data + np.uint8(32) * ((data - np.uint8(65)) < 26)
    solid = (data != 32) & ((data - np.uint8(9)) > 4)
    begins, stops = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    stops[:-1] &= ~solid[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[heads] = solid[heads]
    stops[tails] = solid[tails]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


_POWERS = _powers(_SEGMENT + 1, _BASE)
_INVERSES = _powers(_SEGMENT + 1, pow(_BASE, -1, 1 << 64))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, worked out about a megabyte at a time."""
    out = np.empty(len(words.starts), np.uint64)
    at = 0
    while at < len(out):
        low = words.starts[at]
        to = max(at + 1, int(np.searchsorted(words.ends, low + _SEGMENT, "right")))
        part = words.data[low : words.ends[to - 1]]
        powers, inverses = _POWERS, _INVERSES
        if len(part) > _SEGMENT:  # one word longer than a segment
            powers, inverses = _powers(len(part), _BASE), _INVERSES[:1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * powers[: len(part)], out=sums[1:])
        starts, ends = words.starts[at:to] - low, words.ends[at:to] - low
        out[at:to] = (sums[ends] - sums[starts]) * inverses[starts]
        at = to
    out = mix64(out)
    for i in np.flatnonzero(words.ends - words.starts > LONG_WORD).tolist():
        out[i] = xxhash.xxh3_64_intdigest(words.data[words.starts[i] : words.ends[i]].tobytes())
    return out


def shingle_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and where each text's runs begin.

    A text with fewer words, but at least one, has a single shingle: all of them.
    """
    counts = np.diff(first)
    runs = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
    cuts = np.concatenate([[0], np.cumsum(runs)])
    begins = np.arange(cuts[-1]) + np.repeat(first[:-1] - cuts[:-1], runs)
    stops = np.repeat(first[1:], runs)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    out = np.zeros(len(begins), np.uint64)
    short = bool((counts < size).any())
    for k in range(size):
        term = padded[begins + k]
        if short:
            term = np.where(begins + k < stops, term, np.uint64(0))
        out = mix64(out + term + np.uint64(k + 1))
    return out, cuts


def distinct_per_text(hashes: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order, and where each text's begin."""
    text = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(cuts)))


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``size`` words, A-Z in lower case, as sorted hashes."""
    words = split_words(texts, lower=True)
    return distinct_per_text(*shingle_hashes(word_hashes(words), words.first, size))


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text, or one row.

    Whole rows only: a very long text comes alone. This bounds the memory that
    the arrays above take beside the batch itself.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


def span_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes any byte spans of ``data``, overlapping ones too, in constant time each."""
    if len(data) > _SEGMENT:
        powers, inverses = _powers(len(data) + 1, _BASE), _powers(len(data) + 1, pow(_BASE, -1, 1 << 64))
    else:
        powers, inverses = _POWERS, _INVERSES
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    return lambda starts, ends: mix64((sums[ends] - sums[starts]) * inverses[starts])
