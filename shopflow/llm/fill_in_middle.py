"""Fill-in-the-middle training texts: a text's middle moves to its end, behind markers.

A text is cut twice, after whole words or characters, into prefix, middle and suffix.
Cuts are wanted both as code points and as bytes. The two differ only by the characters
that take several bytes, so these alone are indexed, with their excess bytes; between
them, converting a cut is plain arithmetic.

All choices come from a hash of the document's id, so reruns agree and no order matters.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.words import split_bytes, text_buffers, text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


@dataclass
class WideCharacters:
    """The characters of some UTF-8 bytes that take more than one byte."""

    places: np.ndarray  # of their first bytes
    excess: np.ndarray  # bytes beyond one, summed over all characters before each, and over all

    @classmethod
    def of(cls, data: np.ndarray) -> WideCharacters:
        places = np.flatnonzero(data >= 0xC0)
        heads = data[places]
        return cls(places, np.concatenate([[0], np.cumsum(1 + (heads >= 0xE0).astype(np.int64) + (heads >= 0xF0))]))

    def to_characters(self, cuts: np.ndarray) -> np.ndarray:
        """Code points before each byte cut."""
        return cuts - self.excess[np.searchsorted(self.places, cuts)]

    def to_bytes(self, cuts: np.ndarray) -> np.ndarray:
        """Bytes before each code point cut."""
        return cuts + self.excess[np.searchsorted(self.places - self.excess[:-1], cuts)]


def _word_cuts(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's number of words with the space before them (space at the end is one more), and a cut for each draw."""
    words = split_bytes(data, offsets)
    count = words.counts()
    last = offsets[:-1].copy()
    last[count > 0] = words.ends[words.first[1:][count > 0] - 1]
    n = count + (last < offsets[1:])
    after = draws % (n + 1)
    cuts = np.where(after == 0, offsets[:-1], offsets[1:])
    inside = (after > 0) & (after <= count)
    cuts[inside] = words.ends[(words.first[:-1] + after - 1)[inside]]
    return n, cuts


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80, unit: str = "words") -> DataFrame:
    """Rearrange ``percent`` of the texts: ``doc_id, n, form, prefix_chars, middle_chars, text``.

    ``docs`` has ``doc_id bigint`` and ``text``; other columns are ignored. ``n`` is the number
    of units that a text may be cut after: ``words`` (with the space before them; space at the end is a
    unit of its own) or ``characters``. ``form`` is ``psm`` (prefix, suffix, middle) or, for
    ``suffix_first`` percent of the rearranged texts, ``spm`` (suffix, prefix, middle). Texts that are
    null (counted as empty), empty or hold a marker stay as they are, which is ``plain``, with null lengths.
    """

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids = batch.column("doc_id").to_pylist()
            digests = [hashlib.sha256(f"{seed}:{x}".encode()).digest() for x in ids]
            draws = np.array([struct.unpack(">4I", x[:16]) for x in digests], np.int64).reshape(-1, 4)
            data, offsets = text_buffers(batch.column("text"))
            wide = WideCharacters.of(data)
            if unit == "words":
                (n, one), (_, two) = (_word_cuts(data, offsets, draws[:, k]) for k in (0, 1))
            else:
                begin = wide.to_characters(offsets)
                n = np.diff(begin)
                one, two = (wide.to_bytes(begin[:-1] + draws[:, k] % (n + 1)) for k in (0, 1))
            edges = np.column_stack([offsets[:-1], np.minimum(one, two), np.maximum(one, two), offsets[1:]])
            lengths = np.diff(wide.to_characters(edges.ravel()).reshape(-1, 4), axis=1)
            raw, texts, forms = data.tobytes(), [], []
            for (a, b, c, d), draw in zip(edges.tolist(), draws.tolist(), strict=True):
                text = raw[a:d]
                plain = not text or draw[2] % 100 >= percent or any(mark.encode() in text for mark in (PREFIX, SUFFIX, MIDDLE))
                forms.append("plain" if plain else "spm" if draw[3] % 100 < suffix_first else "psm")
                if not plain:
                    parts = [PREFIX.encode() + raw[a:b], SUFFIX.encode() + raw[c:d]]
                    text = b"".join([*(parts if forms[-1] == "psm" else parts[::-1]), MIDDLE.encode(), raw[b:c]])
                texts.append(text)
            plain = np.array([form == "plain" for form in forms], bool)
            columns = [
                batch.column("doc_id"),
                pa.array(n, pa.int64()),
                pa.array(forms, pa.string()),
                *(pa.array(lengths[:, k], pa.int64(), mask=plain) for k in (0, 1)),
                pa.array(texts, pa.binary()).cast(pa.string()),
            ]
            yield pa.record_batch(columns, names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"])

    return docs.select("doc_id", "text").mapInArrow(
        arrange, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, text string"
    )


def restore(text: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``text`` of."""

    def joined(first: str, second: str, order: str) -> Column:
        return F.regexp_replace(text, rf"(?s)\A{re.escape(first)}(.*?){re.escape(second)}(.*?){re.escape(MIDDLE)}(.*)\z", order)

    return F.when(form == "psm", joined(PREFIX, SUFFIX, "$1$3$2")).when(form == "spm", joined(SUFFIX, PREFIX, "$2$3$1")).otherwise(text)
