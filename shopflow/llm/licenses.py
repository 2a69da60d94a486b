"""Licence notices in texts, found with a bounded number of errors.

A notice with ``k`` errors allowed is cut into ``k + 1`` pieces; wherever it stands with no
more errors than that, at least one piece stands unchanged. One automaton finds the
pieces of all notices in a single pass. Around each find, the ``regex`` library's
error-bounded matching decides whether the notice is there, and where.

Texts are compared word by word: letters A-Z in lower case, one space between words,
and no punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from shopflow.llm.words import split_bytes, text_buffers, text_slices

#: Letters of a notice for each error that it may have.
LETTERS_PER_ERROR = 16


@dataclass(frozen=True)
class Notice:
    """A short notice, in normal form, that names a licence.

    The words of ``exact`` (names and versions) tell licences apart, so an error in them is no match.
    """

    label: str
    text: str
    exact: str = ""

    @property
    def errors(self) -> int:
        return len(self.text) // LETTERS_PER_ERROR


NOTICES = (
    Notice("mit", "under the mit license", "mit"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Notice("apache-2", "apache license version 2", "apache 2"),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "creative commons attribution noncommercial", "attribution noncommercial"),
    Notice("cc-by-sa", "creative commons attribution sharealike", "attribution sharealike"),
    Notice("gpl-2", "gnu general public license version 2", "gnu general 2"),
    Notice("gpl-3", "gnu general public license version 3", "gnu general 3"),
    Notice("lgpl", "gnu lesser general public license", "gnu lesser"),
    Notice("agpl", "gnu affero general public license", "gnu affero"),
    Notice("mpl-2", "mozilla public license version 2", "mozilla 2"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain"),
    Notice("all-rights-reserved", "all rights reserved", "all reserved"),
)


@dataclass
class NormalWords:
    """The words of some texts, each followed by a space, the last of a text by a line end."""

    text: str  # one character for each byte
    starts: np.ndarray
    first: np.ndarray  # each text's first word


def normal_words(texts: pa.Array) -> NormalWords:
    """Runs of digits, letters and all characters beyond ASCII."""
    data, offsets = text_buffers(texts)
    data = data + np.uint8(32) * ((data - np.uint8(65)) < 26)
    solid = ((data - np.uint8(48)) < 10) | ((data - np.uint8(97)) < 26) | (data >= 128)
    words = split_bytes(np.where(solid, data, np.uint8(32)), offsets)
    lengths = words.ends - words.starts
    starts = np.cumsum(lengths + 1) - lengths - 1
    out = np.full(int((lengths + 1).sum()), 32, np.uint8)
    at = np.flatnonzero(solid)
    out[at + np.repeat(starts - words.starts, lengths)] = data[at]
    last = words.first[1:][words.counts() > 0] - 1
    out[starts[last] + lengths[last]] = 10
    return NormalWords(out.tobytes().decode("latin-1"), starts, words.first)


class NoticeFinder:
    """Finds notices in normal words."""

    def __init__(self, notices: tuple[Notice, ...]):
        self.notices = notices
        self._fuzzy = [regex.compile(rf"(?b)(?<![^ \n])(?:{x.text}){{e<={x.errors}}}(?![^ \n])") for x in notices]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, notice in enumerate(notices):
            cuts = np.linspace(0, len(notice.text), notice.errors + 2).astype(int).tolist()
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(notice.text[a:b], []).append((number, b))
        self._pieces = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self._pieces.add_word(piece, uses)
        self._pieces.make_automaton()

    def _match(self, number: int, text: str, start: int) -> tuple[int, int, int] | None:
        """Start, end and errors of a notice that should begin near ``start``."""
        notice = self.notices[number]
        stop, errors = start + len(notice.text), notice.errors
        if text.startswith(notice.text, max(start, 0)) and text[start - 1 : start] in ("", " ", "\n") and text[stop] in " \n":
            return start, stop, 0
        if not errors:
            return None
        low = max(start - errors - 1, 0)
        near = text[low : stop + errors + 1]
        match = self._fuzzy[number].search(near)
        if not match or "\n" in match[0] or not set(notice.exact.split()) <= set(match[0].split()):
            return None
        edges = text[low + match.start() - 1 : low + match.start()] if low + match.start() else "", text[low + match.end()]
        return (low + match.start(), low + match.end(), sum(match.fuzzy_counts)) if all(x in ("", " ", "\n") for x in edges) else None

    def find(self, text: str) -> dict[tuple[int, int], tuple[int, int]]:
        """By start and number of the notice: its end and errors."""
        found, tried = {}, set()
        for last, uses in self._pieces.iter(text):
            for number, end in uses:
                place = (last + 1 - end, number)
                if place[0] > -LETTERS_PER_ERROR and place not in tried:
                    tried.add(place)
                    if match := self._match(number, text, place[0]):
                        found[match[0], number] = match[1:]
        return found


def license_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """``doc_id, n_words, found`` of every whole text.

    ``docs`` has ``doc_id bigint`` and ``text``; other columns are ignored. ``found`` lists the
    notices by place: ``label``, ``notice`` (its text), ``start`` and ``stop`` in words from 0, end exclusive, ``errors``
    (letters added, left out or changed) and ``score``, the share of the notice without errors. A null or
    empty text has no words and an empty list.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(notices)
        for batch in text_slices(batches):
            words = normal_words(batch.column("text"))
            found = sorted((*key, *value) for key, value in finder.find(words.text).items())
            start, number, stop, errors = np.array(found, np.int64).reshape(-1, 4).T
            begin, end = np.searchsorted(words.starts, start), np.searchsorted(words.starts, stop)
            doc = np.searchsorted(words.first, begin, "right") - 1
            size = np.array([len(x.text) for x in notices])[number]
            fields = {
                "label": pa.array([notices[x].label for x in number], pa.string()),
                "notice": pa.array([notices[x].text for x in number], pa.string()),
                "start": pa.array(begin - words.first[doc], pa.int64()),
                "stop": pa.array(end - words.first[doc], pa.int64()),
                "errors": pa.array(errors, pa.int32()),
                "score": pa.array(np.maximum(1 - errors / size, 0), pa.float64()),
            }
            cuts = np.searchsorted(doc, np.arange(batch.num_rows + 1)).astype(np.int32)
            places = pa.ListArray.from_arrays(pa.array(cuts), pa.StructArray.from_arrays(list(fields.values()), names=list(fields)))
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.diff(words.first), pa.int64()), places], names=["doc_id", "n_words", "found"])

    found = "struct<label:string,notice:string,start:bigint,stop:bigint,errors:int,score:double>"
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id bigint, n_words bigint, found array<{found}>")
