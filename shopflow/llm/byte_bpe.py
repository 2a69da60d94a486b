"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

A byte-level vocabulary lists byte strings by merge rank. Here each byte is
written as one printable character, the pieces become a sentencepiece BPE model
whose scores are the negative ranks (so the lowest rank merges first), and the
model's normaliser leaves text as it is. The model is serialised directly; no
tokenizer is trained. Texts are cut by the vocabulary's split pattern and each
cut is encoded on its own. Decoding maps ids back to their bytes.
"""

from __future__ import annotations

import base64
import functools
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from shopflow.llm.words import text_slices

#: How this vocabulary cuts a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Parts of texts whose ids an encoder keeps at hand. It starts afresh beyond this many.
CACHED_PARTS = 500_000

_NORMAL, _UNKNOWN, _BPE = 1, 2, 2


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a ``.tiktoken`` rank file (base64, rank), by rank."""
    with open(path, "rb") as file:
        ranked = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, file)}
    if sorted(ranked) != list(range(len(ranked))):
        raise ValueError(f"the ranks in {path} have gaps")
    return [ranked[rank] for rank in range(len(ranked))]


def byte_letters() -> list[str]:
    """One character for each byte value: U+0100 onwards holds 256 letters without a space."""
    return [chr(0x100 + value) for value in range(256)]


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes(out + bytes([value]))


def _field(number: int, value: int | float | bytes) -> bytes:
    """One field of a protocol buffer message: an integer, a float or a nested value."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + np.float32(value).tobytes()
    return _varint(number << 3) + _varint(value)


def model_bytes(pieces: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model of the pieces; a piece's id is its rank."""
    letters = byte_letters()
    out = [
        _field(1, _field(1, "".join(letters[b] for b in piece).encode()) + _field(2, -float(rank)) + _field(3, _NORMAL))
        for rank, piece in enumerate(pieces)
    ]
    out.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, _UNKNOWN)))
    absent = (1 << 64) - 1  # -1: no such id
    trainer = _field(3, _BPE) + _field(40, len(pieces)) + b"".join(_field(n, absent) for n in (41, 42, 43))
    normalizer = _field(1, b"identity") + b"".join(_field(n, 0) for n in (3, 4, 5))
    return b"".join([*out, _field(2, trainer), _field(3, normalizer)])


class ByteBpe:
    """Encodes texts to the ids of a rank file and decodes ids to bytes."""

    def __init__(self, rank_file: str, split_pattern: str = SPLIT_PATTERN):
        self.pieces = read_ranks(rank_file)
        self._whole = {piece: rank for rank, piece in enumerate(self.pieces)}
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(self.pieces))
        self._cut = regex.compile(split_pattern).findall
        self._blank = regex.compile(r"\s|$").match
        self._lengths = np.array([len(piece) for piece in self.pieces])
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._bytes = np.frombuffer(b"".join(self.pieces), np.uint8)
        self._ids: dict[str, bytes | None] = {}

    def _merge(self, cuts: list[str]) -> list[list[int]]:
        """The ids of each cut. A cut that is itself a piece has that piece's id."""
        raw = [cut.encode() for cut in cuts]
        ids = [[rank] if (rank := self._whole.get(x)) is not None else None for x in raw]
        rest = [x for x, known in zip(raw, ids, strict=True) if known is None]
        letters = (np.frombuffer(b"".join(rest), np.uint8).astype("<u2") + 0x100).tobytes().decode("utf-16-le")
        ends = list(itertools.accumulate(map(len, rest)))
        merged = iter(self._model.encode([letters[a:b] for a, b in zip([0, *ends], ends)], num_threads=1))
        return [next(merged) if known is None else known for known in ids]

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        cuts = [self._cut(text) for text in texts]
        merged = iter(self._merge([cut for x in cuts for cut in x]))
        return [np.array([i for _ in x for i in next(merged)], np.int32).tobytes() for x in cuts]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each whole text.

        No cut of the split pattern runs from a character into a following space,
        so a text may be parted before each space that a non-blank follows, and
        the ids of such parts remembered. A text with other spaces is cut whole.
        """
        parted = [text.split(" ") for text in texts]
        heads = [parts.pop(0) for parts in parted]
        new = set().union(*parted).difference(self._ids)
        if len(self._ids) + len(new) > CACHED_PARTS:
            self._ids.clear()
            new = set().union(*parted)
        whole = [part for part in new if not self._blank(part)]
        self._ids.update(dict.fromkeys(new))
        self._ids.update(zip(whole, self._encode_each([f" {part}" for part in whole]), strict=True))
        found = [list(map(self._ids.__getitem__, parts)) for parts in parted]
        odd = [None in ids for ids in found]
        begun = self._encode_each([text if x else head for text, head, x in zip(texts, heads, odd, strict=True)])
        return [
            np.frombuffer(first if x else b"".join([first, *ids]), np.int32)
            for first, ids, x in zip(begun, found, odd, strict=True)
        ]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        lengths = self._lengths[ids]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self._starts[ids] - ends + lengths, lengths)
        return self._bytes[at].tobytes()


@functools.lru_cache(maxsize=2)
def byte_bpe(rank_file: str) -> ByteBpe:
    """One encoder for each Python worker, whichever tasks it runs."""
    return ByteBpe(rank_file)


def encode_documents(docs: DataFrame, rank_file: str | None = None, id_column: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: its id column, ``ids array<int>`` and ``decoded binary``.

    ``rank_file`` is a path that every executor can read; by default
    ``byte_bpe_50k.tiktoken`` in the folder of the environment variable
    TOKENIZER_DIR. A null text counts as empty and has no ids. Other columns
    are not read. Rows stay in their partitions: nothing is shuffled.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_bpe(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        for batch in text_slices(batches):
            ids = coder.encode([text or "" for text in batch.column("text").to_pylist()])
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            decoded = pa.array([coder.decode(x) for x in ids], pa.binary())
            yield pa.record_batch([batch.column(id_column), column, decoded], names=[id_column, "ids", "decoded"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, "text").mapInArrow(encoded, f"`{id_column}` {kind}, ids array<int>, decoded binary")
