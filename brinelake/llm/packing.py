"""Packing tokenised documents into training sequences of several context sizes.

A document goes to the smallest tier that holds it, and gives whole sequences of the
largest size first if it is longer than that. Sequences are filled tier by tier, longest
first; room behind a tier's document goes to documents of that or shorter tiers, the
longest that fit, and at last to the front of one that is cut. What is left at a task's
end fills sequences of ever smaller powers of two, so nothing is padded.

Every task packs the rows that it reads. Tokens are never shuffled, and no task needs
more memory than one batch of rows and the documents still waiting.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections.abc import Iterator
from itertools import chain, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brinelake.llm.tokens import word_tokenizer
from brinelake.llm.words import return_memory, slices
from brinelake.sources.inputs import read_input

TIERS = (512, 1024, 2048, 4096)
#: Tokens of a step group: a whole number of sequences of any size.
STEP_TOKENS = 8 * TIERS[-1]
_WAITING = 4096
_SLICE = 1 << 20
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long, sequence_size int, step_group long"

_PIECES = pa.schema([(name, {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[kind]) for name, kind in map(str.split, PIECES.split(", "))])


class Piece(NamedTuple):
    """Consecutive tokens of one document; pieces sort by length."""

    length: int
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, n: int) -> tuple[Piece, Piece]:
        """The first n tokens, and the rest."""
        return self._replace(length=n, ids=self.ids[:n]), self._replace(length=self.length - n, start=self.start + n, ids=self.ids[n:])


class Packer:
    """Fills sequences from waiting pieces, and keeps step groups even."""

    def __init__(self, first_id: int) -> None:
        self._waiting: list[Piece] = []
        self._next = first_id
        self._group = self._last_group = first_id
        self._open: dict[int, tuple[int, int]] = {}

    def __len__(self) -> int:
        return len(self._waiting)

    def add(self, piece: Piece) -> Iterator[tuple]:
        """Take a document; yields the full sequences that a long one gives at once."""
        while piece.length >= TIERS[-1]:
            full, piece = piece.cut(TIERS[-1])
            yield from self._sequence([full], TIERS[-1])
        if piece.length:
            # A copy, so that the ids of the other texts can go.
            insort(self._waiting, piece._replace(ids=piece.ids.copy()), key=lambda p: p.length)

    def _sequence(self, pieces: list[Piece], size: int) -> Iterator[tuple]:
        # Each size has a step group of its own to fill, so that every group has equally many tokens of sequences of equal length.
        group, room = self._open.get(size, (0, 0))
        if not room:
            group, room = self._last_group, STEP_TOKENS
            self._last_group += 1
        self._open[size] = group, room - size
        offset = 0
        for p in pieces:
            yield p.doc_id, p.start, p.length, p.doc_tokens, p.ids.tobytes(), self._next, offset, size, group
            offset += p.length
        self._next += 1

    def _fill(self, size: int) -> list[Piece]:
        """Take pieces of `size` tokens in all, the longest that fit first; the last may be cut."""
        taken, room = [], size
        while room:
            at = bisect_right(self._waiting, room, key=lambda p: p.length) - 1
            piece = self._waiting.pop(max(at, 0))
            if piece.length > room:
                piece, rest = piece.cut(room)
                insort(self._waiting, rest, key=lambda p: p.length)
            taken.append(piece)
            room -= piece.length
        return taken

    def pack(self, keep: int) -> Iterator[tuple]:
        """Yield full sequences while more than `keep` pieces wait."""
        total = sum(p.length for p in self._waiting)
        while len(self._waiting) > keep:
            tier = next(t for t in TIERS if t >= self._waiting[-1].length)
            if total < tier:
                return
            total -= tier
            yield from self._sequence(self._fill(tier), tier)

    def finish(self) -> Iterator[tuple]:
        """Yield the rest, in sequences of half the size each time it no longer fills one."""
        yield from self.pack(0)
        left = sum(p.length for p in self._waiting)
        while left:
            size = 1 << left.bit_length() - 1
            left -= size
            yield from self._sequence(self._fill(size), size)


def _told(pieces: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Rows of `PIECES`, a few thousand at a time."""
    while rows := list(islice(pieces, 4000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _PIECES.types)], schema=_PIECES)


def pack(documents: DataFrame, tokenizer: str, end: int) -> DataFrame:
    """Pack the texts of all rows; `tokenizer` is the path of a vocabulary file.

    `documents` needs the columns doc_id (long) and text. The ids of a document are those
    of its text and then `end`; a null text has that one alone. Returns a row for each
    piece: doc_id, start and length of the piece among the document's `doc_tokens` ids,
    its ids (32-bit little-endian), its sequence with the offset there and the sequence's
    size, and the step group. Sequences and groups have unique numbers. Rows with equal or null doc_id are packed like any others.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(vocabulary.value)
        packer = Packer(TaskContext.get().partitionId() << 40)
        for batch in batches:
            done = 0
            for texts in slices(batch.column("text"), _SLICE):
                ids, starts = words.encode(texts, end)
                names = batch.column("doc_id").slice(done, len(texts)).to_pylist()
                done += len(texts)
                full = [row for name, a, b in zip(names, starts, starts[1:]) for row in packer.add(Piece(int(b - a), name, 0, int(b - a), ids[a:b]))]
                yield from _told(chain(full, packer.pack(_WAITING)))
        yield from _told(packer.finish())
        return_memory()

    return documents.select("doc_id", "text").mapInArrow(packed, PIECES)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document stands in the packed sequences, with a checksum of its ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(read_input(spark, folder, "documents"), vocabulary, end=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "sequence_size", "step_group")
