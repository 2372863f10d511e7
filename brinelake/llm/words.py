"""Splitting a column of texts into words, with each distinct word kept once.

Words are runs of anything but the ASCII white space characters. Work that depends
on a word alone is then done once for a batch of rows, however often the word occurs.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Words(NamedTuple):
    """Words of a batch of texts, in order of appearance."""

    distinct: pa.Array
    codes: np.ndarray  # for each word, its place in `distinct`
    starts: np.ndarray  # for each text, where its words begin in `codes`; one more value ends the last

    def rows(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def split_words(texts: pa.Array) -> Words:
    """Split every text; a null text has no words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    flat = lists.flatten().dictionary_encode()
    codes = flat.indices.to_numpy(zero_copy_only=False)
    starts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    blank = pc.index(flat.dictionary, pa.scalar("", flat.dictionary.type)).as_py()
    if blank >= 0:  # white space at either end of a text leaves an empty string there
        filled = codes != blank
        starts = np.concatenate(([0], np.cumsum(filled)))[starts]
        codes = codes[filled]
    return Words(flat.dictionary, codes, starts)


def slices(texts: pa.Array, size: int = 4 << 20) -> Iterator[pa.Array]:
    """Consecutive parts of the array with about `size` bytes of text each, to bound memory."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def return_memory() -> None:
    """Give freed memory that Arrow and the C library keep for later back to the system, as idle Python workers hold on to theirs."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # GNU systems have it
    if trim:
        trim(0)
