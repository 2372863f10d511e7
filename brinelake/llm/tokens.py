"""Token ids of whole batches of texts, encoding each distinct word once.

This suits tokenizers that drop white space, so that a text's ids are those of its words
in turn. Vocabularies come as files of the `tokenizers` library.
"""

from __future__ import annotations

from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from brinelake.llm.words import split_words

_CACHED_WORDS = 400_000
_SMALL = [chr(i) for i in (*range(0x61, 0x7B), *range(0xDF, 0xF7), *range(0xF8, 0x100))]
_LETTERS = "".join({*_SMALL, *(c.upper() for c in _SMALL if c not in "ßÿ")})
_PLAIN = f"^(?P<stem>[{_LETTERS}]+)(?P<stop>[.,]?)$"


def _joined(values: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate runs of `values` in the order of `codes`; run i has length lengths[i]. Also each run's end."""
    taken = lengths[codes]
    ends = np.cumsum(taken)
    total = int(ends[-1]) if len(ends) else 0
    kind = np.int32 if max(total, len(values)) < 1 << 31 else np.int64
    shift = ((np.cumsum(lengths) - lengths)[codes] - ends + taken).astype(kind)
    return values[np.repeat(shift, taken) + np.arange(total, dtype=kind)], ends


class WordTokenizer:
    """A tokenizer with a memory of the words it has met.

    A word of Latin letters, with or without a stop or comma behind, skips normalising and
    splitting, which do no more to it than lower its letters and take the stop apart.
    Everything else takes the tokenizer's full way.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._known: dict[str, bytes] = {}  # ids as 32-bit numbers
        # The tokenizer's own way of writing each letter's bytes.
        self._written = str.maketrans({c: self._tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in _SMALL})

    def _ids(self, words: list[str], plain: bool) -> list[bytes]:
        if len(self._known) > _CACHED_WORDS:
            self._known.clear()
        known = self._known
        new = [w for w in words if w not in known]
        if plain:
            tokenize, written = self._tokenizer.model.tokenize, self._written
            for word in new:
                known[word] = array("I", [t.id for t in tokenize(word if word.isascii() else word.translate(written))]).tobytes()
        else:
            known.update(zip(new, (array("I", e.ids).tobytes() for e in self._tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        return [known[w] for w in words]

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, `end` behind each text's, and where each text begins and the last ends."""
        words = split_words(texts)
        parts = pc.extract_regex(words.distinct, _PLAIN)
        plain = pc.is_valid(parts).to_numpy(zero_copy_only=False)
        stems = pc.utf8_lower(pc.struct_field(parts, "stem").filter(parts.is_valid())).dictionary_encode()
        stops = pc.struct_field(parts, "stop").filter(parts.is_valid()).dictionary_encode()
        tables = [
            self._ids(stems.dictionary.to_pylist(), True),
            self._ids(stops.dictionary.to_pylist(), False),
            self._ids(words.distinct.filter(pa.array(~plain)).to_pylist(), False),
            [array("I", [end]).tobytes(), b""],
        ]
        first = np.cumsum([0, *map(len, tables)])
        runs = list(chain.from_iterable(tables))
        lengths = np.fromiter(map(len, runs), np.int64, len(runs)) // 4
        ids = np.frombuffer(b"".join(runs), np.uint32)
        # Each distinct word is two runs, the second one empty for want of a stop; the last "word" ends a text.
        pairs = np.full((len(plain) + 1, 2), first[3] + 1)
        pairs[:-1][plain, 0] = stems.indices.to_numpy() + first[0]
        pairs[:-1][plain, 1] = stops.indices.to_numpy() + first[1]
        pairs[:-1][~plain, 0] = np.arange(first[2], first[3])
        pairs[-1, 0] = first[3]
        of_word, _ = _joined(ids, lengths, pairs.ravel())
        codes = np.insert(words.codes, words.starts[1:], len(plain))
        out, ends = _joined(of_word, lengths[pairs].sum(axis=1), codes)
        return out, np.concatenate(([0], ends[words.starts[1:] + np.arange(len(texts))]))


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The process's own tokenizer, which keeps its memory from task to task."""
    return WordTokenizer(definition)
