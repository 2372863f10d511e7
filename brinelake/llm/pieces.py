"""SentencePiece encoding and decoding: the likeliest pieces of a text under a unigram model.

A double-array trie finds every piece at every place of a batch of texts at once, and a
Viterbi search chooses among them, advancing through all words in step. Pieces never reach
over the front of a word, so each distinct word is searched once. Characters that no piece
covers fall back to their bytes.
"""

from __future__ import annotations

import os
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from brinelake.llm.words import slices
from brinelake.sources.inputs import read_input

MARK = "▁"  # stands for a space in pieces
_UNKNOWN_PENALTY = 10
_CACHED_WORDS = 500_000
_WORDS = re.compile(" *[^ ]+| +")


class Trie:
    """A double array: the child of state s by byte b is t = base[s] + b if owner[t] is s."""

    def __init__(self, pieces: dict[bytes, int]) -> None:
        children: dict[bytes, list[int]] = {b"": []}
        for piece in sorted(pieces):
            for i in range(len(piece)):
                if piece[: i + 1] not in children:
                    children[piece[: i + 1]] = []
                    children[piece[:i]].append(piece[i])
        size = 2 * len(children) + 512
        self.base, self.owner, self.piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        taken, state, free, crowd = bytearray(size), {b"": 0}, 257, 1
        taken[0] = 1
        for prefix, after in children.items():
            if not after:
                continue
            if len(after) == 1:  # most states: the next free place will do
                free = taken.index(0, free)
                base = free - after[0]
            else:
                while any(taken[crowd + b] for b in after):
                    crowd += 1
                base = crowd
            if base + 512 >= len(taken):
                taken.extend(bytes(size))
                self.base, self.owner, self.piece = (np.append(a, np.full(size, fill, np.int32)) for a, fill in ((self.base, 0), (self.owner, -1), (self.piece, -1)))
            self.base[state[prefix]] = base
            for b in after:
                child = prefix + bytes([b])
                taken[base + b] = 1
                state[child], self.owner[base + b], self.piece[base + b] = base + b, state[prefix], pieces.get(child, -1)

    def matches(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and number of every piece in the bytes; `ends` says where the word of each byte ends."""
        at, state, length = np.arange(len(data)), np.zeros(len(data), np.int32), 0
        found = []
        while len(at):
            child = self.base[state] + data[at + length]
            follows = (child < len(self.owner)) & (self.owner[np.minimum(child, len(self.owner) - 1)] == state)
            at, state = at[follows], child[follows]
            length += 1
            ended = self.piece[state] >= 0
            found.append((at[ended], np.full(np.count_nonzero(ended), length), self.piece[state[ended]]))
            more = at + length < ends[at]
            at, state = at[more], state[more]
        return tuple(np.concatenate(columns) for columns in zip(*found)) if found else (at, at, at)


class Vocabulary:
    """Pieces with their log scores, and the ids of the 256 byte pieces."""

    def __init__(self, pieces: list[str], scores: np.ndarray, normal: np.ndarray, byte_ids: np.ndarray) -> None:
        if len(byte_ids) != 256:
            raise ValueError("the vocabulary has no piece for each byte")
        self.pieces, self.scores, self.byte_ids = pieces, scores.astype(np.float32), byte_ids
        self.trie = Trie({pieces[i].encode(): int(i) for i in np.flatnonzero(normal)})
        self.unknown_score = self.scores[normal].min() - np.float32(_UNKNOWN_PENALTY)
        self._known: dict[str, bytes] = {}

    @cached_property
    def _texts(self) -> list[bytes]:
        texts = [p.replace(MARK, " ").encode() for p in self.pieces]
        for value, i in enumerate(self.byte_ids):
            texts[i] = bytes([value])
        return texts

    def _search(self, words: list[str]) -> list[bytes]:
        """The ids of each word's best pieces, as 32-bit numbers."""
        coded = [w.replace(" ", MARK).encode("utf-8", "replace") for w in words]
        data = np.frombuffer(b"".join(coded), np.uint8)
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        stops = np.cumsum(lengths)
        begins = stops - lengths
        start, length, piece = self.trie.matches(data, np.repeat(stops, lengths))
        score = self.scores[piece]
        # A character without a piece of its own gets an edge at the price of an unknown one.
        heads = np.flatnonzero(data & 0xC0 != 0x80)
        width = np.diff(np.append(heads, len(data)))
        of_start = np.zeros(len(data), np.int64)
        of_start[heads] = width
        has_own = np.zeros(len(data), bool)
        has_own[start[length == of_start[start]]] = True
        bare = ~has_own[heads]
        start, length = np.concatenate((start, heads[bare])), np.concatenate((length, width[bare]))
        piece = np.concatenate((piece, np.full(np.count_nonzero(bare), -1)))
        score = np.concatenate((score, np.full(np.count_nonzero(bare), self.unknown_score, np.float32)))
        # Edges by the place in their word where they end; those of a word by their start.
        end = start + length
        reached = end - np.repeat(begins, lengths)[start]
        order = np.argsort(reached * (len(data) + 1) + end, kind="stable")  # edges to one end stay sorted by length
        start, end, piece, score, reached = (a[order] for a in (start, end, piece, score, reached))
        node = end + np.repeat(np.arange(len(words)), lengths)[start]  # one node more than bytes for each word
        source = start + np.repeat(np.arange(len(words)), lengths)[start]
        best = np.full(len(data) + len(words), -np.inf, np.float32)
        best[begins + np.arange(len(words))] = 0
        chosen = np.zeros(len(best), np.int64)
        steps = np.flatnonzero(np.diff(reached, prepend=0, append=np.iinfo(np.int64).max))
        for low, high in zip(steps, steps[1:]):
            total = best[source[low:high]] + score[low:high]
            first = np.flatnonzero(np.diff(node[low:high], prepend=-1))
            top = np.maximum.reduceat(total, first)
            wins = np.flatnonzero(total == np.repeat(top, np.diff(np.append(first, high - low))))
            best[node[low:high][first]] = top
            chosen[node[low + wins]] = low + wins  # of equal ones, the longest piece stays
        # Back along all words in step.
        word, now = np.arange(len(words)), stops + np.arange(len(words))
        taken: list[tuple[np.ndarray, np.ndarray]] = []
        while len(word):
            edge = chosen[now]
            taken.append((word, edge))
            now = source[edge]
            more = now > begins[word] + word
            word, now = word[more], now[more]
        if not taken:
            return []
        word, edge = (np.concatenate(columns[::-1]) for columns in zip(*taken))
        order = np.argsort(word, kind="stable")
        word, edge = word[order], edge[order]
        count = np.where(piece[edge] < 0, end[edge] - start[edge], 1)
        ids = np.repeat(piece[edge], count)
        at = np.repeat(start[edge] - np.cumsum(count) + count, count) + np.arange(len(ids))
        ids = np.where(ids < 0, self.byte_ids[data[np.minimum(at, len(data) - 1)]], ids).astype("<i4")
        parts = np.concatenate(([0], np.cumsum(np.bincount(word, count, len(words)).astype(np.int64))))
        return [ids[a:b].tobytes() for a, b in zip(parts, parts[1:])]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as 32-bit numbers; none for a null or an empty one."""
        words = [_WORDS.findall(f" {text}") if text else [] for text in texts]
        if len(self._known) > _CACHED_WORDS:
            self._known.clear()
        new = [w for w in {w for of_text in words for w in of_text} if w not in self._known]
        self._known.update(zip(new, self._search(new)))
        return [b"".join(map(self._known.__getitem__, of_text)) for of_text in words]

    def decode(self, ids: list[int]) -> str:
        """The text of pieces; the space before its first word is dropped."""
        return b"".join(map(self._texts.__getitem__, ids)).removeprefix(b" ").decode("utf-8", "replace")


def load_vocabulary(path: str, ranked: bool = False) -> Vocabulary:
    """Read a SentencePiece model that has byte pieces and leaves texts unnormalised.

    A merge-based model scores pieces by rank. With `ranked`, its scores are replaced by the
    log probabilities that Zipf's law gives to the ranks.
    """
    model = SentencePieceProcessor(model_file=path)
    ids = range(len(model))
    scores = np.array([model.get_score(i) for i in ids])
    special = np.array([model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids])
    is_byte = np.array([model.is_byte(i) for i in ids])
    normal = ~special & ~is_byte
    if ranked:
        order = np.flatnonzero(normal)[np.argsort(-scores[normal], kind="stable")]
        share = 1 / (np.arange(len(order)) + 2.7)
        scores[order] = np.log(share / share.sum())
    byte_ids = np.array(sorted(np.flatnonzero(is_byte), key=lambda i: int(model.id_to_piece(int(i))[3:5], 16)))
    return Vocabulary([model.id_to_piece(i) for i in ids], scores, normal, byte_ids)


def encoded(text: Column, vocabulary: Vocabulary, spark: SparkSession) -> Column:
    """Piece ids of a column of texts, an array of int; a null text gives an empty one."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids = [of_text for part in slices(texts) for of_text in shared.value.encode(part.to_pylist())]
        ends = np.cumsum([0, *(len(i) // 4 for i in ids)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))

    return encode(text)


def decoded(ids: Column, vocabulary: Vocabulary, spark: SparkSession) -> Column:
    """The texts of arrays of piece ids; a null array gives null."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        return pa.array((shared.value.decode(a.values.to_numpy().tolist()) if a.is_valid else None for a in arrays), pa.string())

    return decode(ids)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them restores the text."""
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), ranked=True)
    ids = read_input(spark, folder, "documents").select("doc_id", "text", encoded(F.col("text"), vocabulary, spark).alias("piece_ids"))
    restored = decoded(F.col("piece_ids"), vocabulary, spark) == F.coalesce("text", F.lit(""))
    return ids.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", restored.alias("restored"))
