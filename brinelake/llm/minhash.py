"""MinHash fingerprints of texts, and the texts whose word shingles nearly agree.

A fingerprint keeps, for each of `PERMUTATIONS` universal hash functions, the low 16 bits of the
least value over a text's shingles of five words. The share of equal values estimates the
Jaccard similarity of two shingle sets.

Near duplicates are found in two steps. Texts whose signatures agree on a whole band of
values are candidates; they form groups if their signatures are alike. The shingle sets
of each group are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brinelake.llm.components import components, spanning
from brinelake.llm.rolling import mixed
from brinelake.llm.words import slices, split_words
from brinelake.storage import stored

PERMUTATIONS = 128
SHINGLE = 5
SIMILARITY = 0.8
BANDS, BAND = 21, 6  # two texts of similarity 0.8 agree on a band in 998 of 1000 cases, of 0.85 in all but 1 of 20,000
MARGIN = 0.15  # over four standard deviations of an estimated similarity of 0.8
CHUNK = 512
SLOTS = 1 << 26
_DRAWN = np.random.default_rng(1).integers(0, 1 << 32, (2, PERMUTATIONS), np.uint32)
_FACTORS, _SHIFTS = _DRAWN[0] | np.uint32(1), _DRAWN[1]
_PLACES = np.random.default_rng(2).integers(0, 1 << 63, SHINGLE, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all shingles, repeats included, and where each text's begin and the last's end.

    A text of fewer words has one shingle of them all; one without words has none.
    """
    words = split_words(texts)
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words.distinct.to_pylist()), np.uint64, len(words.distinct))[words.codes]
    sizes = np.diff(words.starts)
    left = np.repeat(words.starts[1:], sizes) - np.arange(len(hashes))  # words from here to the text's end
    padded = np.concatenate((hashes, np.zeros(SHINGLE, np.uint64)))
    mixture = np.zeros(len(hashes), np.uint64)
    for i, factor in enumerate(_PLACES):
        mixture += np.where(left > i, padded[i : i + len(hashes)], np.uint64(0)) * factor
    first = np.zeros(len(hashes), bool)
    first[words.starts[:-1][sizes > 0]] = True
    counted = (left >= SHINGLE) | first
    return mixed(mixture[counted]), np.concatenate(([0], np.cumsum(counted)))[words.starts]


def signatures(texts: pa.Array) -> np.ndarray:
    """A row of `PERMUTATIONS` 16-bit values for each text; all ones for a text without words."""
    out = np.full((len(texts), PERMUTATIONS), 0xFFFF, np.uint16)
    done = 0
    for part in slices(texts, 1 << 20):
        hashes, starts = shingles(part)
        filled = np.flatnonzero(np.diff(starts))
        if len(filled):
            values, begins = (hashes >> np.uint64(32)).astype(np.uint32), starts[filled]
            permuted = np.empty_like(values)
            for i in range(PERMUTATIONS):
                np.multiply(values, _FACTORS[i], out=permuted)
                permuted += _SHIFTS[i]
                out[done + filled, i] = np.minimum.reduceat(permuted, begins) & np.uint32(0xFFFF)
        done += len(part)
    return out


def fingerprints(text: Column) -> Column:
    """The signature of each text as bytes; equal texts have equal ones. A null text counts as empty."""

    @F.arrow_udf("binary")
    def computed(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in signatures(texts)], pa.binary())

    return computed(text)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the texts behind two fingerprints; null if either is null."""

    @F.arrow_udf("double")
    def compared(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = ((x.as_py(), y.as_py()) for x, y in zip(left, right))
        return pa.array(
            [None if x is None or y is None else float((np.frombuffer(x, np.uint16) == np.frombuffer(y, np.uint16)).mean()) for x, y in pairs], pa.float64()
        )

    return compared(a, b)


def text_key(text: Column) -> Column:
    """A 64-bit key that equal texts share. A null text counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def shingle_sets(text: Column) -> Column:
    """The distinct shingle hashes of each text, in ascending order, as bytes."""

    @F.arrow_udf("binary")
    def computed(texts: pa.Array) -> pa.Array:
        sets = []
        for part in slices(texts, 1 << 20):
            hashes, starts = shingles(part)
            sets += [np.unique(hashes[a:b]).tobytes() for a, b in zip(starts, starts[1:])]
        return pa.array(sets, pa.binary())

    return computed(text)


def _signature_likeness(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Estimated similarity of each signature on the left to each on the right."""
    others = np.frombuffer(b"".join(right), np.uint16).reshape(len(right), -1)
    return np.array([(np.frombuffer(x, np.uint16) == others).mean(axis=1) for x in left])


def _jaccard(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Jaccard similarity of each shingle set on the left to each on the right; two empty sets are equal."""
    sizes = np.array([len(x) // 8 for x in right])
    known, codes = np.unique(np.frombuffer(b"".join(right), np.uint64), return_inverse=True)
    owners = np.repeat(np.arange(len(right)), sizes)
    out = np.empty((len(left), len(right)))
    for i, x in enumerate(left):
        values = np.frombuffer(x, np.uint64)
        common = np.bincount(owners, np.isin(known, values, assume_unique=True)[codes], len(right))
        union = len(values) + sizes - common
        out[i] = np.where(union > 0, common / np.maximum(union, 1), 1.0)
    return out


def links_within(rows: DataFrame, measure: Callable[[list[bytes], list[bytes]], np.ndarray], least: float, chunk: int = CHUNK) -> DataFrame:
    """Links that join all nodes of a group whose values are at least `least` alike.

    `rows` has the columns group, node (both long) and value (binary). The result (`a`, `b`)
    connects whatever the list of all alike pairs connects. Each node is first compared with
    its group's least node, which settles most of a large group of near copies in one pass.
    Only nodes unlike that one are compared with the whole group, in chunks of bounded size.
    """

    @F.arrow_udf("boolean")
    def alike(values: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array([bool(measure([x.as_py()], [y.as_py()])[0, 0] >= least) for x, y in zip(values, others)], pa.bool_())

    firsts = rows.groupBy("group").agg(F.min("node").alias("first"), F.min_by("value", "node").alias("first_value"))
    settled = stored(rows.join(firsts, "group").select("group", "node", "value", "first", alike("value", "first_value").alias("near")), "compared")
    chunks = lambda count: F.ceil(count / chunk)
    sizes = settled.groupBy("group").agg(chunks(F.count("*")).alias("columns"), chunks(F.count_if(~F.col("near"))).alias("rows")).where("rows > 0")
    open_groups = settled.join(sizes, "group")
    place = lambda count: F.pmod(F.xxhash64("node"), count)
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    unlike = open_groups.where("not near").select("group", place("rows").alias("row"), every("columns").alias("column"), F.lit(True).alias("unlike"), "node", "value")
    whole = open_groups.select("group", every("rows").alias("row"), place("columns").alias("column"), F.lit(False).alias("unlike"), "node", "value")

    def linked(part: pa.Table) -> pa.Table:
        nodes, values = part.column("node").to_numpy(), part.column("value").to_pylist()
        side = part.column("unlike").to_numpy()
        left, right = np.flatnonzero(side), np.flatnonzero(~side)
        a = b = np.empty(0, np.int64)
        if len(left) and len(right):
            a, b = np.nonzero(measure([values[i] for i in left], [values[i] for i in right]) >= least)
        root = spanning(len(nodes), left[a], right[b])
        return pa.table({"a": nodes, "b": nodes[root]})

    compared = unlike.unionByName(whole).groupBy("group", "row", "column").applyInArrow(linked, "a long, b long")
    return settled.where("near").select(F.col("node").alias("a"), F.col("first").alias("b")).unionByName(compared).where("a != b")


def _perhaps_among(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Drop most rows whose key is no node of `wanted`, and none whose key is one, without a shuffle.

    The nodes set bits in a table of `SLOTS` bits, sent to all tasks: at most 2^20 numbers,
    however many nodes there are. The fuller it is, the more rows pass.
    """
    slot = lambda name: F.pmod(F.col(name), F.lit(SLOTS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (slot("node") % 64).cast("int"))
    table = wanted.groupBy(F.floor(slot("node") / 64).alias("word")).agg(F.bit_or(bit).alias("bits"))
    placed = rows.withColumn("word", F.floor(slot(key) / 64)).join(F.broadcast(table), "word")
    return placed.where(F.getbit("bits", slot(key) % 64) == 1).select(rows.columns)


def near_duplicates(prints: DataFrame, documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Group texts whose sets of word shingles have a Jaccard similarity of `similarity` or more.

    `prints` has doc_id, key (see `text_key`) and print (see `fingerprints`) of every row of
    `documents`, which has doc_id and text. Returns key and component_id, the smallest doc_id
    of the group, once for each different text. Texts without words form one group. A null
    doc_id is never a group's smallest, unless all its ids are null.
    """
    texts = stored(prints.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.min("print").alias("print")), "texts")
    width = 2 * BAND
    keys = F.array(*(F.xxhash64(F.lit(i), F.substring("print", width * i + 1, width)) for i in range(BANDS)))
    bands = texts.select(F.col("key").alias("node"), F.explode(keys).alias("group"))
    shared = bands.groupBy("group").agg(F.count("*").alias("members")).where("members > 1").select("group")
    candidates = bands.join(shared, "group").join(texts.select(F.col("key").alias("node"), F.col("print").alias("value")), "node")
    likely = components(links_within(candidates, _signature_likeness, similarity - MARGIN))
    # One document stands for all copies of its text, so copies are not read into one task.
    chosen = texts.join(likely, F.col("key") == F.col("node")).select("node", "first_id", F.col("component").alias("group"))
    told = documents.select("doc_id", text_key(F.col("text")).alias("key"), "text")
    sets = _perhaps_among(told, "key", likely).join(chosen, F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("key") == F.col("node"))).select("group", "node", shingle_sets(F.col("text")).alias("value"))
    found = components(links_within(sets, _jaccard, similarity))
    grouped = texts.join(found, F.col("key") == F.col("node"), "left").select("key", "first_id", F.coalesce("component", "key").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return grouped.join(smallest, "component").select("key", "component_id")
