"""Near-duplicate documents by MinHash tables whose keys are pairs of smaller keys.

A table that finds similar sets needs a key of several minimum hashes, and many such tables
are needed to miss nothing. Here each text has only `COLLECTIONS` small keys of `HASHES`
minimum hashes each, and every pair of small keys is the key of one table: 14 small keys
make 91 tables out of 28 hashes, where separate tables would take 364.

Texts that meet in a table are candidates. Each table entry names its least text, and the
texts that share one are a group; groups are confirmed on the full shingle sets. Within a group,
texts already linked to the least one need no more comparisons, so a large group of near
copies costs one comparison for each of them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brinelake.llm.components import components, spanning
from brinelake.llm.rolling import mixed
from brinelake.llm.words import slices, split_words
from brinelake.sources.inputs import read_input
from brinelake.storage import stored

SHINGLE = 4
PERCENT = 80
#: Two sets of similarity 0.8 agree on two small keys, and so in a table, in all but 15 of a million cases.
COLLECTIONS, HASHES = 14, 2
#: Shingles on either side of one task's comparison: 8 MB.
CELL = 1 << 20
_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(0, 1 << 32, COLLECTIONS * HASHES, np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, COLLECTIONS * HASHES, np.uint32)
_PLACES = _RANDOM.integers(0, 1 << 63, SHINGLE, np.uint64) * np.uint64(2) + np.uint64(1)


class Sets(NamedTuple):
    """The shingle sets of a batch of texts: 64-bit hashes, ascending within each text."""

    hashes: np.ndarray
    starts: np.ndarray  # where each text's begin; one more value ends the last


def shingle_sets(texts: pa.Array) -> Sets:
    """The distinct shingles of `SHINGLE` words of each text, A-Z in lower case.

    Fewer words make one shingle; a text without words, or a null one, has an empty set.
    """
    words = split_words(texts)
    of_word = np.fromiter(map(xxhash.xxh3_64_intdigest, pc.ascii_lower(words.distinct).to_pylist()), np.uint64, len(words.distinct))
    hashes, rows = of_word[words.codes], words.rows()
    left = words.starts[1:][rows] - np.arange(len(hashes))  # words from here to the text's end
    ahead = np.concatenate((hashes, np.zeros(SHINGLE, np.uint64)))
    mixture = sum((np.where(left > i, ahead[i : i + len(hashes)], np.uint64(0)) * place for i, place in enumerate(_PLACES)), np.zeros(len(hashes), np.uint64))
    begins = np.arange(len(hashes)) == words.starts[:-1][rows]
    whole = (left >= SHINGLE) | begins
    found, rows = mixed(mixture[whole]), rows[whole]
    order = np.lexsort((found, rows))
    found, rows = found[order], rows[order]
    first = np.ones(len(found), bool)
    first[1:] = (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])
    return Sets(found[first], np.searchsorted(rows[first], np.arange(len(texts) + 1)))


def small_keys(sets: Sets) -> np.ndarray:
    """For each non-empty set, `COLLECTIONS` numbers that each join the minima of `HASHES` hash functions."""
    begins = sets.starts[:-1][np.diff(sets.starts) > 0]
    values = (sets.hashes >> np.uint64(32)).astype(np.uint32)
    keys = np.zeros((len(begins), COLLECTIONS), np.uint64)
    for i in range(COLLECTIONS * HASHES if len(begins) else 0):
        least = np.minimum.reduceat(values * _FACTORS[i] + _SHIFTS[i], begins)
        keys[:, i // HASHES] = keys[:, i // HASHES] << np.uint64(32) | least
    return keys.view(np.int64)


def sketches(text: Column) -> Column:
    """Of each text the size of its set (`n`), a number that equal sets share (`node`) and its small keys."""

    @F.arrow_udf("struct<n: bigint, node: bigint, keys: array<bigint>>")
    def computed(texts: pa.Array) -> pa.Array:
        sizes, nodes, keys = [], [], []
        for part in slices(texts, 1 << 20):
            sets = shingle_sets(part)
            size = np.diff(sets.starts)
            node, of_text = np.zeros(len(part), np.uint64), np.zeros((len(part), COLLECTIONS), np.int64)
            if len(sets.hashes):
                node[size > 0] = np.add.reduceat(mixed(sets.hashes + np.uint64(1)), sets.starts[:-1][size > 0])
                of_text[size > 0] = small_keys(sets)
            sizes.append(size)
            nodes.append(node.view(np.int64))
            keys.append(of_text.ravel())
        if not sizes:
            return pa.array([], pa.struct([("n", pa.int64()), ("node", pa.int64()), ("keys", pa.list_(pa.int64()))]))
        ends = np.arange(len(texts) + 1, dtype=np.int32) * COLLECTIONS
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys)))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(sizes)), pa.array(np.concatenate(nodes)), lists], ["n", "node", "keys"])

    return computed(text)


def set_bytes(text: Column) -> Column:
    """The shingle set of each text as bytes."""

    @F.arrow_udf("binary")
    def computed(texts: pa.Array) -> pa.Array:
        found = []
        for part in slices(texts, 1 << 20):
            sets = shingle_sets(part)
            found += [sets.hashes[a:b].tobytes() for a, b in zip(sets.starts, sets.starts[1:])]
        return pa.array(found, pa.binary())

    return computed(text)


def similar_pairs(left: list[bytes], right: list[bytes], percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of sets whose intersection is at least `percent` of their union."""
    sizes = np.array([len(x) // 8 for x in right], np.int64)
    values = np.frombuffer(b"".join(right), np.uint64)
    order = np.argsort(values, kind="stable")
    values, holders = values[order], np.repeat(np.arange(len(right)), sizes)[order]
    rows, columns = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for i, x in enumerate(left):
        own = np.frombuffer(x, np.uint64)
        start = np.searchsorted(values, own)
        count = np.searchsorted(values, own, "right") - start
        places = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
        common = np.bincount(holders[places], minlength=len(right))
        hit = np.flatnonzero(100 * common >= percent * (len(own) + sizes - common))
        rows.append(np.full(len(hit), i))
        columns.append(hit)
    return np.concatenate(rows), np.concatenate(columns)


def groups_of_candidates(texts: DataFrame) -> DataFrame:
    """For each text the groups it belongs to: hub, node and in how many tables they met.

    `texts` has node and keys. A hub is the least node of a table entry, and a member of its own group.
    """
    first = texts.select("node", "keys", F.posexplode("keys").alias("i", "one"))
    rest = F.slice("keys", F.col("i") + 2, F.lit(COLLECTIONS))
    entries = first.select("node", "i", "one", F.posexplode(rest).alias("j", "other")).select("node", F.xxhash64("i", "j", "one", "other").alias("entry"))
    hubs = stored(entries.groupBy("entry").agg(F.min("node").alias("hub"), F.count("*").alias("members")).where("members > 1").select("entry", "hub"), "hubs")
    return entries.join(hubs, "entry").groupBy("hub", "node").agg(F.count("*").alias("meetings"))


def _confirmed_with_hub(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (`a`, `b`) of texts to the hub that they meet most often, where the sets are similar."""

    @F.arrow_udf("boolean")
    def similar(ones: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array([len(similar_pairs([a.as_py()], [b.as_py()], percent)[0]) > 0 for a, b in zip(ones, others)], pa.bool_())

    best = groups.where("node != hub").groupBy("node").agg(F.max_by("hub", F.struct("meetings", -F.col("hub"))).alias("hub"))
    of_hub = sets.select(F.col("node").alias("hub"), F.col("set").alias("hub_set"))
    pairs = stored(best.join(sets, "node"), "nearest").join(of_hub, "hub")
    return pairs.where(similar("set", "hub_set")).select(F.col("node").alias("a"), F.col("hub").alias("b"))


def _confirmed_within(groups: DataFrame, sets: DataFrame, linked: DataFrame, percent: int) -> DataFrame:
    """The links within groups that `linked` (node, component) leaves open.

    Texts not yet linked to their hub are compared with the whole group, in cells of bounded size.
    """
    told = groups.join(linked, "node", "left").join(sets.select("node", F.octet_length("set").alias("bytes")), "node")
    members = stored(told.select("hub", "node", "bytes", F.coalesce("component", "node").alias("component")), "members")
    cells = lambda size: F.ceil(F.coalesce(size, F.lit(0)) / (8 * CELL))
    of_hub = members.where("node = hub").select("hub", F.col("component").alias("hub_component"))
    marked = members.join(of_hub, "hub").withColumn("unlike", F.col("component") != F.col("hub_component"))
    counts = marked.groupBy("hub").agg(cells(F.sum("bytes")).alias("columns"), cells(F.sum(F.when(F.col("unlike"), F.col("bytes")))).alias("rows"))
    open_groups = marked.join(stored(counts.where("rows > 0"), "open-groups"), "hub").join(sets, "node")
    place = lambda count: F.pmod(F.xxhash64("node"), count)
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    left = open_groups.where("unlike").select("hub", place("rows").alias("row"), every("columns").alias("column"), F.lit(True).alias("unlike"), "node", "set")
    right = open_groups.select("hub", every("rows").alias("row"), place("columns").alias("column"), F.lit(False).alias("unlike"), "node", "set")

    def links(cell: pa.Table) -> pa.Table:
        nodes, sets, unlike = cell.column("node").to_numpy(), cell.column("set").to_pylist(), cell.column("unlike").to_numpy()
        ones, others = np.flatnonzero(unlike), np.flatnonzero(~unlike)
        a, b = similar_pairs([sets[i] for i in ones], [sets[i] for i in others], percent)
        root = spanning(len(nodes), ones[a], others[b])
        return pa.table({"a": nodes, "b": nodes[root]})

    return left.unionByName(right).groupBy("hub", "row", "column").applyInArrow(links, "a long, b long").where("a != b")


def near_duplicates(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group documents whose shingle sets overlap by `percent` of their union or more, directly or over others.

    `documents` needs the columns doc_id and text. Returns for every row doc_id, n_shingles (the
    size of its set) and component_id, the smallest doc_id of the group. A document without
    words (null, empty or blank text) is a group of its own. Rows that repeat a doc_id count as
    documents of that id. A null doc_id is never a group's smallest, unless all its ids are null.
    """
    text_key = F.xxhash64("text")
    told = stored(documents.select("doc_id", text_key.alias("text_key"), sketches(F.col("text")).alias("s")).select("doc_id", "text_key", "s.*"), "sketches")
    source = F.min(F.struct("doc_id", "text_key"))
    texts = stored(told.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("first_id"), source.alias("source"), F.min("keys").alias("keys")), "distinct-sets")
    groups = stored(groups_of_candidates(texts), "candidates")
    # One document gives the set of all that share it.
    chosen = texts.join(groups.select("node").distinct(), "node", "left_semi").select("node", "source.*")
    rows = documents.select("doc_id", text_key.alias("text_key"), "text").alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("d.text_key") == F.col("c.text_key"))
    sets = stored(rows.join(chosen.alias("c"), same).dropDuplicates(["node"]).select("node", set_bytes(F.col("text")).alias("set")), "sets")
    links = stored(_confirmed_with_hub(groups, sets, percent), "links")
    rest = stored(_confirmed_within(groups, sets, components(links), percent), "links")
    found = texts.select("node", "first_id").join(components(links.unionByName(rest)), "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = found.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(found.join(smallest, "component").select("node", "component_id", F.lit(True).alias("grouped")), "named")
    own = F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("doc_id"))
    return told.join(named, (told["node"] == named["node"]) & (told["n"] > 0), "left").select("doc_id", F.col("n").alias("n_shingles"), own.alias("component_id"))


def near_duplicate_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of shingles, its group of near duplicates, and whether it stands for the group."""
    found = near_duplicates(read_input(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
