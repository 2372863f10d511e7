"""Splitting a corpus into shards of equal size, by sampled splitters.

Documents are laid out along a line, by a hash of their text and then one of their id, so
equal texts lie together and yet can be parted. A sample of places, drawn by size, gives
the quantiles that cut the line into ranges. Ranges that turn out overfull are cut again.
Each range is then ordered by one task, and the running total of bytes names the shard:
shards differ by no more than a document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brinelake.sources.inputs import read_input
from brinelake.storage import stored

RANGES_PER_SHARD = 16
SAMPLES_PER_RANGE = 32
#: A range is overfull if it has so many times the mean number of bytes or rows.
OVERFULL = 2.5


def _range(place: Column, splitters: np.ndarray) -> Column:
    """The number of splitters at or before a place."""

    @F.arrow_udf("int")
    def found(places: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(splitters, places.to_numpy(), "right").astype(np.int32))

    return found(place)


def _sampled(rows: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Quantiles that cut the rows into about so many ranges, from places drawn by size."""
    share = F.col("size") * (ranges * SAMPLES_PER_RANGE / max(1, total))
    drawn = np.array([r["place"] for r in rows.where(F.rand(seed=0) < share).select("place").collect()], np.int64)
    return np.unique(np.sort(drawn)[SAMPLES_PER_RANGE - 1 :: SAMPLES_PER_RANGE])


def splitters(rows: DataFrame, ranges: int) -> np.ndarray:
    """Places that cut the rows (place, size) into about `ranges` ranges, none of them overfull.

    The samples sent to the driver number about ranges * `SAMPLES_PER_RANGE`, whatever the
    number of rows. Rows at one place stay together, so a range can only be cut between places.
    """
    total, count = rows.agg(F.sum("size"), F.count("*")).first()
    found = _sampled(rows, total or 0, ranges)
    for _ in range(4):
        held = rows.groupBy(_range(F.col("place"), found).alias("range")).agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
        excess = {r["range"]: max(r["size"] * ranges / total, r["rows"] * ranges / count) for r in held}
        full = {k: v for k, v in excess.items() if v > OVERFULL}
        if not full:
            break
        inside = rows.withColumn("range", _range(F.col("place"), found)).where(F.col("range").isin([*full]))
        # Rows of one overfull range count alike, be they many or large.
        level = inside.withColumn("size", F.lit(1) + F.col("size") * count / total)
        more = _sampled(level, level.agg(F.sum("size")).first()[0], 2 * int(sum(full.values())))
        if not len(np.setdiff1d(more, found)):
            break
        found = np.union1d(found, more)
    return found


def assign_shards(documents: DataFrame, shards: int) -> DataFrame:
    """Give every row a shard from 0 on and a slot there, gapless from 0.

    `documents` needs doc_id and text; size is the text's UTF-8 bytes (null: none) plus 16.
    Returns doc_id, size, text_crc32, shard and slot. Rows equal in all of them are
    interchangeable, and each has a slot of its own.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    place = F.shiftleft(F.shiftright(F.xxhash64("text"), 24), 24).bitwiseOR(F.shiftrightunsigned(F.xxhash64("doc_id"), 40))
    rows = stored(documents.select("doc_id", (F.length(data) + F.lit(16)).cast("long").alias("size"), F.crc32(data).alias("text_crc32"), place.alias("place")), "places")
    cuts = splitters(rows, shards * RANGES_PER_SHARD)
    ranged = rows.withColumn("range", _range(F.col("place"), cuts))
    sizes = sorted(ranged.groupBy("range").agg(F.sum("size").alias("size")).collect())
    ends = np.cumsum([r["size"] for r in sizes])
    spark, total = documents.sparkSession, int(ends[-1]) if len(ends) else 1
    before = spark.createDataFrame([(r["range"], int(end) - r["size"]) for r, end in zip(sizes, ends)], "range int, before long")
    order = Window.partitionBy("range").orderBy("place", "doc_id", "text_crc32", "size")
    placed = (
        ranged.join(F.broadcast(before), "range")
        .withColumn("reached", F.col("before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2)
        .withColumn("shard", F.least(F.lit(shards - 1), F.floor(F.col("reached") * shards / total)).cast("int"))
        .withColumn("nth", F.row_number().over(order))
    )
    placed = stored(placed.select("doc_id", "size", "text_crc32", "range", "shard", "nth"), "placed")
    parts = sorted(placed.groupBy("shard", "range").agg(F.count("*").alias("rows"), F.min("nth").alias("first")).collect())
    offsets, shard, slot = [], None, 0
    for part in parts:
        slot = slot if part["shard"] == shard else 0
        shard = part["shard"]
        offsets.append((shard, part["range"], slot - part["first"]))
        slot += part["rows"]
    shifts = spark.createDataFrame(offsets, "shard int, range int, shift long")
    return placed.join(F.broadcast(shifts), ["shard", "range"]).select("doc_id", "size", "text_crc32", "shard", (F.col("nth") + F.col("shift")).alias("slot"))


def shard_documents(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document; the shards' sizes in bytes are near equal."""
    placed = assign_shards(read_input(spark, folder, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
