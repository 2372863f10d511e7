"""Merging the two silver feeds into one row per sale id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brinelake.schemas import STREAM_SOURCE


def union_feeds(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Stack two feeds by column name; a column missing on either side is an error."""
    return batch.unionByName(stream, allowMissingColumns=False)


def survivor_order() -> list[Column]:
    """Which row of a sale id survives the merge, best first.

    Latest sold_at (nulls last); then the stream row before the batch row;
    then the smallest customer_id, product, category, unit_price, quantity and
    channel, nulls last. Spark orders strings by code point and puts NaN above
    every number, as the rule requires.
    """
    return [
        F.col("sold_at").desc_nulls_last(),
        F.when(F.col("_source") == STREAM_SOURCE, 0).otherwise(1).asc(),
        F.col("customer_id").asc_nulls_last(),
        F.col("product").asc_nulls_last(),
        F.col("category").asc_nulls_last(),
        F.col("unit_price").asc_nulls_last(),
        F.col("quantity").asc_nulls_last(),
        F.col("channel").asc_nulls_last(),
    ]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one whole row per key: the first in `order`.

    Written as row_number() == 1 so that Spark plans a map-side
    WindowGroupLimit: each task keeps only its best row per key before the
    shuffle, so a key holding a large share of the rows still moves one row
    per task instead of all of them.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def unify(batch: DataFrame, stream: DataFrame, added: Sequence[str] = ()) -> DataFrame:
    """Both silver feeds, one row per distinct sale_id, with a deterministic survivor.

    Columns named in `added` are the stream's alone: null in batch rows, and the last to decide
    who survives, the smallest first.
    """
    wide = batch.select("*", *[F.lit(None).cast(stream.schema[c].dataType).alias(c) for c in added])
    order = survivor_order() + [F.col(c).asc_nulls_last() for c in added]
    return keep_first(union_feeds(wide, stream), ["sale_id"], order)


def latest_per_customer(unified: DataFrame) -> DataFrame:
    """Each customer's latest sale: latest sold_at (nulls last), then the smallest sale_id."""
    return keep_first(
        unified,
        ["customer_id"],
        [F.col("sold_at").desc_nulls_last(), F.col("sale_id").asc()],
    )
