"""Serving reads over the unified table and the marts: ordered listings, top-k, lookups."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number every row from 1 in a total order, without gathering rows in one task.

    The rows are range-partitioned and sorted, and the sorted result is
    checkpointed so that its partitioning is fixed. Each row's position is the
    number of rows in earlier partitions (one small table, a row per
    partition) plus its index within its own partition.
    """
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # `offsets` has one row per partition of `sorted_rows`, so its size is bounded.
    numbered = sorted_rows.join(F.broadcast(offsets), "_part")
    position = (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("bigint")
    return numbered.withColumn(name, position).drop("_part", "_row", "_first", "_offset")


def latest_sales(unified: DataFrame, k: int = 10) -> DataFrame:
    """The k most recent sales (ties by sale_id, null times last), ranked from 1."""
    top = unified.orderBy(F.col("sold_at").desc_nulls_last(), F.col("sale_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("sold_at").desc_nulls_last(), F.col("sale_id").asc()))
    # `top` holds at most k rows, so ranking them in one window is bounded.
    return top.withColumn("rank", rank.cast("int"))


def sales_by_id(unified: DataFrame) -> DataFrame:
    """Every unified sale with its position in sale_id order (code point order)."""
    return with_position(unified, [F.col("sale_id").asc()])


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Any n rows of a table; which rows is left to Spark."""
    return df.limit(n)


def daily_mart_ordered(daily_mart: DataFrame) -> DataFrame:
    """The daily mart in published order: newest date, then highest revenue, then category."""
    return with_position(
        daily_mart,
        [
            F.col("sale_date").desc_nulls_last(),
            F.col("revenue").desc_nulls_last(),
            F.col("category").asc_nulls_last(),
        ],
    )


def channel_mart_ordered(channel_mart: DataFrame) -> DataFrame:
    """The channel mart in published order: highest revenue, then channel and category."""
    return with_position(
        channel_mart,
        [
            F.col("revenue").desc_nulls_last(),
            F.col("channel").asc_nulls_last(),
            F.col("category").asc_nulls_last(),
        ],
    )


def sales_in_period(unified: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Sales with start <= sold_at < end; null times are excluded.

    Give aware datetimes (UTC) so the window does not depend on the session zone.
    """
    return unified.where(
        (F.col("sold_at") >= F.lit(start).cast("timestamp")) & (F.col("sold_at") < F.lit(end).cast("timestamp"))
    )


def customer_sales(unified: DataFrame, customer_id: str) -> DataFrame:
    """All sales of one customer id, compared exactly after cleaning."""
    return unified.where(F.col("customer_id") == F.lit(customer_id))
