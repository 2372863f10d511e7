"""Cleaning and aggregating sales inside the stream itself.

`silver_stream_job` applies the silver rules record by record as messages
arrive (a stateless stream). `daily_mart_stream` keeps, per sale id, the row
that wins the survivor order among the stream's rows, in Spark's state store,
and writes the changed winners of every micro-batch. The daily mart reads the
latest winner of each sale id, so a late record that wins its sale id
replaces that sale's earlier contribution, and no record is dropped for being
late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brinelake.operators.marts import daily_category
from brinelake.operators.silver import conform, stream_fields
from brinelake.operators.unify import keep_first
from brinelake.schemas import SILVER_COLUMNS
from brinelake.sources.topic import bronze_stream_rows, sales_records


def silver_rows(records: DataFrame) -> DataFrame:
    """Topic records (batch or stream) as silver rows, stamped with processing time."""
    bronze = bronze_stream_rows(sales_records(records))
    return conform(stream_fields(bronze), allow_zulu=True).select(*SILVER_COLUMNS)


def silver_stream_job(records: DataFrame, sink: str, checkpoint: str) -> None:
    """Append cleaned silver rows for every record not processed before, then stop."""
    query = (
        silver_rows(records)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _winner_key() -> Column:
    """A struct whose minimum is the survivor among stream rows of one sale id.

    Latest sold_at first (nulls last), then the smallest customer_id, product,
    category, unit_price, quantity and channel, nulls last; Spark orders NaN
    above every number and strings by code point.
    """

    def asc_nulls_last(name: str) -> list[Column]:
        return [F.col(name).isNull().alias(f"{name}_missing"), F.col(name).alias(name)]

    return F.struct(
        F.col("sold_at").isNull().alias("sold_at_missing"),
        (-F.unix_micros("sold_at")).alias("sold_at_desc"),
        *asc_nulls_last("customer_id"),
        *asc_nulls_last("product"),
        *asc_nulls_last("category"),
        *asc_nulls_last("unit_price"),
        *asc_nulls_last("quantity"),
        *asc_nulls_last("channel"),
        F.col("sold_at").alias("sold_at"),
        F.col("line_total").alias("line_total"),
    )


def winners(silver: DataFrame) -> DataFrame:
    """Per sale id, the current survivor (works on a stream, in update mode).

    A streaming aggregation keeps the best row per sale id in Spark's state
    store and emits the ids whose winner changed in each micro-batch. Partial
    aggregation runs in every task first, so a hot id moves one row per task.
    No watermark is set, so no record is ever dropped for being late.
    """
    best = silver.groupBy("sale_id").agg(F.min(_winner_key()).alias("w"))
    return best.select(
        "sale_id",
        F.col("w.sold_at").alias("sold_at"),
        F.col("w.category").alias("category"),
        F.col("w.quantity").alias("quantity"),
        F.col("w.line_total").alias("line_total"),
    )


def daily_mart_stream(records: DataFrame, updates: str, checkpoint: str) -> None:
    """Process every record not processed before, writing each batch's changed winners, then stop.

    Each micro-batch's winners go to their own folder, replaced if the batch
    is retried, so a retry never counts a sale twice.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{updates}/batch={batch_id}"
        )

    query = (
        winners(silver_rows(records))
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def daily_mart_from_updates(updates: DataFrame) -> DataFrame:
    """The daily mart over the latest winner of every sale id (merge on read)."""
    latest = keep_first(updates, ["sale_id"], [F.col("batch_id").desc()])
    return daily_category(latest.withColumn("unit_price", F.lit(None).cast("double")))
