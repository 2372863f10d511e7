"""Checkpointed landing of topic records into the bronze stream table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from brinelake.schemas import BRONZE_STREAM_SCHEMA, SALES_TOPIC, TOPIC_RECORD_SCHEMA
from brinelake.sources.topic import bronze_stream_rows, sales_records


#: File streams skip files that are older than this; a late file must still be read.
NEVER = "36500d"


def recorded_topic_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream a recorded topic: Parquet files of records (Kafka's columns) under a folder.

    Each file is read once per checkpoint, so files added later are picked up
    by the next run and files already read are never read again.
    `files_per_batch` bounds how many files one micro-batch takes.
    """
    reader = (
        spark.readStream.schema(TOPIC_RECORD_SCHEMA)
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", NEVER)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def recorded_table_stream(spark: SparkSession, table: str) -> DataFrame:
    """Stream a recorded topic that is one Parquet table: a single file or a folder of part files.

    A missing table is an error here, where a stream would find nothing to read.
    """
    spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(table)
    # File streams take a single file only by a pattern.
    return recorded_topic_stream(spark, f"{table[:-1]}[{table[-1]}]")


def land_records(
    records: DataFrame,
    sink: str,
    checkpoint: str,
    ingested_at: dt.datetime | None = None,
    topic: str = SALES_TOPIC,
    select: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Append the records not landed before to the bronze sink, then stop.

    `records` is a streaming DataFrame with Kafka's columns. The run processes
    whatever is available when it starts (availableNow) in one or more
    micro-batches and stops once the backlog is drained. Progress lives in
    `checkpoint`, and each micro-batch has a folder of its own, which is replaced if the batch is
    retried. So after any sequence of runs, stops and restarts every record is landed once.
    `select`, when given, takes a micro-batch's bronze rows and returns those to land.
    """

    def write(rows: DataFrame, batch_id: int) -> None:
        (select(rows) if select else rows).write.mode("overwrite").parquet(f"{sink}/batch-{batch_id:08d}")

    rows = bronze_stream_rows(sales_records(records, topic), ingested_at)
    query = (
        rows.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def landed_rows(spark: SparkSession, sink: str) -> DataFrame:
    """The rows of a bronze sink."""
    return spark.read.schema(BRONZE_STREAM_SCHEMA).option("recursiveFileLookup", "true").parquet(sink)


def landed_stream(spark: SparkSession, sink: str) -> DataFrame:
    """Stream the rows of a bronze sink; files that it gains later are read by the next run."""
    reader = spark.readStream.schema(BRONZE_STREAM_SCHEMA).option("recursiveFileLookup", "true")
    return reader.option("maxFileAge", NEVER).parquet(sink)


def append_rows(rows: DataFrame, sink: str, checkpoint: str) -> None:
    """Append the rows of a stream not read before to a Parquet sink, then stop."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", sink)
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
