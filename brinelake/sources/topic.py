"""The sales topic: records with Kafka's columns, from Kafka itself or a recorded copy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brinelake.functions.payload import decode_utf8
from brinelake.schemas import SALES_TOPIC, STREAM_SOURCE


def kafka_records(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = SALES_TOPIC,
    extra_options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic as a stream, from its earliest record.

    Carries on when offsets have been lost (retention or compaction) instead
    of failing. Needs the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "false")
    )
    for key, value in (extra_options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def sales_records(records: DataFrame, topic: str = SALES_TOPIC) -> DataFrame:
    """Only the records of the sales topic; a sandbox topic is ignored."""
    return records.where(F.col("topic") == topic)


def bronze_stream_rows(records: DataFrame, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Topic records as bronze rows: the body as text, broker coordinates and lineage.

    The key is dropped. Works on a batch or a streaming DataFrame.
    """
    stamp = F.current_timestamp() if ingested_at is None else F.lit(ingested_at).cast("timestamp")
    return records.select(
        decode_utf8(F.col("value")).alias("raw_payload"),
        F.col("topic").alias("_kafka_topic"),
        F.col("partition").cast("int").alias("_kafka_partition"),
        F.col("offset").cast("bigint").alias("_kafka_offset"),
        F.col("timestamp").alias("_kafka_timestamp"),
        stamp.alias("_ingested_at"),
        F.lit(STREAM_SOURCE).alias("_source"),
    )


def missing_offsets(landed: DataFrame, bounds: DataFrame, block: int = 1_000_000) -> DataFrame:
    """The longest unbroken ranges of offsets that `landed` lacks: partition, first_offset, last_offset, missing.

    `landed` has partition and offset; `bounds` has first_offset and last_offset of each partition to
    look between. Gaps are sought in blocks of offsets and then between blocks, so a large partition is
    spread over many tasks. Offsets outside the bounds don't count.
    """
    ends = bounds.select("partition", F.explode(F.array(F.col("first_offset") - 1, F.col("last_offset") + 1)).alias("offset"))
    # Both ends count as landed, so that every gap lies between two landed offsets.
    inside = landed.select("partition", "offset").join(bounds, "partition").where("offset between first_offset and last_offset")
    known = inside.select("partition", "offset").unionByName(ends).withColumn("block", F.floor(F.col("offset") / block))
    follower = F.lead("offset").over(Window.partitionBy("partition", "block").orderBy("offset"))
    within = known.select("partition", F.col("offset").alias("before"), follower.alias("after"))
    edges = known.groupBy("partition", "block").agg(F.min("offset").alias("least"), F.max("offset").alias("before"))
    between = edges.select("partition", "before", F.lead("least").over(Window.partitionBy("partition").orderBy("block")).alias("after"))
    gaps = within.unionByName(between).where("after > before + 1")
    return gaps.select(
        "partition",
        (F.col("before") + 1).alias("first_offset"),
        (F.col("after") - 1).alias("last_offset"),
        (F.col("after") - F.col("before") - 1).alias("missing"),
    )
