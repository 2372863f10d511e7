"""Column names, schemas and constants shared by every layer."""

from pyspark.sql import types as T

# The eight fields of a sale, in the order of the CSV header.
SALE_FIELDS = [
    "sale_id",
    "sold_at",
    "customer_id",
    "product",
    "category",
    "price",
    "quantity",
    "channel",
]

# The header line every CSV drop file starts with.
CSV_HEADER = ",".join(SALE_FIELDS)

# The eleven silver columns, in order; both feeds end in this shape.
SILVER_COLUMNS = [
    "sale_id",
    "sold_at",
    "customer_id",
    "product",
    "category",
    "unit_price",
    "quantity",
    "line_total",
    "channel",
    "_ingested_at",
    "_source",
]

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("sale_id", T.StringType()),
        T.StructField("sold_at", T.TimestampType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("line_total", T.DoubleType()),
        T.StructField("channel", T.StringType()),
        T.StructField("_ingested_at", T.TimestampType()),
        T.StructField("_source", T.StringType()),
    ]
)

# A topic record as a Kafka consumer sees it.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The bronze stream table: the message text plus broker coordinates and lineage.
BRONZE_STREAM_SCHEMA = T.StructType(
    [
        T.StructField("raw_payload", T.StringType()),
        T.StructField("_kafka_topic", T.StringType()),
        T.StructField("_kafka_partition", T.IntegerType()),
        T.StructField("_kafka_offset", T.LongType()),
        T.StructField("_kafka_timestamp", T.TimestampType()),
        T.StructField("_ingested_at", T.TimestampType()),
        T.StructField("_source", T.StringType()),
    ]
)

# Lineage tags written to _source.
BATCH_SOURCE = "BATCH_CSV"
STREAM_SOURCE = "STREAMING_KAFKA"

# The production sales topic; other topics (such as a sandbox) are ignored.
SALES_TOPIC = "store-sales"

# The seven lakehouse tables, in the order a refresh writes them.
TABLE_ORDER = [
    "bronze_batch",
    "bronze_stream",
    "silver_batch",
    "silver_stream",
    "silver_unified",
    "gold_daily_category",
    "gold_channel_category",
]

# Write properties set on every table: row-level changes use merge-on-read.
MERGE_ON_READ_PROPERTIES = {
    "write.delete.mode": "merge-on-read",
    "write.merge.mode": "merge-on-read",
    "write.update.mode": "merge-on-read",
}
