"""The refresh job: land both feeds, clean, merge and publish seven tables in order.

Each table is complete before the next one starts, and an exception stops the
job, so a failed step never leaves a later table built from partial input.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinelake.operators.marts import channel_category, daily_category
from brinelake.operators.silver import assert_strict, silver_batch, silver_stream
from brinelake.operators.unify import unify
from brinelake.plans.added_fields import added_fields
from brinelake.plans.erased import erased_customers, messages_without, sales_without
from brinelake.plans.lakehouse import Lakehouse
from brinelake.schemas import BRONZE_STREAM_SCHEMA, SALES_TOPIC, SILVER_SCHEMA, TABLE_ORDER
from brinelake.sources.csv_drop import bronze_batch, bronze_from_fields
from brinelake.streaming.landing import append_rows, land_records, landed_stream

# A factory for the streaming DataFrame of topic records (Kafka or a recorded topic).
TopicStream = Callable[[], DataFrame]


def layer_of(table_name: str) -> str:
    """'bronze', 'silver' or 'gold': the prefix of a table's name."""
    return table_name.split("_", 1)[0]


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def land_topic(lake: Lakehouse, topic: TopicStream | None, ingested_at: dt.datetime, topic_name: str = SALES_TOPIC) -> None:
    """Land unseen topic records into bronze_stream and make them visible to readers."""
    if topic is not None:
        erased = erased_customers(lake)
        land_records(
            topic(),
            lake.location("bronze_stream"),
            lake.checkpoint_location("bronze_stream"),
            ingested_at=ingested_at,
            topic=topic_name,
            select=None if erased is None else lambda rows: messages_without(rows, erased),
        )
    lake.register("bronze_stream", BRONZE_STREAM_SCHEMA)


def clean_new_records(lake: Lakehouse, files: int | None = None) -> None:
    """Append to silver_stream what bronze_stream holds beyond it.

    A stream reads the files that bronze_stream has gained, whichever run landed them and
    whatever the clock said. The result equals a rebuild, but the work grows with the new records.
    `files`, when given, is the most files that they are written to.
    """
    lake.follow("silver_stream", "bronze_stream")
    if lake.holds_files("bronze_stream"):
        landed = landed_stream(lake.spark, lake.location("bronze_stream"))
        if files:  # a few large files are read by few tasks, so the records are dealt out to be parsed
            cleaned = silver_stream(landed.repartition(lake.spark.sparkContext.defaultParallelism)).repartition(files)
        else:
            cleaned = silver_stream(landed)
        append_rows(cleaned, lake.location("silver_stream"), lake.checkpoint_location("silver_stream"))
    lake.register("silver_stream", SILVER_SCHEMA)


def refresh_steps(
    lake: Lakehouse,
    files: DataFrame,
    topic: TopicStream | None,
    ingested_at: dt.datetime,
    strict: bool = False,
    full: bool = False,
    incremental: bool = False,
    topic_name: str = SALES_TOPIC,
) -> Iterator[str]:
    """The refresh table by table: yields each table's name once it is complete.

    See `run_refresh` for the arguments. A caller that stops early leaves the later
    tables as they were; the next refresh carries on from what is stored.
    """
    lake.create_schema()
    if full:
        for name in TABLE_ORDER:
            lake.new_generation(name)
    bronze = bronze_batch if "line" in files.columns else bronze_from_fields
    erased = erased_customers(lake)
    lines = bronze(files, ingested_at)
    lake.overwrite("bronze_batch", lines if erased is None else sales_without(lines, erased))
    yield "bronze_batch"
    land_topic(lake, topic, ingested_at, topic_name)
    yield "bronze_stream"
    yield from build_steps(lake, strict, incremental)


def build_steps(lake: Lakehouse, strict: bool = False, incremental: bool = False) -> Iterator[str]:
    """Make the silver and gold tables from the bronze ones, table by table."""
    bronze_b, bronze_s = lake.read("bronze_batch"), lake.read("bronze_stream")
    if strict:
        assert_strict(bronze_b, bronze_s)
    lake.overwrite("silver_batch", silver_batch(bronze_b))
    yield "silver_batch"
    added = added_fields(lake)
    if incremental and not added:
        clean_new_records(lake)
    else:
        lake.overwrite("silver_stream", silver_stream(bronze_s, added))
    yield "silver_stream"
    lake.overwrite("silver_unified", unify(lake.read("silver_batch"), lake.read("silver_stream"), [f.name for f in added]))
    yield "silver_unified"
    unified = lake.read("silver_unified")
    lake.overwrite("gold_daily_category", daily_category(unified))
    yield "gold_daily_category"
    lake.overwrite("gold_channel_category", channel_category(unified))
    yield "gold_channel_category"


def run_refresh(
    lake: Lakehouse,
    files: DataFrame,
    topic: TopicStream | None,
    ingested_at: dt.datetime | None = None,
    **options,
) -> dt.datetime:
    """One refresh over the landed files and the records of the topic `topic_name`.

    `files` holds either the lines of the files (see `bronze_batch`) or the fields read
    from a folder of CSV files (see `read_drop_files`).

    A `full` refresh first moves every table, and the stream progress kept with
    bronze_stream, to new folders, so the topic is read again from its
    earliest record. With `strict`, a time or price text that cannot be read
    stops the job before anything past bronze is written. With
    `incremental`, silver_stream grows by the records not cleaned yet instead
    of being rebuilt. Returns the ingestion time stamped on the rows landed by
    this run.
    """
    stamp = ingested_at or now_utc()
    for _ in refresh_steps(lake, files, topic, stamp, **options):
        pass
    return stamp


def table_counts(lake: Lakehouse, names: list[str] = TABLE_ORDER) -> DataFrame:
    """One row per lakehouse table: table_name, layer and its row count."""
    parts = [
        lake.read(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(layer_of(name)).alias("layer"), "rows"
        )
        for name in names
    ]
    return reduce(DataFrame.unionByName, parts)


def layer_row_counts(lake: Lakehouse) -> DataFrame:
    """Rows of every table by source feed; the gold tables have no source column."""
    parts = []
    for name in TABLE_ORDER:
        table = lake.read(name)
        source = F.col("_source") if "_source" in table.columns else F.lit(None).cast("string")
        parts.append(
            table.groupBy(source.alias("source"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "source", "rows")
        )
    return reduce(DataFrame.unionByName, parts)


def consistency_checks(lake: Lakehouse) -> DataFrame:
    """Checks that unified ids are unique and both marts agree with it.

    ids_unique: unified rows versus distinct ids; daily_orders and
    channel_orders: summed mart orders versus unified rows; revenue: summed
    daily revenue versus summed channel revenue, exactly, in cents.
    """

    def sides(df: DataFrame, *pairs: tuple[str, str, F.Column]) -> DataFrame:
        # One aggregate row becomes one (check, side, value) row per measure.
        measures = F.array(*[F.struct(F.lit(c).alias("check"), F.lit(side).alias("side"), v.cast("double").alias("value"))
                             for c, side, v in pairs])
        return df.agg(measures.alias("m")).select(F.inline("m"))

    unified = lake.read("silver_unified")
    rows_n = F.count(F.lit(1))
    parts = [
        sides(unified, ("ids_unique", "left", rows_n), ("ids_unique", "right", F.count_distinct("sale_id")),
              ("daily_orders", "right", rows_n), ("channel_orders", "right", rows_n)),
        sides(lake.read("gold_daily_category"), ("daily_orders", "left", F.sum("orders")),
              ("revenue", "left", F.sum(F.rint(F.col("revenue") * 100).cast("bigint")) / 100.0)),
        sides(lake.read("gold_channel_category"), ("channel_orders", "left", F.sum("orders")),
              ("revenue", "right", F.sum(F.rint(F.col("revenue") * 100).cast("bigint")) / 100.0)),
    ]
    values = reduce(DataFrame.unionByName, parts).groupBy("check").agg(
        F.max(F.when(F.col("side") == "left", F.col("value"))).alias("left_value"),
        F.max(F.when(F.col("side") == "right", F.col("value"))).alias("right_value"),
    )
    return values.select(
        "check", F.col("left_value").eqNullSafe(F.col("right_value")).alias("ok"), "left_value", "right_value"
    )
