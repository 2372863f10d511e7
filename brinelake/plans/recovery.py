"""Giving rejected messages a second, more lenient reading, and merging the sales found in them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinelake.functions.payload import lenient_field, parse_payload_leniently
from brinelake.operators.marts import channel_category, daily_category
from brinelake.operators.silver import conform, parse_once, quality_rule, stream_fields
from brinelake.operators.unify import keep_first, survivor_order
from brinelake.plans.lakehouse import Lakehouse
from brinelake.schemas import SALE_FIELDS, SILVER_COLUMNS

_PLACE = ("_kafka_partition", "_kafka_offset")
_SALE = [c for c in SILVER_COLUMNS if c not in ("_ingested_at", "_source")]


def rejected_messages(bronze_stream: DataFrame) -> DataFrame:
    """The landed messages that the silver rules drop, as they were landed."""
    row = F.struct(*bronze_stream.columns).alias("row")
    fields = stream_fields(bronze_stream.select("raw_payload", "_ingested_at", "_source", row), carry=("row",))
    return fields.where(~F.coalesce(quality_rule(fields), F.lit(False))).select("row.*")


def recovered_sales(rejected: DataFrame) -> DataFrame:
    """The silver rows of rejected messages that pass when read leniently, with their place in the topic.

    Keys may be in any letter case, the sale may be the only element of an array, and price and
    quantity may be quoted or fractional.
    """
    parsed = F.struct(parse_payload_leniently(F.col("raw_payload")).alias("p"), "_ingested_at", "_source", *_PLACE)
    fields = rejected.select(parse_once(parsed)).select(
        *[lenient_field(F.col("p"), n).alias(n) for n in SALE_FIELDS], "_ingested_at", "_source", *_PLACE
    )
    return conform(fields, allow_zulu=True, carry=_PLACE)


def recover_rejected(lake: Lakehouse) -> DataFrame:
    """Merge the sales recovered from rejected messages into the unified table and both marts.

    They are stored in the table recovered_sales, and the messages that stay unreadable in
    quarantine_unrecovered. A refresh makes the unified table anew, so run this after each one.

    Returns partition, offset, the cleaned fields, and merged: whether the sale, or one equal to
    it, is now the unified row of its id.
    """
    lake.overwrite("quarantine_unrecovered", rejected_messages(lake.read("bronze_stream")))
    rejected = lake.read("quarantine_unrecovered")
    lake.overwrite("recovered_sales", recovered_sales(rejected))
    recovered = lake.read("recovered_sales")
    lake.overwrite("quarantine_unrecovered", rejected.join(recovered.select(*_PLACE), list(_PLACE), "left_anti"))

    # The unified row of an id precedes all others that it was chosen from.
    candidates = lake.read("silver_unified").unionByName(recovered.select(*SILVER_COLUMNS), allowMissingColumns=True)
    lake.overwrite("silver_unified", keep_first(candidates, ["sale_id"], survivor_order()))
    unified = lake.read("silver_unified")
    lake.overwrite("gold_daily_category", daily_category(unified))
    lake.overwrite("gold_channel_category", channel_category(unified))

    compared = [*_SALE, "_source"]
    winners = unified.select(F.col("sale_id").alias("winner_id"), F.struct(*compared).alias("winner"))
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"winner.{c}")) for c in compared))
    return recovered.join(winners, F.col("sale_id") == F.col("winner_id")).select(
        F.col("_kafka_partition").alias("partition"), F.col("_kafka_offset").alias("offset"), *_SALE, same.alias("merged")
    )
