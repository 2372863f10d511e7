"""Erasing customers from every layer, and keeping them out of later refreshes.

The ids of erased customers are stored with the lakehouse. Each refresh leaves out the CSV
lines and topic records that belong to one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinelake.functions.payload import parse_payload, payload_field
from brinelake.functions.text import trim_spaces
from brinelake.operators.silver import parse_once
from brinelake.plans.lakehouse import Lakehouse

_IDS = "erased_id string"


def _folder(lake: Lakehouse) -> str:
    return f"{lake.root}/_erased_customers"


def erased_customers(lake: Lakehouse) -> DataFrame | None:
    """The ids of all customers ever erased from the lakehouse; None if there are none."""
    if not lake.folder_exists(_folder(lake)):
        return None
    return lake.spark.read.schema(_IDS).parquet(_folder(lake)).distinct()


def remember_erased(lake: Lakehouse, customer_ids: DataFrame) -> None:
    """Store the ids in the first column of `customer_ids`, without outer spaces; nulls name nobody."""
    ids = customer_ids.select(trim_spaces(F.col(customer_ids.columns[0])).alias("erased_id"))
    ids.where("erased_id is not null").distinct().write.mode("append").parquet(_folder(lake))


def sales_without(bronze_batch: DataFrame, erased: DataFrame) -> DataFrame:
    """The bronze rows of CSV lines that belong to no erased customer; rows without a customer stay."""
    return bronze_batch.join(erased, trim_spaces(F.col("customer_id")) == F.col("erased_id"), "left_anti")


def messages_without(bronze_stream: DataFrame, erased: DataFrame) -> DataFrame:
    """The same for landed messages, whose customer is the one that the silver rules read from the body."""
    columns = bronze_stream.columns
    parsed = F.struct(F.struct(*columns).alias("row"), parse_payload(F.col("raw_payload")).alias("sale"))
    told = bronze_stream.select(parse_once(parsed)).select("row", trim_spaces(payload_field(F.col("sale"), "customer_id")).alias("customer"))
    return told.join(erased, F.col("customer") == F.col("erased_id"), "left_anti").select("row.*")
