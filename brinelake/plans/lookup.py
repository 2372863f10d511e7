"""The unified sales stored for lookups: by month, and by customer within each month.

A read of a period opens only its months' folders. Within a month each file holds a narrow
range of customers, so a lookup skips the files whose range leaves its customer out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brinelake.functions.times import utc_month
from brinelake.operators.serving import customer_sales, sales_in_period
from brinelake.plans.lakehouse import Lakehouse
from brinelake.schemas import SILVER_COLUMNS, SILVER_SCHEMA

MONTH = "sale_month"
_STORED = T.StructType(SILVER_SCHEMA.fields + [T.StructField(MONTH, T.DateType())])


def _root(lake: Lakehouse) -> str:
    return lake.table_root("sales_lookup")


def _complete(lake: Lakehouse) -> list[str]:
    """The copies that are written in full, oldest first."""
    folders = (f"{_root(lake)}/{name}" for name in sorted(lake.folders(_root(lake))))
    return [f for f in folders if lake.folder_exists(f"{f}/_SUCCESS")]


def has_lookup(lake: Lakehouse) -> bool:
    return bool(_complete(lake))


def store_lookup(lake: Lakehouse, files: int | None = None) -> list[str]:
    """Store the unified sales for lookups; run it after a refresh.

    Readers keep the earlier copy until the new one is complete. The earlier ones are then
    deleted or, if this object has not made the lakehouse, returned for their owner to delete.
    `files` is how many ranges of customers to write; by default Spark sizes them.

    The ranges go on by time and sale within a customer, so one who holds a large share
    of the sales is spread over many tasks.
    """
    earlier = [f"{_root(lake)}/{name}" for name in lake.folders(_root(lake))]
    number = max((int(f.rsplit("-", 1)[1]) for f in earlier), default=0) + 1
    order = [MONTH, "customer_id", "sold_at", "sale_id"]
    rows = lake.read("silver_unified").select(*SILVER_COLUMNS).withColumn(MONTH, utc_month(F.col("sold_at")))
    ranges = rows.repartitionByRange(files, *order) if files else rows.repartitionByRange(*order)
    ranges.sortWithinPartitions(*order).write.partitionBy(MONTH).parquet(f"{_root(lake)}/copy-{number:06d}")
    return lake.remove(earlier)


def _sales(lake: Lakehouse) -> DataFrame:
    return lake.spark.read.schema(_STORED).parquet(_complete(lake)[-1])


def find_in_period(lake: Lakehouse, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Sales with start <= sold_at < end, from the folders of their months."""
    months = [utc_month(F.lit(t).cast("timestamp")) for t in (start, end)]
    return sales_in_period(_sales(lake).where(F.col(MONTH).between(*months)), start, end).select(*SILVER_COLUMNS)


def find_customer(lake: Lakehouse, customer_id: str) -> DataFrame:
    """All sales of one customer."""
    return customer_sales(_sales(lake), customer_id).select(*SILVER_COLUMNS)
