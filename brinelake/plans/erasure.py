"""Erasing customers from a lakehouse that holds their sales already."""

from __future__ import annotations

from pyspark.sql import DataFrame

from brinelake.plans.erased import erased_customers, messages_without, remember_erased, sales_without
from brinelake.plans.lakehouse import Lakehouse
from brinelake.plans.lookup import has_lookup, store_lookup
from brinelake.plans.refresh import build_steps
from brinelake.schemas import TABLE_ORDER


def erase_customers(lake: Lakehouse, customer_ids: DataFrame) -> list[str]:
    """Erase customers from all seven tables, raw data included, and from every later refresh.

    `customer_ids` has their ids in its first column. The ids are stored first, so if the erasure stops half-way,
    no refresh brings anything back, and erasing again completes it. The bronze tables are rewritten without
    the customers' rows, and the topic's progress is kept. Silver and gold are made anew, so
    another sale with the same id takes the place of an erased one. So is the copy for lookups, if there is one.

    The replaced files, which still hold the customers, are deleted if this object has made the
    lakehouse. Otherwise their folders are returned, for their owner to delete. So are
    the versions that a `History` keeps: expire them.
    """
    remember_erased(lake, customer_ids)
    erased = erased_customers(lake)
    kept = sales_without(lake.read("bronze_batch"), erased)
    lake.new_generation("bronze_batch")  # the rows are read while they are written
    lake.overwrite("bronze_batch", kept)
    lake.rewrite_stream("bronze_stream", messages_without(lake.read("bronze_stream"), erased))
    for _ in build_steps(lake):
        pass
    left = store_lookup(lake) if has_lookup(lake) else []
    return left + lake.remove([folder for name in TABLE_ORDER for folder in lake.replaced_folders(name)])
