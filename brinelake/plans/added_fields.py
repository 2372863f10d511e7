"""Adding fields of the messages to the silver tables long after the first refresh.

The landed messages keep their whole text, so past sales get their values, too. The fields are
stored with the lakehouse, and every later refresh fills them.
"""

from __future__ import annotations

from collections.abc import Sequence

from brinelake.functions.payload import AddedField
from brinelake.operators.silver import silver_stream
from brinelake.operators.unify import unify
from brinelake.plans.lakehouse import Lakehouse

_FIELDS = "place int, name string, path string, kind string"


def _folder(lake: Lakehouse) -> str:
    return f"{lake.root}/_added_fields"


def added_fields(lake: Lakehouse) -> list[AddedField]:
    """The fields ever added to the lakehouse, in that order."""
    if not lake.folder_exists(_folder(lake)):
        return []
    # One row for each column.
    rows = lake.spark.read.schema(_FIELDS).parquet(_folder(lake)).orderBy("place").collect()
    return [AddedField(r.name, r.path, r.kind) for r in rows]


def add_fields(lake: Lakehouse, fields: Sequence[AddedField]) -> None:
    """Add columns to silver_stream and silver_unified, filled from the text of all landed messages.

    Sales from CSV files have nulls there. Among messages of one sale that are otherwise equal, the smallest
    added values survive the merge. Neither mart changes. Fields that the lakehouse has already are left out.

    The fields are stored first, so if this stops half-way, the next refresh completes it. From then on
    refreshes make silver_stream anew, as an incremental one would leave past sales without values.
    """
    known = added_fields(lake)
    names = {f.name for f in known}
    new = [(len(known) + i, *f) for i, f in enumerate(f for f in fields if f.name not in names)]
    if new:
        lake.spark.createDataFrame(new, _FIELDS).coalesce(1).write.mode("append").parquet(_folder(lake))
    added = added_fields(lake)
    lake.overwrite("silver_stream", silver_stream(lake.read("bronze_stream"), added))
    lake.overwrite("silver_unified", unify(lake.read("silver_batch"), lake.read("silver_stream"), [f.name for f in added]))
