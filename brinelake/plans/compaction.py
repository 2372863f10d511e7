"""Merging the small files that many refreshes leave behind.

Merged files go to a new generation of their table, and a new log then names it. Until that
log is complete, readers find every version in the old files, so a compaction that stops
half-way changes nothing for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from brinelake.plans.history import History
from brinelake.plans.lakehouse import NESTED, STREAM_FED
from brinelake.plans.refresh import clean_new_records
from brinelake.schemas import BRONZE_STREAM_SCHEMA

FILE_BYTES = 256 * 1024 * 1024


def _stored(history: History, entry: Row) -> DataFrame:
    return history.spark.read.options(**NESTED).parquet(history.folder(entry))


def data_files(history: History) -> dict[str, int]:
    """How many data files hold the current version of each table."""
    return {table: len(_stored(history, entry).inputFiles()) for table, entry in history.newest().items()}


def compact(history: History, file_bytes: int = FILE_BYTES) -> list[str]:
    """Merge the files of each table's current version into files of about `file_bytes`.

    A table is left alone unless that at least halves its files, so compacting again changes nothing.
    The versions of a stream-fed table share their files, which are merged for all of them, with the times of landing
    kept. The topic's progress moves along, so the next refresh lands what is new and nothing twice.
    silver_stream reads the files of bronze_stream, so the two are compacted together: the cleaned rows are
    made again from the merged ones. Earlier versions of the other tables keep their files until they expire.

    No refresh may run meanwhile. Files that no version needs any more are deleted if this lakehouse
    object has made the lakehouse. Otherwise their folders are returned, for their owner to delete.
    """
    lake, newest = history.lake, history.newest()
    moved: list[tuple[str, int, int, int | None]] = []
    unused = []
    for table, entry in newest.items():
        if table == "silver_stream":
            continue
        folder = history.folder(entry)
        rows = _stored(history, entry)
        wanted = max(1, -(-lake.bytes_under(folder) // file_bytes))
        if len(rows.inputFiles()) < 2 * wanted:
            continue
        unused.append(folder)
        if table in STREAM_FED:
            lake.rewrite_stream(table, rows.select(*BRONZE_STREAM_SCHEMA.fieldNames()).coalesce(wanted))
            moved.append((table, entry.generation, lake.generation(table), None))
            cleaned = newest["silver_stream"]
            clean_new_records(lake, files=wanted)
            unused.append(history.folder(cleaned))
            moved.append(("silver_stream", cleaned.generation, lake.generation("silver_stream"), None))
        else:
            lake.new_generation(table)
            target = f"{lake.base_location(table)}/snapshot_id={entry.snapshot_id}"
            rows.coalesce(wanted).write.parquet(target)
            if lake.use_catalog:
                lake.point(table, target, rows.schema)
            moved.append((table, entry.generation, lake.generation(table), entry.snapshot_id))
    if not moved:
        return []
    # At most one row for each table.
    changes = history.spark.createDataFrame(moved, "table_name string, generation int, new_generation int, only_snapshot long")
    log = history.log().join(F.broadcast(changes), ["table_name", "generation"], "left")
    moves = F.col("new_generation").isNotNull() & (F.col("only_snapshot").isNull() | (F.col("only_snapshot") == F.col("snapshot_id")))
    log = log.withColumn("shared", F.when(~moves, F.col("shared")))
    unused.append(history.replace_log(log.withColumn("generation", F.when(moves, F.col("new_generation")).otherwise(F.col("generation")))))
    return lake.remove(unused)
