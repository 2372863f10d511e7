"""Table versions: a commit log plus folders that keep every version's files.

Each refresh commits one version of every table. An overwritten table keeps
each version in its own `snapshot_id=<id>` folder, so reading a version is a
partition-pruned scan. Versions that are written together may share their rows instead: each row
is stored once in a `shared=<name>` folder, with the times from and until which versions hold it.
The stream-fed bronze table only grows; its version
at a commit is the prefix of rows landed up to that commit, identified by the
ingestion stamp the landing run wrote. The log records, per table and
version: snapshot id, commit time, generation, ingestion stamp and shared folder. Data is
written first and the log row last, so a version is visible only once whole. The versions that
one refresh commits appear together: readers who take the newest ones (`current`) see all
tables as one complete refresh left them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brinelake.plans.lakehouse import STREAM_FED, Lakehouse
from brinelake.schemas import BRONZE_STREAM_SCHEMA, SILVER_SCHEMA

LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("generation", T.IntegerType()),
        T.StructField("stamp", T.TimestampType()),
        T.StructField("shared", T.StringType()),
    ]
)

# A shared row is held by the versions whose stamp is `_since` or later, and before `_until` if that is not null.
HELD = T.StructType([T.StructField("_since", T.TimestampType()), T.StructField("_until", T.TimestampType())])


def _with_generation(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("generation", T.IntegerType())])


def held_at(stamp: Column) -> Column:
    """Whether the version with this stamp holds a shared row."""
    return (F.col("_since") <= stamp) & (F.col("_until").isNull() | (F.col("_until") > stamp))


class History:
    """The commit log of a lakehouse and reads of earlier versions."""

    def __init__(self, lake: Lakehouse):
        self.lake = lake
        self.spark: SparkSession = lake.spark
        self._last_commit: dt.datetime | None = None
        self._pending: list[tuple] = []

    @property
    def log_path(self) -> str:
        """The newest complete log; an expiry writes a new one."""
        root = f"{self.lake.root}/_log"
        numbers = [int(f.split("-")[1]) for f in self.lake.folders(root) if self.lake.folder_exists(f"{root}/{f}/_SUCCESS")]
        return f"{root}/log-{max(numbers, default=0):06d}"

    def commit(self, tables: list[str], snapshot_id: int, stamp: dt.datetime, generation: int | None = None, shared: Mapping[str, str] = {}) -> None:
        """Record one version of each table, of its current generation unless one is given; call after the data is written.

        `shared` names the folder of the tables whose rows several versions share (see `share`).

        Entries are held by the driver and written to the log by `flush`, so a
        long replay pays for one log write instead of one per run.
        """
        committed_at = dt.datetime.now(dt.timezone.utc)
        if self._last_commit is None and self.lake.folder_exists(self.log_path):
            last = self.log().agg(F.unix_micros(F.max("committed_at"))).first()[0]
            self._last_commit = dt.datetime.fromtimestamp((last or 0) / 1e6, dt.timezone.utc)
        if self._last_commit is not None and committed_at <= self._last_commit:
            committed_at = self._last_commit + dt.timedelta(microseconds=1)
        self._last_commit = committed_at
        self._pending += [(t, int(snapshot_id), committed_at, self.lake.generation(t) if generation is None else generation, stamp, shared.get(t)) for t in tables]

    def flush(self) -> None:
        """Append the recorded entries to the log."""
        if self._pending:
            self.spark.createDataFrame(self._pending, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
                self.log_path
            )
            self._pending = []

    def log(self) -> DataFrame:
        self.flush()
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def replace_log(self, entries: DataFrame) -> str:
        """Write a new log, which readers take once it is complete; returns the old one's folder."""
        old = self.log_path
        number = int(old.rsplit("-", 1)[1]) + 1
        entries.select(*LOG_SCHEMA.fieldNames()).coalesce(1).write.parquet(f"{self.lake.root}/_log/log-{number:06d}")
        return old

    def newest(self) -> dict[str, Row]:
        """The log entries of the refresh that was committed last, by table; none before the first commit."""
        if not self._pending and not self.lake.folder_exists(self.log_path):
            return {}
        log = self.log()
        last = log.agg(F.max("committed_at").alias("committed_at"))
        return {r.table_name: r for r in log.join(last, "committed_at").collect()}

    def versions(self, table: str) -> DataFrame:
        """A table's versions in commit order: version (from 0), snapshot_id, committed_at."""
        # The log holds one row per commit of the table, so one window over it is small.
        order = Window.orderBy("committed_at", "snapshot_id")
        return (
            self.log()
            .where(F.col("table_name") == table)
            .select(
                (F.row_number().over(order) - 1).cast("int").alias("version"),
                "snapshot_id",
                "committed_at",
                "generation",
                "stamp",
                "shared",
            )
        )

    def _entry(self, table: str, snapshot_id: int):
        rows = self.log().where((F.col("table_name") == table) & (F.col("snapshot_id") == snapshot_id)).collect()
        if not rows:
            raise KeyError(f"no version {snapshot_id} of {table}")
        return rows[-1]

    def _all_rows(self, table: str, schema: T.StructType) -> DataFrame:
        """Every stored row of every version, with generation (and snapshot_id) columns."""
        root = self.lake.table_root(table)
        return self.spark.read.option("basePath", root).schema(schema).parquet(f"{root}/generation=*")

    def read_as_of(self, table: str, snapshot_id: int, schema: T.StructType) -> DataFrame:
        """The table as committed at `snapshot_id`."""
        return self.read_as_of_entry(self._entry(table, snapshot_id), schema)

    def share(self, table: str, rows: DataFrame) -> str:
        """Store rows that several versions of a table hold, with the columns of `HELD`; returns the name to commit them with.

        A row without an ingestion time is one that every refresh reads again: it bears the time of the version.
        """
        name = uuid.uuid4().hex[:12]
        rows.write.format(self.lake.table_format).save(self._shared_folder(table, name))
        return name

    def _shared_folder(self, table: str, name: str) -> str:
        return f"{self.lake.table_root(table)}/shared={name}"

    def shared_rows(self, table: str, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The rows that `share` has stored, with the columns of `HELD`."""
        reader = self.spark.read if schema is None else self.spark.read.schema(T.StructType(schema.fields + HELD.fields))
        return reader.format(self.lake.table_format).load(self._shared_folder(table, name))

    def folder(self, entry: Row) -> str:
        """The folder that holds a version's files; versions of a stream-fed table share one.

        A version that shares its rows with others gets files of its own when they are first asked for.
        """
        generation = f"{self.lake.table_root(entry.table_name)}/generation={entry.generation}"
        if entry.table_name in STREAM_FED:
            return generation
        folder = f"{generation}/snapshot_id={entry.snapshot_id}"
        if entry.shared and not self.lake.folder_exists(f"{folder}/_SUCCESS"):
            self.current(entry).write.format(self.lake.table_format).mode("overwrite").save(folder)
        return folder

    def current(self, entry: Row) -> DataFrame:
        """The rows of a version that `newest` has named."""
        if entry.shared:
            stored = self.shared_rows(entry.table_name, entry.shared).drop(*HELD.fieldNames())
            return self.read_as_of_entry(entry, stored.schema)
        schemas = {"bronze_stream": BRONZE_STREAM_SCHEMA, "silver_stream": SILVER_SCHEMA}
        folder = self.folder(entry)
        return self.read_as_of_entry(entry, schemas.get(entry.table_name) or self.spark.read.parquet(folder).schema)

    def own_rows(self, table: str, schema: T.StructType) -> DataFrame:
        """Every row that versions of a rewritten table don't share, with its generation and snapshot_id."""
        full = T.StructType(schema.fields + [T.StructField("generation", T.IntegerType()), T.StructField("snapshot_id", T.LongType())])
        return self._all_rows(table, full)

    def read_as_of_entry(self, entry: Row, schema: T.StructType) -> DataFrame:
        """The rows of the version that a log entry tells of."""
        table = entry.table_name
        if entry.shared:
            rows = self.shared_rows(table, entry.shared, schema).where(held_at(F.lit(entry.stamp)))
            if "_ingested_at" in schema.fieldNames():
                rows = rows.withColumn("_ingested_at", F.coalesce("_ingested_at", F.lit(entry.stamp).cast("timestamp")))
            return rows.select(*schema.fieldNames())
        if table in STREAM_FED:
            rows = self._all_rows(table, _with_generation(schema))
            return rows.where(
                (F.col("generation") == entry.generation) & (F.col("_ingested_at") <= F.lit(entry.stamp))
            ).select(*schema.fieldNames())
        return self.own_rows(table, schema).where(
            (F.col("generation") == entry.generation) & (F.col("snapshot_id") == entry.snapshot_id)
        ).select(*schema.fieldNames())

    def expire(self, keep: int = 10) -> list[str]:
        """Keep each table's `keep` latest versions, by stamp and then snapshot id, and remove the older ones.

        They leave the log first, so no reader finds a version without files. Then the files
        go that no kept version needs: the folders of rewritten tables' versions, the shared rows that
        only older versions held, and the
        generations of stream-fed tables that all kept versions have left. Within a generation
        a stream-fed table only grows, so its latest version needs all files. Files are deleted if
        this lakehouse object has made the lakehouse. Otherwise their folders are returned, for their owner to delete.
        """
        # One row for each version, so a table's window is small.
        latest = Window.partitionBy("table_name").orderBy(F.desc("stamp"), F.desc("snapshot_id"))
        ranked = self.log().withColumn("place", F.row_number().over(latest))
        entries = ranked.select("table_name", "generation", "snapshot_id", "stamp", "shared", (F.col("place") <= keep).alias("kept")).collect()
        if all(e.kept for e in entries):
            return []
        renamed = self._without_expired_rows(entries)
        # At most one row for each table and shared folder.
        moves = self.spark.createDataFrame([(*k, new) for k, new in renamed.items()], "table_name string, shared string, new_shared string")
        kept = ranked.where(F.col("place") <= keep).join(F.broadcast(moves), ["table_name", "shared"], "left")
        old = self.replace_log(kept.withColumn("shared", F.coalesce("new_shared", "shared")))
        generations = {(e.table_name, e.generation) for e in entries if e.kept}
        versions = {(e.table_name, e.generation, e.snapshot_id) for e in entries if e.kept}
        unused = {old}
        for e in entries:
            if e.shared and renamed.get((e.table_name, e.shared)) != e.shared:
                unused.add(self._shared_folder(e.table_name, e.shared))
            generation = f"{self.lake.table_root(e.table_name)}/generation={e.generation}"
            if (e.table_name, e.generation) not in generations:
                unused.add(generation)
            elif e.table_name not in STREAM_FED and (e.table_name, e.generation, e.snapshot_id) not in versions:
                unused.add(f"{generation}/snapshot_id={e.snapshot_id}")
        return self.lake.remove(folder for folder in sorted(unused) if self.lake.folder_exists(folder))

    def _without_expired_rows(self, entries: list[Row]) -> dict[tuple[str, str], str]:
        """Store the shared rows that kept versions hold apart from the others; by table and name, their new name."""
        renamed = {}
        for table, name in {(e.table_name, e.shared) for e in entries if e.shared and e.kept}:
            using = [e for e in entries if (e.table_name, e.shared) == (table, name)]
            oldest = min(e.stamp for e in using if e.kept)
            held = F.col("_until").isNull() | (F.col("_until") > F.lit(oldest))
            renamed[table, name] = name if all(e.kept for e in using) else self.share(table, self.shared_rows(table, name).where(held))
        return renamed

    def row_counts(self, table: str, schema: T.StructType) -> DataFrame:
        """Row count of every version: version, snapshot_id, rows (0 for empty versions)."""
        versions = self.versions(table)
        if table in STREAM_FED:
            rows = self._all_rows(table, _with_generation(schema))
            landed = rows.groupBy("generation", F.col("_ingested_at").alias("landed_stamp")).agg(
                F.count(F.lit(1)).alias("n")
            )
            # Both sides hold one row per run (landing stamps and versions), so
            # this join is bounded by the schedule, not by the data.
            joined = versions.join(
                landed,
                (versions.generation == landed.generation) & (landed.landed_stamp <= versions.stamp),
                "left",
            )
            counts = joined.groupBy("version", "snapshot_id").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"))
        else:
            own = self.own_rows(table, schema) if versions.where("shared is null").head(1) else self.spark.createDataFrame([], "generation int, snapshot_id long")
            per_snapshot = own.groupBy("generation", "snapshot_id").agg(F.count(F.lit(1)).alias("n"))
            counts = versions.where("shared is null").join(per_snapshot, ["generation", "snapshot_id"], "left").select(
                "version", "snapshot_id", F.coalesce(F.col("n"), F.lit(0)).alias("rows")
            )
            for row in versions.where("shared is not null").select("shared").distinct().collect():
                # At most one row for each pair of versions.
                spans = self.shared_rows(table, row.shared, T.StructType([])).groupBy(*HELD.fieldNames()).agg(F.count(F.lit(1)).alias("n"))
                joined = versions.where(F.col("shared") == row.shared).join(spans, held_at(F.col("stamp")), "left")
                counts = counts.unionByName(joined.groupBy("version", "snapshot_id").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows")))
        return counts.select("version", "snapshot_id", F.col("rows").cast("bigint").alias("rows"))
