"""A lakehouse: one catalog schema whose tables live under one root folder.

Tables are external Parquet tables at explicit paths. An overwrite goes to a new
folder, and the catalog's table is pointed there once all rows are written, so a
write that fails leaves the old rows readable. Stream-fed tables keep their
checkpoint inside their own folder, so a sink and its progress are always
replaced together: a full refresh moves the table to a new folder (a new
generation) instead of deleting files in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brinelake.schemas import MERGE_ON_READ_PROPERTIES

# Tables that only grow while their generation lasts (the stream sink, and the
# per-record cleaning of it): each version is the prefix of rows up to its stamp.
STREAM_FED = frozenset({"bronze_stream", "silver_stream"})

# A stream-fed table has a folder for each micro-batch, so files are looked up at any depth.
NESTED = {"recursiveFileLookup": "true"}


class Lakehouse:
    """Named tables in `schema`, stored under `root`."""

    def __init__(
        self, spark: SparkSession, root: str, schema: str, table_format: str = "parquet", use_catalog: bool = True
    ):
        """`use_catalog=False` writes and reads tables by folder only, skipping
        catalog updates on every write; `publish` then registers them once."""
        self.spark = spark
        self.use_catalog = use_catalog
        self.root = root.rstrip("/")
        self.schema = schema
        self.table_format = table_format
        self._generation: dict[str, int] = {}
        self.snapshot_id: int | None = None
        self._schemas: dict[str, T.StructType] = {}
        self._current: dict[str, str] = {}
        # Files under a root that was there before are not this object's to delete.
        self._owns_root = not self.folder_exists(self.root)

    # Catalog -----------------------------------------------------------------

    def create_schema(self) -> None:
        """Create the schema if absent; creating it again is not an error."""
        if not self.use_catalog:
            return
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{self.schema}` LOCATION '{self.root}/_catalog'")

    def list_schemas(self) -> DataFrame:
        """The schemas of the session catalog."""
        return self.spark.sql("SHOW SCHEMAS")

    def list_tables(self) -> DataFrame:
        """The tables of this lakehouse's schema."""
        return self.spark.sql(f"SHOW TABLES IN `{self.schema}`")

    def qualified(self, name: str) -> str:
        return f"`{self.schema}`.`{name}`"

    def exists(self, name: str) -> bool:
        """Whether the table exists; a missing name is not an error."""
        return self.spark.catalog.tableExists(f"{self.schema}.{name}")

    def _storage(self, path: str):
        """The Hadoop file system of a path, and the path as it takes it."""
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path

    def folder_exists(self, path: str) -> bool:
        """Whether a path exists in the lakehouse's storage."""
        fs, hadoop_path = self._storage(path)
        return fs.exists(hadoop_path)

    def mark_complete(self, folder: str) -> None:
        """Leave the mark in a folder that Spark leaves in those it has written."""
        fs, mark = self._storage(f"{folder}/_SUCCESS")
        fs.create(mark, True).close()

    def folders(self, path: str) -> list[str]:
        """Names of the folders right under a path; none if it does not exist."""
        fs, hadoop_path = self._storage(path)
        return [s.getPath().getName() for s in fs.listStatus(hadoop_path) if s.isDirectory()] if fs.exists(hadoop_path) else []

    def bytes_under(self, path: str) -> int:
        """The size of all files under a path."""
        fs, hadoop_path = self._storage(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def holds_files(self, name: str) -> bool:
        """Whether anything has been written to the table's folder."""
        return self.folder_exists(self.location(name))

    def remove(self, folders: Iterable[str]) -> list[str]:
        """Delete folders of this lakehouse that nothing reads any more.

        Only if this object has made the lakehouse; else nothing is deleted. Returns the
        folders that are left, for their owner to delete.
        """
        left = []
        for folder in folders:
            if self._owns_root and folder.startswith(f"{self.root}/"):
                fs, hadoop_path = self._storage(folder)
                fs.delete(hadoop_path, True)
            else:
                left.append(folder)
        return left

    def set_aside(self, folder: str) -> None:
        """Rename a folder so that readers of the one above it skip it."""
        fs, hadoop_path = self._storage(folder)
        # Spark skips names that begin with an underscore, unless they have an equals sign.
        above, name = folder.rsplit("/", 1)
        fs.rename(hadoop_path, self._storage(f"{above}/_undone-{uuid.uuid4().hex[:12]}-{name.replace('=', '-')}")[1])

    def replaced_folders(self, name: str) -> list[str]:
        """The folders of a table that are no longer read, now that this object has written it anew."""
        current = self._current.get(name) or self.base_location(name)
        root = self.table_root(name)
        return [f"{root}/{folder}" for folder in self.folders(root) if f"{root}/{folder}" != current]

    def read(self, name: str) -> DataFrame:
        """Scan a table by name."""
        if not self.use_catalog:
            schema = self._schemas.get(name)
            if schema is not None and not self.folder_exists(self.location(name)):
                return self.spark.createDataFrame([], schema)
            reader = self.spark.read if schema is None else self.spark.read.schema(schema)
            return reader.options(**NESTED).format(self.table_format).load(self.location(name))
        return self.spark.table(self.qualified(name))

    def read_generation(self, name: str, generation: int, schema: T.StructType) -> DataFrame:
        """All rows of one generation of a stream-fed table; none if nothing was written."""
        folder = f"{self.table_root(name)}/generation={generation}"
        if not self.folder_exists(folder):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).options(**NESTED).format(self.table_format).load(folder)

    def sql(self, text: str) -> DataFrame:
        """Run SQL in which bare table names refer to this lakehouse's tables."""
        previous = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.schema)
        try:
            return self.spark.sql(text)
        finally:
            self.spark.catalog.setCurrentDatabase(previous)

    def refresh(self, name: str) -> None:
        """Drop cached metadata so the next read sees the latest files."""
        self.spark.catalog.refreshTable(self.qualified(name))

    # Locations ---------------------------------------------------------------

    def generation(self, name: str) -> int:
        """A table's current generation: the newest `generation=N` folder under its root.

        Read from storage the first time, so a later process continues where an
        earlier one (or an earlier full refresh) left off.
        """
        if name not in self._generation:
            self._generation[name] = max(self._stored_generations(name), default=0)
        return self._generation[name]

    def _stored_generations(self, name: str) -> list[int]:
        folders = self.folders(self.table_root(name))
        return [int(f.split("=", 1)[1]) for f in folders if f.startswith("generation=")]

    def table_root(self, name: str) -> str:
        """The folder holding every generation and version of a table."""
        return f"{self.root}/tables/{name}"

    def base_location(self, name: str) -> str:
        """The folder of a table's current generation."""
        return f"{self.table_root(name)}/generation={self.generation(name)}"

    def location(self, name: str) -> str:
        """The folder a write goes to.

        While a snapshot id is set, every overwrite goes to a folder of its
        own (snapshot_id=<id>), so earlier versions stay readable, as in a
        table format that keeps snapshots. Stream sinks keep one folder.
        """
        if self.snapshot_id is None or name in STREAM_FED:
            return self.base_location(name)
        return f"{self.base_location(name)}/snapshot_id={self.snapshot_id}"

    def checkpoint_location(self, name: str) -> str:
        """The stream progress that belongs to the table's current folder."""
        return f"{self.base_location(name)}/_checkpoint"

    def point(self, name: str, path: str, schema: T.StructType) -> None:
        """Let the catalog's table read `path`; in a single step, unless its columns change."""
        columns = lambda fields: [(f.name, f.dataType) for f in fields]
        if self.exists(name) and columns(self.spark.table(self.qualified(name)).schema) == columns(schema):
            quoted = path.replace("'", "\\'")
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{quoted}'")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
            self.spark.catalog.createTable(f"{self.schema}.{name}", path=path, source=self.table_format, schema=schema, **NESTED)
        self._current[name] = path
        self.set_properties(name, MERGE_ON_READ_PROPERTIES)
        self.refresh(name)

    def publish(self, names: list[str]) -> None:
        """Point catalog tables at the current folders (after folder-only writes)."""
        for name in names:
            self.point(name, self.location(name), self._schemas[name])

    def new_generation(self, name: str) -> None:
        """Let the next write go to a new, empty folder with fresh stream progress.

        Until then the catalog's table keeps its rows.
        """
        self._generation[name] = self.generation(name) + 1

    def return_to(self, name: str, generation: int, folder: str, schema: T.StructType) -> None:
        """Let a table read an earlier version of it, stored in `folder` of an earlier generation.

        Versions may differ in their types, as those of CSV fields follow from the files.
        """
        self._generation[name] = generation
        self._schemas[name] = schema
        if self.use_catalog:
            self.point(name, folder, schema)

    def follow(self, name: str, source: str) -> None:
        """Put a table into the generation of the one it is made from.

        They differ after a full refresh that stopped between the two.
        """
        self._generation[name] = self.generation(source)

    def copy_folder(self, source: str, target: str) -> None:
        """Copy the files under `source`, if there are any."""
        fs, folder = self._storage(source)
        if fs.exists(folder):
            configuration = self.spark.sparkContext._jsc.hadoopConfiguration()
            copy = self._storage(target)[1]
            self.spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(fs, folder, fs, copy, False, configuration)

    def rewrite_stream(self, name: str, rows: DataFrame, progress: str | None = None) -> None:
        """Replace the rows of a stream-fed table and keep its progress, or take that from the folder `progress`.

        The rows and a copy of the checkpoint make a new generation, which appears once both
        are complete. So the next run lands what has arrived since, and nothing twice.
        """
        draft = f"{self.table_root(name)}/draft-{uuid.uuid4().hex[:12]}"
        rows.write.format(self.table_format).save(f"{draft}/rewritten")
        self.copy_folder(progress or self.checkpoint_location(name), f"{draft}/_checkpoint")
        fs = self._storage(draft)[0]
        self.new_generation(name)
        fs.rename(self._storage(draft)[1], self._storage(self.base_location(name))[1])
        self.register(name, rows.schema)

    # Writes ------------------------------------------------------------------

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace a table's contents wholesale with `df`."""
        if not self.use_catalog:
            self._schemas[name] = df.schema
            df.write.format(self.table_format).mode("overwrite").save(self.location(name))
            return
        folder = f"{self.table_root(name)}/write-{uuid.uuid4().hex[:12]}"
        df.write.format(self.table_format).save(folder)
        self.point(name, folder, df.schema)

    def append(self, name: str, df: DataFrame) -> None:
        """Append `df` to a table, creating it if absent; earlier rows stay."""
        if not self.use_catalog:
            self._schemas[name] = df.schema
            df.write.format(self.table_format).mode("append").save(self.location(name))
        elif self.exists(name):
            df.write.format(self.table_format).mode("append").saveAsTable(self.qualified(name))
        else:
            self.overwrite(name, df)

    def register(self, name: str, schema: T.StructType) -> None:
        """Let the table read the folder that streams write to."""
        if not self.use_catalog:
            self._schemas[name] = schema
            return
        self.point(name, self.location(name), schema)

    def set_properties(self, name: str, properties: dict[str, str]) -> None:
        """Set table properties (write modes for row-level changes, among others)."""
        pairs = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET TBLPROPERTIES ({pairs})")

    def properties(self, name: str) -> DataFrame:
        """A table's properties as (property, value) rows."""
        return self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").select(
            F.col("key").alias("property"), "value"
        )
