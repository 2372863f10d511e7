"""Where the library keeps its files.

Tables, stream checkpoints and lineage cuts live under the shared folder the
cluster names in `spark.checkpoint.dir`, so every executor can reach them and
they survive the loss of any one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class StorageNotConfigured(RuntimeError):
    """Raised when a cluster session names no shared folder for the library's files."""


def shared_root(spark: SparkSession) -> str:
    """The shared folder from `spark.checkpoint.dir`.

    A session whose master is local runs on one machine, so it gets a new
    temporary folder when the setting is missing. Any other session must name one.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if context.master.split("[")[0] != "local":
            raise StorageNotConfigured("set spark.checkpoint.dir to a shared folder (HDFS, S3, ...)")
        root = tempfile.mkdtemp(prefix="brinelake-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh, uniquely named folder under the shared root (created on first write)."""
    return f"{shared_root(spark)}/brinelake/{prefix}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a new folder under the shared root and read it back.

    Later steps then start from the stored rows: nothing is computed twice, and the
    loss of an executor costs no more than its running tasks. The shuffle files that the
    rows took are removed once they are written.
    """
    spark, setting = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    folder, before = new_folder(spark, prefix), spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(setting, before)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def new_schema_name(prefix: str = "lakehouse") -> str:
    """A unique catalog schema name."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
