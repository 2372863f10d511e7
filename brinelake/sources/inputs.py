"""Loading the raw input tables from a folder of Parquet files."""

from pyspark.sql import DataFrame, SparkSession


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the raw table `name` stored as `<folder>/<name>.parquet`.

    The tables' times are UTC, so the session's time zone is set to that.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
