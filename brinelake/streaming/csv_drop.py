"""The CSV drop folder as a file stream: each newly landed file is read once."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brinelake.schemas import BATCH_SOURCE, SALE_FIELDS
from brinelake.streaming.landing import NEVER

# All eight fields are declared as text: no inference, the field text as in the file.
DROP_SCHEMA = ", ".join(f"{name} string" for name in SALE_FIELDS)


def csv_drop_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the CSV files under `folder` (any depth) with a declared schema.

    Headers are skipped, quoted fields keep their commas, spaces stay and empty
    fields are null. Files are taken in modification order; `files_per_batch`
    bounds the size of one micro-batch.
    """
    reader = (
        spark.readStream.format("csv")
        .schema(DROP_SCHEMA)
        .option("header", "true")
        .option("enforceSchema", "false")  # a header in another order stops the job
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .option("maxFileAge", NEVER)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    rows = reader.load(folder)
    prefix = re.escape(folder.rstrip("/")) + "/"
    relative = F.regexp_extract(F.col("_metadata.file_path"), f"{prefix}(.*)$", 1)
    return rows.select(
        *SALE_FIELDS,
        # The path is an address, in which a plus sign stands for itself.
        F.url_decode(F.replace(relative, F.lit("+"), F.lit("%2B"))).alias("file_name"),
        F.current_timestamp().alias("_ingested_at"),
        F.lit(BATCH_SOURCE).alias("_source"),
    )


def land_csv_drop(rows: DataFrame, sink: str, checkpoint: str) -> None:
    """Append the rows of files not read before to the sink, then stop."""
    query = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
