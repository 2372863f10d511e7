"""The CSV drop folder, given as one row per physical line of each landed file.

A drop folder is represented by a table of (file_name, landed_at, line_no,
line). Parsing it as CSV is a per-row expression (`from_csv`), so files of any
size are split across tasks; only the column types need one pass over all
files, as CSV schema inference does.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brinelake.functions.text import is_number_text
from brinelake.schemas import BATCH_SOURCE, SALE_FIELDS

# Fields that may become numbers. The others are text even if all their values are
# digits: an id of "0012" is not 12.
MEASURES = ("price", "quantity")

# Every field is read as text first; inference then decides which are numeric.
_TEXT_SCHEMA = ", ".join(f"{name} string" for name in SALE_FIELDS)

# Keep every character of a field: spaces, tabs and no-break spaces are data.
_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',  # a doubled quote stands for one; a backslash is a character like any other
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "mode": "PERMISSIVE",
}


def data_lines(lines: DataFrame) -> DataFrame:
    """The lines that carry a sale: not the header (line 1) and not empty."""
    return lines.where((F.col("line_no") > 1) & (F.col("line") != ""))


def parse_drop_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Split each data line into the eight sale fields as text.

    A field in double quotes loses the quotes and keeps its commas; an empty
    field is null. Columns named in `keep` (such as file_name) are carried.
    """
    parsed = F.from_csv(F.col("line"), _TEXT_SCHEMA, _CSV_OPTIONS).alias("f")
    # Expanding a one-element array parses each line once even when later
    # filters test the parsed fields (see operators.silver.parse_once).
    once = F.inline(F.array(F.struct(*keep, parsed)))
    return data_lines(lines).select(once).select(*keep, *[F.col(f"f.{n}").alias(n) for n in SALE_FIELDS])


def numeric_checks() -> list[Column]:
    """For each measure, whether every value is null or a number; null if there are no rows."""
    return [F.bool_and(F.col(n).isNull() | is_number_text(F.col(n))).alias(n) for n in MEASURES]


def infer_numeric_fields(parsed: DataFrame) -> list[str]:
    """Price and quantity, each if its every non-null value, over all files, is a number.

    One aggregation over the parsed rows; the result is two flags.
    """
    row = parsed.agg(*numeric_checks()).first()
    return [n for n in MEASURES if row is not None and row[n] is not False]


def _ingestion_time(ingested_at: dt.datetime | None) -> Column:
    if ingested_at is None:
        return F.current_timestamp()
    return F.lit(ingested_at).cast("timestamp")


def bronze_batch(
    lines: DataFrame,
    ingested_at: dt.datetime | None = None,
    numeric_fields: list[str] | None = None,
) -> DataFrame:
    """Every data line of every file as a bronze row, unfiltered, with lineage.

    Numeric fields (inferred over all files unless given) become double; the
    others keep the field text. `_ingested_at` is one value for the whole
    refresh and `_source` is the batch tag.
    """
    return bronze_from_fields(parse_drop_lines(lines), ingested_at, numeric_fields)


def read_drop_files(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV files under `folder` (any depth) as text fields, one row per data line.

    Each file's header is skipped, quoted fields keep their commas, every
    other character is kept and empty fields are null. file_name is the path
    relative to `folder`.
    """
    rows = (
        spark.read.schema(_TEXT_SCHEMA)
        .option("header", "true")
        .option("enforceSchema", "false")  # a header in another order stops the job
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .csv(folder)
    )
    prefix = re.escape(folder.rstrip("/")) + "/"
    relative = F.regexp_extract(F.col("_metadata.file_path"), f"{prefix}(.*)$", 1)
    # The path is an address, in which a plus sign stands for itself.
    return rows.select(*SALE_FIELDS, F.url_decode(F.replace(relative, F.lit("+"), F.lit("%2B"))).alias("file_name"))


def bronze_from_fields(
    parsed: DataFrame,
    ingested_at: dt.datetime | None = None,
    numeric_fields: list[str] | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Bronze batch rows from the eight text fields (of lines or of files read directly), with the columns in `keep`."""
    if numeric_fields is None:
        numeric_fields = infer_numeric_fields(parsed)
    typed = [
        (F.col(n).try_cast("double") if n in numeric_fields else F.col(n)).alias(n) for n in SALE_FIELDS
    ]
    return parsed.select(
        *typed,
        _ingestion_time(ingested_at).alias("_ingested_at"),
        F.lit(BATCH_SOURCE).alias("_source"),
        *keep,
    )
