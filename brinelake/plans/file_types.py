"""A stored record of the types that each landed CSV file gives its fields.

The types of two sets of files can be merged without reading either again, so each file
is read once, when it is new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brinelake.functions.text import is_number_text
from brinelake.functions.times import parse_sale_time
from brinelake.plans.lakehouse import Lakehouse
from brinelake.schemas import SALE_FIELDS
from brinelake.sources.csv_drop import parse_drop_lines

# The kinds of value that a field has had, one bit each. Kinds are merged by bitwise or.
INTEGER, NUMBER, TIME, STRING = 1, 2, 4, 8

_STORED = "file_name string, landed_at timestamp, field string, kinds int"


def value_kind(text: Column) -> Column:
    """The bit of the first kind that a text fits; null for null."""
    # Patterns may end before a line break, which is white space and makes the value a string.
    tidy = text.rlike(r"[0-9.]\z")
    return (
        F.when(text.isNull(), F.lit(None).cast("int"))
        .when(tidy & text.rlike(r"^[+-]?[0-9]+$"), INTEGER)
        .when(tidy & is_number_text(text), NUMBER)
        .when(tidy & parse_sale_time(text).isNotNull(), TIME)
        .otherwise(STRING)
    )


def type_name(kinds: Column) -> Column:
    """The type that fits all values of the given kinds: 'integer', 'number', 'time' or 'string'; null without values."""
    has = lambda bits: kinds.bitwiseAND(F.lit(bits)) != 0
    return (
        F.when(kinds.isNull(), F.lit(None).cast("string"))
        .when(has(STRING) | (has(TIME) & has(INTEGER | NUMBER)), "string")
        .when(has(TIME), "time")
        .when(has(NUMBER), "number")
        .otherwise("integer")
    )


def file_kinds(lines: DataFrame) -> DataFrame:
    """Per file and field the kinds of its values: file_name, landed_at, field, kinds."""
    files = lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    values = parse_drop_lines(lines, keep=("file_name",))
    found = values.groupBy("file_name").agg(*[F.bit_or(value_kind(F.col(n))).alias(n) for n in SALE_FIELDS])
    # A file without sales has its eight rows too.
    fields = F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).alias("kinds")) for n in SALE_FIELDS])
    return files.join(found, "file_name", "left").select("file_name", "landed_at", F.inline(fields))


def _folder(lake: Lakehouse) -> str:
    return f"{lake.root}/_file_types"


def record_file_types(lake: Lakehouse, lines: DataFrame) -> None:
    """Read the files in `lines` that are not recorded yet, and store the kinds of their values."""
    if lake.folder_exists(_folder(lake)):
        known = lake.spark.read.schema(_STORED).parquet(_folder(lake)).select("file_name").distinct()
        lines = lines.join(known, "file_name", "left_anti")
    file_kinds(lines).write.mode("append").parquet(_folder(lake))


def field_types(lake: Lakehouse) -> DataFrame:
    """Per recorded file and field: file_name, field, file_type and folder_type.

    folder_type is the type over all files landed so far, this one included; files that
    landed together count in the order of their names.
    """
    recorded = lake.spark.read.schema(_STORED).parquet(_folder(lake))
    # One row for each file and field, however long the files are.
    so_far = Window.partitionBy("field").orderBy("landed_at", "file_name").rowsBetween(Window.unboundedPreceding, 0)
    return recorded.select(
        "file_name", "field", type_name(F.col("kinds")).alias("file_type"), type_name(F.bit_or("kinds").over(so_far)).alias("folder_type")
    )
