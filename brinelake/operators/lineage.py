"""Where each unified sale came from: the line of a CSV file, or the record of a topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brinelake.operators.silver import batch_fields, conform, stream_fields
from brinelake.operators.unify import keep_first, survivor_order
from brinelake.schemas import SILVER_COLUMNS
from brinelake.sources.csv_drop import bronze_from_fields, parse_drop_lines
from brinelake.sources.topic import bronze_stream_rows, sales_records

_LINE = ("landed_at", "file_name", "line_no")
_RECORD = ("_kafka_timestamp", "_kafka_partition", "_kafka_offset")


def sale_lineage(lines: DataFrame, records: DataFrame) -> DataFrame:
    """The origin of every unified sale, and how often its feed reports the very same sale.

    `lines` are those of the CSV files and `records` those of the sales topic. Returns sale_id,
    _source, file_name and line_no (of a batch sale), partition and offset (of a stream sale)
    and copies. The origin is the first of the copies: the earliest landed line or record.

    Equal sales are counted before the merge, in each task first, so a file that is sent
    again and again, or an id that many sales share, moves few rows.
    """
    fields = bronze_from_fields(parse_drop_lines(lines, keep=_LINE), numeric_fields=[], keep=_LINE)
    batch = conform(batch_fields(fields, _LINE), allow_zulu=False, carry=_LINE)
    stream = conform(stream_fields(bronze_stream_rows(sales_records(records)), _RECORD), allow_zulu=True, carry=_RECORD)
    # Compared in this order; a batch sale has no partition and a stream sale no file.
    names = ("at", "file_name", "line_no", "partition", "offset")
    types = ("timestamp", "string", "int", "int", "bigint")

    def origin(*columns: str | None) -> Column:
        parts = [(F.lit(None) if c is None else F.col(c)).cast(t).alias(n) for c, t, n in zip(columns, types, names)]
        return F.struct(*parts).alias("origin")

    sale = [c for c in SILVER_COLUMNS if c != "_ingested_at"]
    sales = batch.select(*sale, origin(*_LINE, None, None)).unionByName(
        stream.select(*sale, origin(_RECORD[0], None, None, *_RECORD[1:]))
    )
    distinct = sales.groupBy(*sale).agg(F.min("origin").alias("origin"), F.count(F.lit(1)).alias("copies"))
    merged = keep_first(distinct, ["sale_id"], survivor_order())
    return merged.select("sale_id", "_source", *[f"origin.{n}" for n in names[1:]], "copies")
