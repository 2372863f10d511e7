"""Readers for the raw feeds: the CSV drop folder, the sales topic and the refresh schedule."""

from brinelake.sources.csv_drop import bronze_batch, infer_numeric_fields, parse_drop_lines
from brinelake.sources.inputs import read_input
from brinelake.sources.topic import bronze_stream_rows, kafka_records, sales_records

__all__ = [
    "bronze_batch",
    "bronze_stream_rows",
    "infer_numeric_fields",
    "kafka_records",
    "parse_drop_lines",
    "read_input",
    "sales_records",
]
