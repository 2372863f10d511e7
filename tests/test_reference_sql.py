"""Each job with reference SQL returns the same rows as DuckDB running that SQL."""

import datetime as dt
import decimal

import duckdb
import pytest

from brinelake import queries
from brinelake.operators.reference_sql import names, reference_sql
from tests.helpers import as_multiset, diff

RAW_TABLES = ["sale_feed_lines", "sale_messages", "refresh_runs"]


def plain(value):
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def duckdb_rows(folder, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return [tuple(plain(v) for v in row) for row in con.execute(reference_sql(name)).fetchall()]


@pytest.mark.parametrize("case", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", [n for n in names() if hasattr(queries, n)])
def test_job_matches_reference_sql(spark, data_dir, case, name):
    folder = f"{data_dir}/{case}"
    got = [tuple(plain(v) for v in row) for row in getattr(queries, name)(spark, folder).collect()]
    want = duckdb_rows(folder, name)
    assert as_multiset(got) == as_multiset(want), diff(got, want)
