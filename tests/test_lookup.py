"""The sales stored for lookups: the same rows, from few files."""

import datetime as dt

from brinelake import queries
from brinelake.operators.serving import customer_sales, sales_in_period
from brinelake.plans.lookup import find_customer, find_in_period, store_lookup
from brinelake.schemas import SILVER_COLUMNS, SILVER_SCHEMA

START, END = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc)


def scanned(df):
    """A read's rows, and how many files and rows its scan took."""
    rows = df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    scan = plan.collectLeaves().head()
    return sorted(map(str, rows)), scan.metrics().apply("numFiles").value(), scan.metrics().apply("numOutputRows").value()


def test_lookups_skip_most_files_and_rows(spark, tmp_path):
    """The sales are made up for the test."""
    lake = queries.Lakehouse(spark, f"{tmp_path}/lake", "unused", use_catalog=False)
    first = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(f"S{i}", first + dt.timedelta(hours=i), f"C{i % 50:02d}" if i % 3 else "hot", "P", "C", 1.0, 1, 1.0, "W", first, "BATCH_CSV") for i in range(4000)]
    rows += [("no time", None, "C07", *rows[0][3:]), ("no customer", START, None, *rows[0][3:])]
    sales = spark.createDataFrame(rows, SILVER_SCHEMA)
    lake.overwrite("silver_unified", sales)
    assert store_lookup(lake, files=24) == store_lookup(lake, files=24) == []
    assert len([*tmp_path.glob("lake/tables/sales_lookup/*")]) == 1
    files = len([*tmp_path.glob("lake/tables/sales_lookup/**/*.parquet")])
    week, opened, read = scanned(find_in_period(lake, START, END))
    assert week == sorted(map(str, sales_in_period(sales, START, END).select(*SILVER_COLUMNS).collect())) and len(week) == 169
    assert opened < files / 3 and read < len(rows) / 3
    one, _, read = scanned(find_customer(lake, "C07"))
    assert one == sorted(map(str, customer_sales(sales, "C07").collect()))
    assert read < len(rows) / 3
