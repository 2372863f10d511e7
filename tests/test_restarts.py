"""Refreshes that stop half-way, and refreshes from real CSV files."""

import datetime as dt

from pyspark.sql import functions as F

from brinelake.plans.lakehouse import Lakehouse
from brinelake.plans.refresh import run_refresh, table_counts
from brinelake.plans.schedule import run_attempts
from brinelake.sources.csv_drop import read_drop_files
from brinelake.sources.inputs import read_input
from brinelake.streaming.landing import recorded_topic_stream


def test_stopped_refreshes_neither_lose_nor_repeat_rows(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    lines, records = read_input(spark, folder, "sale_feed_lines"), read_input(spark, folder, "sale_messages")
    start = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    plan = [("incremental", "bronze_stream"), ("incremental", None), ("full_refresh", "bronze_stream"), ("incremental", None), ("incremental", "silver_stream"), ("incremental", None)]
    # The last two attempts start at the same time.
    attempts = spark.createDataFrame([(i, start + dt.timedelta(days=min(i, 4)), *p) for i, p in enumerate(plan)], "attempt_id long, started_at timestamp, mode string, stopped_after string")

    def deliver(attempt):
        if attempt.attempt_id < 2:
            records.where(F.col("offset") % 2 == attempt.attempt_id).write.parquet(f"{tmp_path}/topic/part={attempt.attempt_id}")

    topic = lambda: recorded_topic_stream(spark, f"{tmp_path}/topic")
    found = run_attempts(lambda: Lakehouse(spark, f"{tmp_path}/lake", "unused", use_catalog=False), attempts, lines, topic, deliver).collect()
    fresh = Lakehouse(spark, f"{tmp_path}/fresh", "unused", use_catalog=False)
    run_refresh(fresh, lines, topic)
    expected = {r.table_name: r.rows for r in table_counts(fresh).collect()}
    assert [sum(r.attempt_id == i for r in found) for i in range(6)] == [2, 7, 2, 7, 4, 7]
    assert all(r.rows == expected[r.table_name] for r in found if r.attempt_id > 0)


def test_refresh_from_csv_files_keeps_ids_of_digits(spark, tmp_path):
    """The sales are made up for the test."""
    header = "sale_id,sold_at,customer_id,product,category,price,quantity,channel\n"
    (tmp_path / "drop" / "new tills").mkdir(parents=True)
    (tmp_path / "drop" / "new tills" / "a b.csv").write_text(header + "0012,2026-01-01 10:00:00,007,Pen,Office,1.50,2,Web\n1001,2026-01-01 10:00:00,7,Pen,Office,2,1,Web\n")
    (tmp_path / "drop" / "empty.csv").write_text(header)
    files = read_drop_files(spark, f"{tmp_path}/drop")
    lake = Lakehouse(spark, f"{tmp_path}/lake", "unused", use_catalog=False)
    run_refresh(lake, files, None)
    assert {(r.sale_id, r.customer_id, r.line_total) for r in lake.read("silver_unified").collect()} == {("0012", "007", 3.0), ("1001", "7", 2.0)}
    assert {r.file_name for r in files.collect()} == {"new tills/a b.csv"}
