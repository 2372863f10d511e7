"""Publishing whole refreshes, expiring versions and finding lost offsets."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from brinelake import queries
from brinelake.operators import marts
from brinelake.operators.silver import silver_stream
from brinelake.plans.compaction import compact, data_files
from brinelake.plans.history import History
from brinelake.plans.lakehouse import Lakehouse
from brinelake.plans.refresh import refresh_steps, run_refresh, table_counts
from brinelake.plans.schedule import publish_attempts
from brinelake.schemas import CSV_HEADER, SILVER_SCHEMA, TABLE_ORDER
from brinelake.sources.csv_drop import parse_drop_lines, read_drop_files
from brinelake.sources.inputs import read_input
from brinelake.sources.topic import missing_offsets
from brinelake.streaming.csv_drop import csv_drop_stream, land_csv_drop
from brinelake.streaming.landing import recorded_topic_stream

START = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    return read_input(spark, folder, "sale_feed_lines"), read_input(spark, folder, "sale_messages")


def deliver(records, topic):
    """Half of the records come with the first refresh, half with the second."""
    return lambda run: run[0] < 2 and records.where(F.col("offset") % 2 == run[0]).write.parquet(f"{topic}/part={run[0]}")


def test_readers_see_only_whole_refreshes(spark, inputs, tmp_path):
    lines, records = inputs
    plan = [("incremental", "silver_batch"), ("incremental", None), ("full_refresh", "bronze_stream"), ("full_refresh", "gold_daily_category"), ("incremental", None)]
    attempts = spark.createDataFrame([(i, START + dt.timedelta(days=i), *p) for i, p in enumerate(plan)], "attempt_id long, started_at timestamp, mode string, stopped_after string")
    topic = lambda: recorded_topic_stream(spark, f"{tmp_path}/topic")
    open_lake = lambda: Lakehouse(spark, f"{tmp_path}/lake", "unused", use_catalog=False)
    found = publish_attempts(open_lake, attempts, lines, topic, deliver(records, f"{tmp_path}/topic")).collect()
    fresh = Lakehouse(spark, f"{tmp_path}/fresh", "unused", use_catalog=False)
    run_refresh(fresh, lines, topic)
    expected = {r.table_name: r.rows for r in table_counts(fresh).collect()}
    published = [None, 1, 1, 1, 4]
    want = [(i, t, p, expected[t] if p else None) for i, p in enumerate(published) for t in TABLE_ORDER]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_expired_versions_go_and_the_others_stay(spark, inputs, tmp_path):
    lines, records = inputs
    topic = lambda: recorded_topic_stream(spark, f"{tmp_path}/topic")
    lake = Lakehouse(spark, f"{tmp_path}/lake", "unused", use_catalog=False)
    history = History(lake)

    def refresh(i, full=False):
        deliver(records, f"{tmp_path}/topic")((i,))
        lake.snapshot_id = i
        run_refresh(lake, lines, topic, START + dt.timedelta(days=i), full=full, incremental=True)
        history.commit(TABLE_ORDER, i, START + dt.timedelta(days=i))

    for i in range(4):
        refresh(i, full=i == 1)
    rows = lambda i: sorted(map(str, history.read_as_of("silver_unified", i, SILVER_SCHEMA).collect()))
    before, stored = {i: rows(i) for i in (2, 3)}, sum(f.stat().st_size for f in tmp_path.rglob("lake/tables/**/*.parquet"))
    assert history.expire(keep=2) == []
    assert {i: rows(i) for i in (2, 3)} == before
    assert {r.snapshot_id for r in history.log().collect()} == {2, 3}
    left = {str(f): f.stat().st_mtime for f in tmp_path.rglob("lake/**/*.parquet")}
    assert sum(f.stat().st_size for f in tmp_path.rglob("lake/tables/**/*.parquet")) < 0.8 * stored
    assert not [f for f in left if "generation=0" in f or "snapshot_id=1" in f]
    assert history.expire(keep=2) == [] and left == {str(f): f.stat().st_mtime for f in tmp_path.rglob("lake/**/*.parquet")}
    refresh(4)
    assert history.current(history.newest()["bronze_stream"]).count() == records.where("topic = 'store-sales'").count()
    # A lakehouse that was there before keeps its files; their folders are told.
    assert History(Lakehouse(spark, f"{tmp_path}/lake", "unused", use_catalog=False)).expire(keep=1)
    assert [*tmp_path.rglob("snapshot_id=3")]


def test_a_stopped_full_refresh_keeps_all_tables_readable(spark, inputs, data_dir):
    lake = queries.refresh_into(spark, f"{data_dir}/sf0.001", queries.new_lakehouse(spark))
    before = sorted(table_counts(lake).collect())
    for _ in refresh_steps(lake, inputs[0], queries.topic_of(spark, f"{data_dir}/sf0.001"), START, full=True):
        assert sorted(table_counts(lake).collect()) == before
    with pytest.raises(Exception, match="made to fail"):
        lake.overwrite("silver_unified", lake.read("silver_unified").withColumn("sale_id", F.raise_error(F.lit("made to fail")).cast("string")))
    assert sorted(table_counts(lake).collect()) == before


def test_a_clock_that_goes_back_loses_no_sales(spark, inputs, tmp_path):
    lines, records = inputs
    lake = Lakehouse(spark, f"{tmp_path}/lake", "unused", use_catalog=False)
    for i in (0, 1):
        deliver(records, f"{tmp_path}/topic")((i,))
        run_refresh(lake, lines, lambda: recorded_topic_stream(spark, f"{tmp_path}/topic"), START - dt.timedelta(hours=i), incremental=True)
    cleaned = lake.read("silver_stream").count()
    lake.overwrite("silver_stream", silver_stream(lake.read("bronze_stream")))
    assert cleaned == lake.read("silver_stream").count() > 0


@pytest.mark.parametrize("block", [7, 1_000_000])
def test_missing_offsets_are_those_of_a_loop(spark, block):
    rng = random.Random(6)
    landed = {p: sorted(rng.sample(range(100, 300), 120)) for p in range(3)} | {3: []}
    bounds = {0: (100, 299), 1: (90, 310), 2: (150, 250), 3: (5, 9)}
    want = []
    for p, (first, last) in bounds.items():
        run = []
        for offset in range(first, last + 2):
            if offset <= last and offset not in landed[p]:
                run.append(offset)
            elif run:
                want.append((p, run[0], run[-1], len(run)))
                run = []
    rows = spark.createDataFrame([(p, o) for p, offsets in landed.items() for o in offsets + offsets[:3]], "partition int, offset long")
    limits = spark.createDataFrame([(p, *b) for p, b in bounds.items()], "partition int, first_offset long, last_offset long")
    assert sorted(map(tuple, missing_offsets(rows, limits, block).collect())) == want


def test_quoted_fields_are_the_same_in_every_reader(spark, tmp_path):
    """The sales are made up for the test."""
    rows = ['1,2026-01-01,c,"C:\\dir\\",Office,1.50,2,Web', '2,2026-01-01,c,"x ""y"", z",Office,2,1,Web', "3,2026-01-01,c,a\\b, Office ,2,1,"]
    want = {("1", "C:\\dir\\", "Office"), ("2", 'x "y", z', "Office"), ("3", "a\\b", " Office ")}
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "a.csv").write_text("\n".join([CSV_HEADER, *rows]) + "\n")
    lines = spark.createDataFrame([("a.csv", i, line) for i, line in enumerate([CSV_HEADER, *rows], 1)], "file_name string, line_no int, line string")
    land_csv_drop(csv_drop_stream(spark, f"{tmp_path}/drop"), f"{tmp_path}/sink", f"{tmp_path}/checkpoint")
    for found in (parse_drop_lines(lines), read_drop_files(spark, f"{tmp_path}/drop"), spark.read.parquet(f"{tmp_path}/sink")):
        assert {tuple(r) for r in found.select("sale_id", "product", "category").collect()} == want


def test_large_amounts_have_defined_means(spark):
    rows = [("S1", 9e17), ("S2", 1e18), ("S3", 1e30), ("S4", 1.5)]
    sales = spark.createDataFrame([(i, None, "C", p, 1, p, "W") for i, p in rows], "sale_id string, sold_at timestamp, category string, unit_price double, quantity int, line_total double, channel string")
    daily, channel = marts.daily_category(sales).first(), marts.channel_category(sales).first()
    assert (daily.orders, daily.revenue, daily.avg_line_total) == (4, 1.9e18 + 1.5, float((19 * 10**19 + 150) // 300) * 1.0)
    assert (channel.orders, channel.avg_unit_price) == (4, 4.5e17 + 0.75)


@pytest.mark.parametrize("use_catalog", [False, True])
def test_compacted_tables_keep_every_version_and_the_progress(spark, inputs, tmp_path, use_catalog):
    lines, records = inputs
    topic = lambda: recorded_topic_stream(spark, f"{tmp_path}/topic")
    lake = Lakehouse(spark, f"{tmp_path}/lake", "unused", use_catalog=False)
    history = History(lake)

    def refresh(i, full=False):
        records.where(F.col("offset") % 6 == i).write.parquet(f"{tmp_path}/topic/part={i}")
        lake.snapshot_id = i
        run_refresh(lake, lines, topic, START + dt.timedelta(days=i), full=full, incremental=True)
        history.commit(TABLE_ORDER, i, START + dt.timedelta(days=i))

    for i in range(5):
        refresh(i, full=i == 2)
    if use_catalog:
        lake.schema, lake.use_catalog = f"compacted_{tmp_path.name[-8:].replace('-', '_')}", True
        lake.create_schema()
        lake.publish(TABLE_ORDER)
    schemas = {t: lake.read(t).schema for t in TABLE_ORDER}
    versions = lambda: {(t, i): sorted(map(str, history.read_as_of(t, i, schemas[t]).collect())) for t in ("bronze_stream", "silver_stream", "silver_unified") for i in range(5)}
    before, files = versions(), data_files(history)
    assert compact(history) == []
    merged = data_files(history)
    assert versions() == before
    assert all(merged[t] <= files[t] for t in TABLE_ORDER) and merged["bronze_stream"] == merged["silver_stream"] == 1 < files["bronze_stream"]
    assert sorted(map(str, lake.read("silver_unified").collect())) == before["silver_unified", 4]
    stored = {*tmp_path.rglob("lake/**/*.parquet")}
    assert compact(history) == [] and stored == {*tmp_path.rglob("lake/**/*.parquet")}
    lake.use_catalog = False
    refresh(5)
    landed = lake.read("bronze_stream")
    assert landed.count() == landed.select("_kafka_partition", "_kafka_offset").distinct().count() == records.where("topic = 'store-sales'").count()
    assert lake.read("silver_stream").count() == silver_stream(landed).count()
