"""Checkpointed landing, streaming jobs, table versions and incremental merges.

The schedules and topic arrivals here are made up for the tests: the recorded
topic is cut into arrival files by broker time, as a producer would publish it.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from brinelake import queries
from brinelake.operators import marts, unify
from brinelake.plans import  refresh, schedule, upsert
from brinelake.plans.backfill import surviving
from brinelake.plans.compaction import compact
from brinelake.plans.history import History
from brinelake.schemas import SILVER_COLUMNS, SILVER_SCHEMA, TABLE_ORDER
from brinelake.storage import new_folder
from brinelake.streaming import continuous
from brinelake.streaming.landing import land_records, landed_rows, recorded_topic_stream
from tests.helpers import as_multiset, diff

UTC = dt.timezone.utc
CUTS = [dt.datetime(2026, 2, 1, tzinfo=UTC), dt.datetime(2026, 4, 1, tzinfo=UTC), dt.datetime(2026, 9, 1, tzinfo=UTC)]


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def business(df):
    return [tuple(r) for r in df.select(*[c for c in df.columns if c != "_ingested_at"]).collect()]


def test_landing_resumes_and_lands_each_record_once(spark, folder):
    records = queries.records_of(spark, folder)
    topic = new_folder(spark, "topic")
    sink = new_folder(spark, "sink")
    previous = None
    totals = []
    for i, cut in enumerate(CUTS):
        window = F.col("timestamp") < F.lit(cut)
        if previous is not None:
            window &= F.col("timestamp") >= F.lit(previous)
        records.where(window).write.parquet(f"{topic}/arrival={i}")
        for _ in range(2):  # a second run right after finds nothing new
            land_records(recorded_topic_stream(spark, topic), sink, f"{sink}/_checkpoint")
        totals.append(landed_rows(spark, sink).count())
        expected = records.where((F.col("topic") == "store-sales") & (F.col("timestamp") < F.lit(cut))).count()
        assert totals[-1] == expected
        previous = cut
    keys = landed_rows(spark, sink).groupBy("_kafka_partition", "_kafka_offset").count()
    assert keys.where("count > 1").count() == 0


def test_streaming_silver_and_mart_equal_batch(spark, folder):
    batch = queries.silver_stream(spark, folder)
    streamed = queries.silver_stream_continuous(spark, folder)
    assert as_multiset(business(streamed)) == as_multiset(business(batch))
    reference = marts.daily_category(unify.keep_first(batch, ["sale_id"], unify.survivor_order()))
    got = [tuple(r) for r in queries.stream_daily_category(spark, folder).collect()]
    want = [tuple(r) for r in reference.collect()]
    assert as_multiset(got) == as_multiset(want), diff(got, want)


def test_stream_mart_does_not_depend_on_micro_batches(spark, folder):
    # The topic is cut into files by broker month, so later records (including
    # ones that win an earlier sale id) arrive in later micro-batches.
    records = queries.records_of(spark, folder)
    topic = new_folder(spark, "topic")
    months = records.withColumn("arrival", F.date_format("timestamp", "yyyy-MM"))
    months.write.partitionBy("arrival").parquet(topic)
    out = new_folder(spark, "mart")
    continuous.daily_mart_stream(
        recorded_topic_stream(spark, topic, files_per_batch=1), f"{out}/winners", f"{out}/_checkpoint"
    )
    updates = spark.read.parquet(f"{out}/winners")
    assert updates.select("batch_id").distinct().count() > 1
    got = [tuple(r) for r in continuous.daily_mart_from_updates(updates).collect()]
    want = [tuple(r) for r in queries.stream_daily_category(spark, folder).collect()]
    assert as_multiset(got) == as_multiset(want), diff(got, want)


@pytest.fixture(scope="module")
def replayed(spark, folder):
    runs = spark.createDataFrame(
        [(1, CUTS[0], "incremental"), (2, CUTS[1], "incremental"), (3, CUTS[1] + dt.timedelta(hours=1), "incremental"),
         (4, CUTS[2], "full_refresh")],
        "run_id bigint, started_at timestamp, mode string",
    )
    records = queries.records_of(spark, folder)
    topic = new_folder(spark, "topic")
    state = {"previous": None}

    def deliver(run):
        window = F.col("timestamp") < F.lit(run.started_at)
        if state["previous"] is not None:
            window &= F.col("timestamp") >= F.lit(state["previous"])
        records.where(window).write.parquet(f"{topic}/arrival={run.run_id}")
        state["previous"] = run.started_at

    lake = queries.new_lakehouse(spark, "replay", use_catalog=False)
    history = schedule.replay_schedule(
        lake, runs, queries.lines_of(spark, folder), lambda: recorded_topic_stream(spark, topic), deliver
    )
    return history, runs


def test_each_version_equals_a_refresh_over_visible_input(spark, folder, replayed):
    history, _ = replayed
    counts = {(r.run_id, r.table_name): r.rows for r in schedule.version_counts(history).collect()}
    for run_id, cut in [(2, CUTS[1]), (4, CUTS[2])]:
        lake = queries.new_lakehouse(spark)
        lines = queries.lines_of(spark, folder).where(F.col("landed_at") < F.lit(cut))
        records = queries.records_of(spark, folder).where(F.col("timestamp") < F.lit(cut))
        topic = new_folder(spark, "topic")
        records.write.parquet(f"{topic}/all")
        refresh.run_refresh(lake, lines, lambda: recorded_topic_stream(spark, topic))
        expected = {r.table_name: r.rows for r in refresh.table_counts(lake).collect()}
        assert {t: counts[(run_id, t)] for t in TABLE_ORDER} == expected
        as_of = history.read_as_of("silver_stream", run_id, SILVER_SCHEMA)
        assert as_multiset(business(as_of)) == as_multiset(business(lake.read("silver_stream")))


def test_versions_written_together_equal_those_of_single_refreshes(spark, folder, replayed):
    history, runs = replayed
    records, topic = queries.records_of(spark, folder), new_folder(spark, "topic")
    single = History(queries.new_lakehouse(spark, "single", use_catalog=False))
    for run in schedule.schedule_rows(runs):
        records.where(F.col("timestamp") < F.lit(run.started_at)).createOrReplaceTempView("arrived")
        seen = spark.read.schema(records.schema).option("recursiveFileLookup", "true").parquet(topic) if run.run_id > 1 else records.limit(0)
        spark.table("arrived").join(seen, ["partition", "offset", "topic"], "left_anti").select(*records.columns).write.parquet(f"{topic}/{run.run_id}")
        schedule.run_scheduled(single, run, queries.lines_of(spark, folder), lambda: recorded_topic_stream(spark, topic))
    for entry in single.log().where("table_name not in ('bronze_stream', 'silver_stream')").collect():
        together, alone = (spark.read.parquet(h.folder(h._entry(entry.table_name, entry.snapshot_id))) for h in (history, single))
        assert together.dtypes == alone.dtypes
        columns = [c for c in alone.columns if (entry.table_name, c) != ("silver_unified", "_ingested_at")]
        got, want = ([tuple(r) for r in rows.select(*columns).collect()] for rows in (together, alone))
        assert as_multiset(got) == as_multiset(want), (entry, diff(got, want))


def test_a_sale_survives_until_a_better_row_comes_in(spark):
    rows = [("a", 1, 0), ("a", 3, 2), ("a", 2, 3), ("a", 4, 2), ("b", 1, 4)]
    silver = spark.createDataFrame([(i, dt.datetime(2026, 1, day), first) for i, day, first in rows], "sale_id string, sold_at timestamp, first int")
    for field in SILVER_SCHEMA.fields[2:]:
        silver = silver.withColumn(field.name, F.lit(None).cast(field.dataType))
    found = surviving(silver, 5).select("sale_id", F.dayofmonth("sold_at"), "first", "until").collect()
    assert sorted(map(tuple, found)) == [("a", 1, 0, 2), ("a", 4, 2, 5), ("b", 1, 4, 5)]


def test_upserts_equal_a_rebuild(spark, folder):
    # Every run merges; the last one starts after all input has arrived.
    runs = spark.createDataFrame(
        [(i + 1, cut, "incremental") for i, cut in enumerate(CUTS)], "run_id bigint, started_at timestamp, mode string"
    )
    table = upsert.replay_upserts(
        spark, new_folder(spark, "upsert"), runs, queries.lines_of(spark, folder), queries.records_of(spark, folder)
    )
    merged = table.read()
    assert merged.columns == SILVER_COLUMNS
    assert as_multiset(business(merged)) == as_multiset(business(queries.silver_unified(spark, folder)))
