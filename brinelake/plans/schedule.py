"""Replaying a refresh schedule: each run sees what had arrived by its start.

Runs are processed in start order. A run rebuilds bronze batch from the files
landed before it started, lands the topic records not landed by earlier runs
(a full_refresh run first moves the stream sink and its progress to a new
generation, so it lands every record again), rebuilds silver and gold, and
commits one version of every table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brinelake.plans.backfill import backfill
from brinelake.plans.history import History
from brinelake.plans.lakehouse import Lakehouse
from brinelake.plans.refresh import TopicStream, refresh_steps, run_refresh, table_counts
from brinelake.schemas import BRONZE_STREAM_SCHEMA, SILVER_SCHEMA, TABLE_ORDER

FULL_REFRESH = "full_refresh"


def schedule_rows(runs: DataFrame) -> list[Row]:
    """The schedule in start order; one row per run, small enough for the driver."""
    return runs.select("run_id", "started_at", "mode").orderBy("started_at", "run_id").collect()


def run_scheduled(history: History, run: Row, lines: DataFrame, topic: TopicStream) -> None:
    """Run one scheduled refresh over what had arrived by its start, and commit its versions."""
    history.lake.snapshot_id = int(run.run_id)
    visible = lines.where(F.col("landed_at") < F.lit(run.started_at))
    run_refresh(
        history.lake, visible, topic, ingested_at=run.started_at, full=run.mode == FULL_REFRESH, incremental=True
    )
    history.commit(TABLE_ORDER, run.run_id, run.started_at)


def replay_schedule(
    lake: Lakehouse,
    runs: DataFrame,
    lines: DataFrame,
    topic: TopicStream,
    before_run: Callable[[Row], None] | None = None,
) -> History:
    """Run every scheduled refresh in order and keep a version of each table per run.

    `lines` is the drop folder (one row per line of every file, with landed_at);
    `topic` builds the streaming DataFrame of topic records. `before_run`, when
    given, is called with each run before it starts (for example to deliver the
    records that arrived since the previous run). Ingestion stamps are the runs'
    start times, so versions are reproducible. In a lakehouse without tables the versions are
    written together once the topic has been landed (see `backfill`).
    """
    history, rows = History(lake), schedule_rows(runs)
    if rows and not lake.use_catalog and not lake.folder_exists(lake.root):
        backfill(history, rows, lines, topic, FULL_REFRESH, before_run)
    else:
        for run in rows:
            if before_run is not None:
                before_run(run)
            run_scheduled(history, run, lines, topic)
    history.flush()
    if lake.use_catalog is False and lake._schemas:
        lake.use_catalog = True
        lake.create_schema()
        lake.publish(TABLE_ORDER)
    return history


def run_attempts(
    open_lake: Callable[[], Lakehouse],
    attempts: DataFrame,
    lines: DataFrame,
    topic: TopicStream,
    before_run: Callable[[Row], None] | None = None,
) -> DataFrame:
    """Run refreshes of which some stop half-way, each with only what earlier ones stored.

    `attempts` has attempt_id, started_at, mode and stopped_after: the table after which
    the attempt breaks off, or null. `open_lake` opens the same lakehouse anew for each.
    Returns attempt_id, table_name and rows for every table that an attempt wrote.
    """
    counts = []
    for attempt in attempts.select("attempt_id", "started_at", "mode", "stopped_after").orderBy("started_at", "attempt_id").collect():
        if before_run is not None:
            before_run(attempt)
        lake, written = open_lake(), []
        visible = lines.where(F.col("landed_at") < F.lit(attempt.started_at))
        full = attempt.mode == FULL_REFRESH
        for name in refresh_steps(lake, visible, topic, attempt.started_at, full=full, incremental=True):
            written.append(name)
            if name == attempt.stopped_after:
                break
        counts += [(attempt.attempt_id, r.table_name, r.rows) for r in table_counts(lake, written).collect()]
    return lines.sparkSession.createDataFrame(counts, "attempt_id long, table_name string, rows long")


def publish_attempts(
    open_lake: Callable[[], Lakehouse],
    attempts: DataFrame,
    lines: DataFrame,
    topic: TopicStream,
    before_run: Callable[[Row], None] | None = None,
) -> DataFrame:
    """As `run_attempts`, but readers see a refresh only once it is complete, and then all of it.

    Every attempt writes versions of its own, and a completed one commits them together.
    Returns attempt_id, table_name, published_attempt_id and rows: what readers find in each
    table after each attempt. Both are null before the first completed one.
    """
    found = []
    for attempt in attempts.select("attempt_id", "started_at", "mode", "stopped_after").orderBy("started_at", "attempt_id").collect():
        if before_run is not None:
            before_run(attempt)
        lake = open_lake()
        lake.snapshot_id = int(attempt.attempt_id)
        visible = lines.where(F.col("landed_at") < F.lit(attempt.started_at))
        full = attempt.mode == FULL_REFRESH
        for name in refresh_steps(lake, visible, topic, attempt.started_at, full=full, incremental=True):
            if name == attempt.stopped_after:
                break
        else:
            history = History(lake)
            history.commit(TABLE_ORDER, attempt.attempt_id, attempt.started_at)
            history.flush()
        readers = History(open_lake())
        published = readers.newest()
        counts = [readers.current(e).agg(F.lit(name).alias("table_name"), F.count("*").alias("rows")) for name, e in published.items()]
        rows = dict(reduce(DataFrame.unionByName, counts).collect()) if counts else {}
        found += [(attempt.attempt_id, t, published[t].snapshot_id if published else None, rows.get(t)) for t in TABLE_ORDER]
    return lines.sparkSession.createDataFrame(found, "attempt_id long, table_name string, published_attempt_id long, rows long")


def table_schema(lake: Lakehouse, name: str):
    if name == "bronze_stream":
        return BRONZE_STREAM_SCHEMA
    if name in ("silver_batch", "silver_stream", "silver_unified"):
        return SILVER_SCHEMA
    return lake._schemas.get(name) or lake.read(name).schema


def version_counts(history: History) -> DataFrame:
    """One row per run and table: run_id, table_name and that version's row count."""
    lake = history.lake
    out = None
    for name in TABLE_ORDER:
        counts = history.row_counts(name, table_schema(lake, name)).select(
            F.col("snapshot_id").alias("run_id"), F.lit(name).alias("table_name"), "rows"
        )
        out = counts if out is None else out.unionByName(counts)
    return out


def stream_progress(history: History) -> DataFrame:
    """Per run: records landed by the run and bronze stream rows after it."""
    counts = history.row_counts("bronze_stream", BRONZE_STREAM_SCHEMA)
    log = history.versions("bronze_stream")
    landed = _landed_per_run(history).groupBy("snapshot_id").agg(F.sum("records").alias("landed"))
    return (
        counts.join(log.select("snapshot_id"), "snapshot_id")
        .join(landed, "snapshot_id", "left")
        .select(
            F.col("snapshot_id").alias("run_id"),
            F.coalesce(F.col("landed"), F.lit(0)).cast("bigint").alias("landed"),
            F.col("rows").alias("total"),
        )
    )


def _landed_per_run(history: History) -> DataFrame:
    """Records landed by each run per topic partition, from the ingestion stamps."""
    lake = history.lake
    root = lake.table_root("bronze_stream")
    rows = (
        lake.spark.read.option("basePath", root)
        .schema(_stream_schema_with_generation())
        .parquet(f"{root}/generation=*")
    )
    per = rows.groupBy("generation", F.col("_ingested_at").alias("stamp"), F.col("_kafka_partition").alias("partition")).agg(
        F.min("_kafka_offset").alias("first_offset"),
        F.max("_kafka_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
    )
    versions = history.versions("bronze_stream").select("snapshot_id", "generation", "stamp")
    # `per` has one row per run and partition, `versions` one per run: both bounded by the schedule.
    return versions.join(per, ["generation", "stamp"]).drop("generation", "stamp")


def _stream_schema_with_generation() -> T.StructType:
    return T.StructType(BRONZE_STREAM_SCHEMA.fields + [T.StructField("generation", T.IntegerType())])


def offset_ranges(history: History) -> DataFrame:
    """Per run and topic partition: the first and last offsets landed and how many."""
    return _landed_per_run(history).select(
        F.col("snapshot_id").alias("run_id"), "partition", "first_offset", "last_offset", "records"
    )
