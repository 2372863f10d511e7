"""Every version that a schedule of refreshes leaves in a new lakehouse, without making each from scratch.

The topic is landed refresh by refresh, as its progress must be kept. The other tables follow from
when each row came in: CSV lines are parsed and cleaned once, and of each sale it is told once in
which refreshes which row survives the merge. The versions share these rows, each of which is stored once with the
time from and until which it holds. So the work grows with the input and not with the number of versions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from itertools import accumulate, groupby

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from brinelake.functions.times import times_before
from brinelake.operators.marts import added_up, channel_figures, channel_totals, daily_figures, daily_totals
from brinelake.operators.silver import silver_batch
from brinelake.operators.unify import keep_first, survivor_order, union_feeds
from brinelake.plans.background import several_at_once
from brinelake.plans.history import HELD, History
from brinelake.plans.lakehouse import Lakehouse
from brinelake.plans.refresh import TopicStream, clean_new_records, land_topic
from brinelake.schemas import BATCH_SOURCE, SILVER_COLUMNS, SILVER_SCHEMA, TABLE_ORDER
from brinelake.sources.csv_drop import MEASURES, bronze_from_fields, numeric_checks, parse_drop_lines
from brinelake.storage import stored


def surviving(sales: DataFrame, end: int) -> DataFrame:
    """The rows that survive the merge in some refresh before the place `end`: from `first` on, and before `until`.

    `first` is the place of the first refresh that sees a row. The best row of each sale id and place
    is found before the places are compared, so a very frequent id is few rows from then on.
    """
    best = keep_first(sales, ["sale_id", "first"], survivor_order())
    better = Window.partitionBy("sale_id").orderBy(*survivor_order(), "first").rowsBetween(Window.unboundedPreceding, -1)
    return best.withColumn("until", F.coalesce(F.min("first").over(better), F.lit(end))).where("first < until")


def _land_all(lake: Lakehouse, runs: Sequence[Row], topic: TopicStream, generations: Sequence[int], before_run: Callable[[Row], None] | None) -> None:
    """Land the topic refresh by refresh, and clean what each generation has landed."""
    for place, run in enumerate(runs):
        if before_run is not None:
            before_run(run)
        if generations[place] != lake.generation("bronze_stream"):
            if place:
                clean_new_records(lake)
            for name in TABLE_ORDER:
                lake.new_generation(name)
        land_topic(lake, topic, run.started_at)
    clean_new_records(lake)


def _numeric_fields(fields: DataFrame, count: int) -> list[list[str]]:
    """The fields that are numbers as of each refresh: until a file has other text in them."""
    # One row for each refresh.
    checks = {row["first"]: row for row in fields.groupBy("first").agg(*numeric_checks()).collect()}
    numeric, out = list(MEASURES), []
    for place in range(count):
        numeric = [n for n in numeric if place not in checks or checks[place][n] is not False]
        out.append(numeric)
    return out


def backfill(history: History, runs: Sequence[Row], lines: DataFrame, topic: TopicStream, full: str, before_run: Callable[[Row], None] | None = None) -> None:
    """Write and commit the versions of all `runs`, given in start order, in a lakehouse without any tables.

    The arguments are those of `replay_schedule`; `full` is the mode of a full refresh.
    """
    lake, starts = history.lake, [run.started_at for run in runs]
    generations = list(accumulate(int(run.mode == full) for run in runs))
    seen = lines.where("landed_at is not null").withColumn("first", times_before(F.col("landed_at"), starts, including=True))
    fields = stored(parse_drop_lines(seen.where(F.col("first") < len(runs)), keep=("first",)), "fields")
    kinds = list(zip(generations, _numeric_fields(fields, len(runs))))
    # Refreshes of one generation that read the CSV fields as the same types, and the folders of the rows they share.
    spans: list[tuple[list[int], int, list[str], dict[str, str]]] = []
    for (generation, numeric), group in groupby(range(len(runs)), kinds.__getitem__):
        spans.append((list(group), generation, numeric, {}))

    def share(name: str, rows: DataFrame, places: list[int], shared: dict[str, str]) -> None:
        """Store rows with the times of the refreshes `first` and `until`."""
        times = F.array(*(F.lit(start).cast("timestamp") for start in starts[: places[-1] + 1]))
        since = F.get(times, F.greatest("first", F.lit(places[0]))).alias("_since")
        until = (F.get(times, "until") if "until" in rows.columns else F.lit(None).cast("timestamp")).alias("_until")
        # All CSV lines bear the time of the refresh that reads them.
        ingested = F.when(F.col("_source") != BATCH_SOURCE, F.col("_ingested_at"))
        plain = rows.withColumn("_ingested_at", ingested).select("*", since, until).drop("first", "until")
        shared[name] = history.share(name, plain)
        lake.register(name, plain.drop(*HELD.fieldNames()).schema)

    def share_batch(places: list[int], numeric: list[str], shared: dict[str, str]) -> None:
        bronze = bronze_from_fields(fields.where(F.col("first") <= places[-1]), starts[0], numeric, keep=("first",))
        share("bronze_batch", bronze, places, shared)
        share("silver_batch", silver_batch(bronze, keep=("first",)), places, shared)

    def write_mart(name: str, totals: DataFrame, figures: Callable[..., DataFrame], places: list[int]) -> None:
        run_ids = F.array(*(F.lit(int(run.run_id)) for run in runs))
        in_runs = F.explode(F.slice(run_ids, F.col("first") + 1, F.col("until") - F.col("first"))).alias("snapshot_id")
        groups = ["snapshot_id", *(c for c in ("sale_date", "channel", "category") if c in totals.columns)]
        rows = figures(added_up(totals.select("*", in_runs).drop("first", "until"), groups), "snapshot_id")
        writer = rows.hint("rebalance", F.col("snapshot_id")).write.format(lake.table_format).mode("append").partitionBy("snapshot_id")
        writer.save(f"{lake.table_root(name)}/generation={generations[places[0]]}")
        lake.register(name, rows.drop("snapshot_id").schema)

    # The topic is landed meanwhile: each landing is short and waits for the one before.
    with several_at_once(lake.spark) as start:
        # One after the other, as the last one tells the tables' types.
        start(lambda: [share_batch(places, numeric, shared) for places, _, numeric, shared in spans])
        _land_all(lake, runs, topic, generations, before_run)

    for places, generation, _, shared in spans:
        cleaned = history.shared_rows("silver_batch", shared["silver_batch"], SILVER_SCHEMA)
        landed = lake.read_generation("silver_stream", generation, SILVER_SCHEMA)
        sales = union_feeds(
            cleaned.select(*SILVER_COLUMNS, times_before(F.col("_since"), starts).alias("first")),
            landed.select(*SILVER_COLUMNS, times_before(F.col("_ingested_at"), starts).alias("first")),
        ).withColumn("first", F.greatest("first", F.lit(places[0])))
        survivors = stored(surviving(sales.where(F.col("first") <= places[-1]), places[-1] + 1), "survivors")
        with several_at_once(lake.spark) as start:
            start(share, "silver_unified", survivors, places, shared)
            start(write_mart, "gold_daily_category", daily_totals(survivors, "first", "until"), daily_figures, places)
            start(write_mart, "gold_channel_category", channel_totals(survivors, "first", "until"), channel_figures, places)

    lake.snapshot_id = int(runs[-1].run_id)
    for places, generation, _, shared in spans:
        for place in places:
            history.commit(TABLE_ORDER, runs[place].run_id, runs[place].started_at, generation, shared)
    # The tables themselves read the last version, which has files of its own.
    newest = history.newest()
    with several_at_once(lake.spark) as start:
        for name in spans[-1][-1]:
            start(history.folder, newest[name])
