"""Ready-made jobs over a folder of raw input tables.

Each function takes a Spark session and the folder holding the raw tables
(`sale_feed_lines`, `sale_messages`, `refresh_runs` as Parquet) and returns a
DataFrame. Jobs that need the published lakehouse share one refresh per
session and folder (see `published`), so serving reads do not rebuild it.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brinelake.functions.payload import AddedField
from brinelake.operators import baskets, lineage, marts, serving, silver, unify
from brinelake.plans import file_types, lookup
from brinelake.plans import refresh as refresh_plan
from brinelake.plans import upsert
from brinelake.plans.added_fields import add_fields
from brinelake.plans.erasure import erase_customers
from brinelake.plans.lakehouse import Lakehouse
from brinelake.plans.recovery import recover_rejected
from brinelake.schemas import SILVER_COLUMNS, TABLE_ORDER
from brinelake.sources.csv_drop import bronze_batch
from brinelake.sources.inputs import read_input
from brinelake.storage import new_folder, new_schema_name
from brinelake.streaming import continuous
from brinelake.streaming.landing import recorded_table_stream

LINES = "sale_feed_lines"
MESSAGES = "sale_messages"
RUNS = "refresh_runs"


def lines_of(spark: SparkSession, folder: str) -> DataFrame:
    """The recorded CSV drop folder: one row per line of each landed file."""
    return read_input(spark, folder, LINES)


def records_of(spark: SparkSession, folder: str) -> DataFrame:
    """The recorded topic: one row per record, with Kafka's columns."""
    return read_input(spark, folder, MESSAGES)


def topic_of(spark: SparkSession, folder: str) -> refresh_plan.TopicStream:
    """The recorded sales topic in `folder`, as a stream factory."""
    return lambda: recorded_table_stream(spark, f"{folder.rstrip('/')}/{MESSAGES}.parquet")


def new_lakehouse(spark: SparkSession, prefix: str = "lakehouse", use_catalog: bool = True) -> Lakehouse:
    """An empty lakehouse with its own schema and folder under the shared root."""
    return Lakehouse(spark, new_folder(spark, prefix), new_schema_name(prefix), use_catalog=use_catalog)


def refresh_into(spark: SparkSession, folder: str, lake: Lakehouse, **kwargs) -> Lakehouse:
    """Run one refresh of `lake` over the raw tables in `folder`."""
    refresh_plan.run_refresh(lake, lines_of(spark, folder), topic_of(spark, folder), **kwargs)
    return lake


_published: dict[tuple[int, str], Lakehouse] = {}
_lock = threading.Lock()


def published(spark: SparkSession, folder: str) -> Lakehouse:
    """The lakehouse refreshed over `folder`, built once per session and folder."""
    key = (id(spark.sparkContext), folder)
    with _lock:
        lake = _published.get(key)
        if lake is None or not all(lake.exists(t) for t in TABLE_ORDER):
            lake = refresh_into(spark, folder, new_lakehouse(spark))
            _published[key] = lake
        return lake


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return published(spark, folder).read(name)


# Landing and cleaning ---------------------------------------------------------------


def bronze_batch_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every CSV drop file as the bronze batch table."""
    lake = new_lakehouse(spark, "bronze")
    lake.create_schema()
    lake.overwrite("bronze_batch", bronze_batch(lines_of(spark, folder)))
    return lake.read("bronze_batch")


def bronze_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land every sales-topic record once; a second run finds nothing new."""
    lake = new_lakehouse(spark, "bronze")
    lake.create_schema()
    topic = topic_of(spark, folder)
    refresh_plan.land_topic(lake, topic, refresh_plan.now_utc())
    refresh_plan.land_topic(lake, topic, refresh_plan.now_utc())
    return lake.read("bronze_stream")


def silver_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Valid, cleaned and typed batch sales (the published silver_batch table)."""
    return _table(spark, folder, "silver_batch")


def silver_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Valid, cleaned and typed message sales (the published silver_stream table)."""
    return _table(spark, folder, "silver_stream")


def silver_unified(spark: SparkSession, folder: str) -> DataFrame:
    """Both feeds merged into one row per sale id (the published silver_unified table)."""
    return _table(spark, folder, "silver_unified")


def gold_daily_category(spark: SparkSession, folder: str) -> DataFrame:
    """Daily orders, units, revenue and mean line total per category (published)."""
    return _table(spark, folder, "gold_daily_category")


def gold_channel_category(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and unweighted mean unit price per channel and category (published)."""
    return _table(spark, folder, "gold_channel_category")


# Whole refreshes --------------------------------------------------------------------


def refresh_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """A fresh refresh into a new lakehouse; one row per table with its row count."""
    lake = refresh_into(spark, folder, new_lakehouse(spark))
    _published[(id(spark.sparkContext), folder)] = lake
    return refresh_plan.table_counts(lake)


def refresh_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Two refreshes over the same input; counts after each run."""
    lake = new_lakehouse(spark)
    counts = []
    for run in (1, 2):
        refresh_into(spark, folder, lake)
        counts.append(_materialized_counts(lake, run))
    return counts[0].unionByName(counts[1])


def _materialized_counts(lake: Lakehouse, run: int) -> DataFrame:
    """Counts taken right after a run, written so that later runs cannot change them."""
    name = f"counts_run_{run}"
    lake.overwrite(name, refresh_plan.table_counts(lake).select("table_name", F.lit(run).alias("run"), "rows"))
    return lake.read(name)


def batch_only_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """A refresh with an empty topic: the daily mart equals the batch feed alone."""
    lake = new_lakehouse(spark)
    refresh_plan.run_refresh(lake, lines_of(spark, folder), topic=None)
    return lake.read("gold_daily_category")


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every lakehouse table per source feed."""
    return refresh_plan.layer_row_counts(published(spark, folder))


def gold_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Checks that unified ids are unique and that both marts agree with it."""
    return refresh_plan.consistency_checks(published(spark, folder))


# Quality reports --------------------------------------------------------------------


def _bronze(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    lake = published(spark, folder)
    return lake.read("bronze_batch"), lake.read("bronze_stream")


def _quarantine(spark: SparkSession, folder: str, name: str, rows: DataFrame) -> DataFrame:
    """Write rows to a quarantine table of the published lakehouse and read them back."""
    lake = published(spark, folder)
    lake.overwrite(name, rows)
    return lake.read(name)


def rejected_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the silver rule drops, kept in the quarantine table `quarantine_sales`."""
    return _quarantine(spark, folder, "quarantine_sales", silver.rejected_sales(*_bronze(spark, folder)))


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept and rejected per feed and reason; per feed they add up to bronze."""
    return silver.quality_summary(*_bronze(spark, folder))


def strict_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Run a strict refresh and list the values that stop it.

    When any time or price text is unreadable the refresh fails after bronze,
    and no silver or gold table is written.
    """
    lake = new_lakehouse(spark, "strict")
    try:
        refresh_into(spark, folder, lake, strict=True)
    except silver.StrictValidationError:
        written = [t for t in TABLE_ORDER[2:] if lake.exists(t)]
        if written:
            raise RuntimeError(f"a failed strict refresh wrote {written}")
    return silver.strict_violations(lake.read("bronze_batch"), lake.read("bronze_stream"))


def csv_field_types(spark: SparkSession, folder: str) -> DataFrame:
    """The type that each landed CSV file gives each field, and the type over all files so far."""
    lake = new_lakehouse(spark, "file-types", use_catalog=False)
    file_types.record_file_types(lake, lines_of(spark, folder))
    return file_types.field_types(lake)


def sale_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """The file line or topic record that each unified sale came from."""
    return lineage.sale_lineage(lines_of(spark, folder), records_of(spark, folder))


# Topic health -----------------------------------------------------------------------


# Marts and serving ------------------------------------------------------------------


def _unified(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "silver_unified")


def customer_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's orders, units, revenue, first and last sale and channels."""
    return marts.customer_summary(_unified(spark, folder))


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units, revenue and mean unit price per product label."""
    return marts.product_revenue(_unified(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each first-purchase month come back later, and what they spend."""
    return marts.cohort_retention(_unified(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that the same customers buy, and how much more often than by chance."""
    return baskets.products_bought_together(_unified(spark, folder))


def daily_channel_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily orders and revenue per sales channel."""
    return marts.daily_channel_revenue(_unified(spark, folder))


def monthly_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly orders, units and revenue per category."""
    return marts.monthly_category_revenue(_unified(spark, folder))


def top_categories_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The three categories with the highest revenue on each day."""
    return marts.top_categories_per_day(_table(spark, folder, "gold_daily_category"))


def revenue_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Total revenue per channel over the channel mart's categories."""
    return marts.revenue_by_channel(_table(spark, folder, "gold_channel_category"))


def approx_orders_by_day_category(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct orders per day and category (HLL sketch)."""
    return marts.approx_orders_by_day_category(_unified(spark, folder))


def approx_customers_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per channel (HLL sketch)."""
    return marts.approx_customers_by_channel(_unified(spark, folder))


def latest_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most recent unified sales, ranked."""
    return serving.latest_sales(_unified(spark, folder))


def sales_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Every unified sale numbered in sale id order."""
    return serving.sales_by_id(_unified(spark, folder))


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty rows of the unified table."""
    return serving.preview(_unified(spark, folder), 20)


def daily_mart_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """The daily mart numbered in its published order."""
    return serving.daily_mart_ordered(_table(spark, folder, "gold_daily_category"))


def channel_mart_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """The channel mart numbered in its published order."""
    return serving.channel_mart_ordered(_table(spark, folder, "gold_channel_category"))


def _lookup(spark: SparkSession, folder: str) -> Lakehouse:
    """The published lakehouse, with its sales stored for lookups."""
    lake = published(spark, folder)
    with _lock:
        if not lookup.has_lookup(lake):
            lookup.store_lookup(lake)
    return lake


def sales_in_period(spark: SparkSession, folder: str) -> DataFrame:
    """Sales in the first week of March 2026 (UTC)."""
    utc = dt.timezone.utc
    return lookup.find_in_period(
        _lookup(spark, folder), dt.datetime(2026, 3, 1, tzinfo=utc), dt.datetime(2026, 3, 8, tzinfo=utc)
    )


def customer_sales_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """All sales of the walk-in account CLI-000."""
    return lookup.find_customer(_lookup(spark, folder), "CLI-000")


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's latest unified sale."""
    return unify.latest_per_customer(_unified(spark, folder))


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Both silver feeds stacked by name; the stream's columns are first rotated by one,
    so that no column keeps its position."""
    lake = published(spark, folder)
    stream = lake.read("silver_stream")
    rotated = stream.columns[1:] + stream.columns[:1]
    return unify.union_feeds(lake.read("silver_batch"), stream.select(*rotated))


# Erasure and recovery ------------------------------------------------------------------------------


def customer_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Erase the customers who asked for it from a refreshed lakehouse; each table's rows before and after."""
    lake = refresh_into(spark, folder, new_lakehouse(spark, "erasure"))
    # Seven numbers, taken before the tables change.
    before = refresh_plan.table_counts(lake).select("table_name", F.col("rows").alias("rows_before")).collect()
    erase_customers(lake, read_input(spark, folder, "erasure_requests").select("customer_id"))
    after = refresh_plan.table_counts(lake).select("table_name", F.col("rows").alias("rows_after"))
    return spark.createDataFrame(before, "table_name string, rows_before bigint").join(after, "table_name")


def rejected_message_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Sales recovered from the messages that a refresh rejected, merged into the unified table."""
    return recover_rejected(refresh_into(spark, folder, new_lakehouse(spark, "recovery")))


#: What the tills' promotions and devices tell, in messages only.
PROMO_FIELDS = [AddedField("coupon", "coupon", "string"), AddedField("device_os", "device.os", "string"), AddedField("device_build", "device.build", "int")]


def promo_fields_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The unified sales after coupon and device were added to a refreshed lakehouse, past sales included."""
    lake = refresh_into(spark, folder, new_lakehouse(spark, "promo"))
    add_fields(lake, PROMO_FIELDS)
    return lake.read("silver_unified")


# Tables and catalog -------------------------------------------------------------------


def catalog_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Create the schema twice, refresh into it, and list its tables."""
    lake = new_lakehouse(spark)
    lake.create_schema()
    lake.create_schema()
    refresh_into(spark, folder, lake)
    if lake.list_schemas().where(F.col("namespace") == lake.schema).isEmpty():
        raise RuntimeError(f"schema {lake.schema} is not listed")
    return lake.list_tables().select(F.col("tableName").alias("table_name"))


def table_exists(spark: SparkSession, folder: str) -> DataFrame:
    """Whether three lakehouse tables and one missing name exist."""
    lake = published(spark, folder)
    names = ["bronze_stream", "silver_unified", "gold_channel_category", "no_such_table"]
    return spark.createDataFrame([(n, lake.exists(n)) for n in names], "table_name string, present boolean")


def table_properties(spark: SparkSession, folder: str) -> DataFrame:
    """The merge-on-read write properties of every lakehouse table."""
    lake = published(spark, folder)
    parts = [lake.properties(n).select(F.lit(n).alias("table_name"), "property", "value") for n in TABLE_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("property").startswith("write."))


def table_append(spark: SparkSession, folder: str) -> DataFrame:
    """A new table made from the silver batch rows, then the same rows appended again."""
    lake = published(spark, folder)
    name = f"appended_{new_schema_name('t')}"
    rows = lake.read("silver_batch")
    lake.overwrite(name, rows)
    lake.append(name, rows)
    return lake.read(name).select(*SILVER_COLUMNS)


def table_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """A new table holding the stream rows, then overwritten with the batch rows."""
    lake = published(spark, folder)
    name = f"overwritten_{new_schema_name('t')}"
    lake.overwrite(name, lake.read("silver_stream"))
    lake.overwrite(name, lake.read("silver_batch"))
    return lake.read(name).select(*SILVER_COLUMNS)


def sql_over_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Ad-hoc SQL by table name: revenue per channel from the unified silver table next to the mart."""
    lake = published(spark, folder)
    return lake.sql(
        """
        SELECT m.channel, m.revenue AS mart_revenue, s.sales, s.first_sale
        FROM (SELECT channel, round(sum(revenue), 2) AS revenue FROM gold_channel_category GROUP BY channel) m
        JOIN (SELECT channel, count(*) AS sales, min(sold_at) AS first_sale FROM silver_unified GROUP BY channel) s
          ON m.channel <=> s.channel
        """
    )


# Incremental merge ----------------------------------------------------------------------


def unified_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The unified table maintained by per-run merges over the refresh schedule."""
    table = upsert.replay_upserts(
        spark,
        new_folder(spark, "upsert"),
        read_input(spark, folder, RUNS),
        lines_of(spark, folder),
        records_of(spark, folder),
    )
    return table.read()


# Streaming jobs ---------------------------------------------------------------------------


def silver_stream_continuous(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows produced inside the stream, in two runs that resume from the checkpoint."""
    sink = new_folder(spark, "silver-stream")
    topic = topic_of(spark, folder)
    for _ in range(2):
        continuous.silver_stream_job(topic(), sink, f"{sink}/_checkpoint")
    return spark.read.parquet(sink).select(*SILVER_COLUMNS)


def stream_daily_category(spark: SparkSession, folder: str) -> DataFrame:
    """The daily mart maintained from the message stream alone."""
    updates = new_folder(spark, "stream-mart")
    continuous.daily_mart_stream(topic_of(spark, folder)(), f"{updates}/winners", f"{updates}/_checkpoint")
    return continuous.daily_mart_from_updates(spark.read.parquet(f"{updates}/winners"))
