"""Gold marts and the reports derived from the unified silver table.

Every money figure is exact: line totals are summed as whole cents and
unit prices as whole billionths, then rounded half up once at the end.
Order counts use count(sale_id): the unified table holds one row per sale id,
so this equals the distinct count without a second shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brinelake.functions.money import half_up_div, money_from_cents, to_cents, to_billionths
from brinelake.functions.times import utc_date, utc_month

_BILLIONTHS_PER_CENT = 10_000_000


def _with_units(df: DataFrame) -> DataFrame:
    return df.withColumn("_cents", to_cents(F.col("line_total"))).withColumn(
        "_price_units", to_billionths(F.col("unit_price"))
    )


def _orders() -> Column:
    return F.count("sale_id").alias("orders")


def _units() -> Column:
    return F.sum(F.col("quantity").cast("bigint")).alias("units")


def _revenue_sum() -> Column:
    return F.sum("_cents").alias("_cents_sum")


def _revenue() -> Column:
    return money_from_cents(F.col("_cents_sum"))


def _avg_line_total() -> Column:
    return money_from_cents(half_up_div(F.col("_cents_sum"), F.col("_cents_n")))


def _price_parts() -> list[Column]:
    return [
        F.sum(F.col("_price_units")).alias("_price_sum"),
        F.count("_price_units").alias("_price_n"),
    ]


def _avg_unit_price() -> Column:
    return money_from_cents(
        half_up_div(F.col("_price_sum"), F.col("_price_n") * F.lit(_BILLIONTHS_PER_CENT))
    )


def daily_totals(unified: DataFrame, *within: str) -> DataFrame:
    """What `daily_figures` makes the daily mart from: counts and exact sums, which can be added up."""
    return (
        _with_units(unified)
        .withColumn("sale_date", utc_date(F.col("sold_at")))
        .groupBy(*within, "sale_date", "category")
        .agg(_orders(), _units(), _revenue_sum(), F.count("_cents").alias("_cents_n"))
    )


def daily_figures(totals: DataFrame, *within: str) -> DataFrame:
    """The daily mart of `daily_totals`."""
    return totals.select(
        *within,
        "sale_date",
        "category",
        "orders",
        "units",
        _revenue().alias("revenue"),
        _avg_line_total().alias("avg_line_total"),
    )


def daily_category(unified: DataFrame) -> DataFrame:
    """Daily sales by category: orders, units, revenue and mean line total.

    Groups by the UTC calendar date of sold_at and the category; null dates and
    categories are groups of their own.
    """
    return daily_figures(daily_totals(unified))


def channel_totals(unified: DataFrame, *within: str) -> DataFrame:
    """What `channel_figures` makes the channel mart from: counts and exact sums, which can be added up."""
    return (
        _with_units(unified)
        .groupBy(*within, "channel", "category")
        .agg(_orders(), _revenue_sum(), *_price_parts())
    )


def channel_figures(totals: DataFrame, *within: str) -> DataFrame:
    """The channel mart of `channel_totals`."""
    return totals.select(
        *within,
        "channel",
        "category",
        "orders",
        _revenue().alias("revenue"),
        _avg_unit_price().alias("avg_unit_price"),
    )


def channel_category(unified: DataFrame) -> DataFrame:
    """Performance by channel and category: orders, revenue and unweighted mean unit price."""
    return channel_figures(channel_totals(unified))


def added_up(totals: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Totals of smaller groups as those of larger ones."""
    return totals.groupBy(*groups).agg(*(F.sum(c).alias(c) for c in totals.columns if c not in groups))


def revenue_by_channel(channel_mart: DataFrame) -> DataFrame:
    """Total revenue per channel, summed exactly over the channel mart's categories."""
    return (
        channel_mart.groupBy("channel")
        .agg(F.sum(to_cents(F.col("revenue"))).alias("_cents_sum"))
        .select("channel", _revenue().alias("revenue"))
    )


def customer_summary(unified: DataFrame) -> DataFrame:
    """Each customer's orders, units, revenue, first and last sale and channels used."""
    grouped = (
        _with_units(unified)
        .groupBy("customer_id")
        .agg(
            _orders(),
            _units(),
            _revenue_sum(),
            F.min("sold_at").alias("first_sale"),
            F.max("sold_at").alias("last_sale"),
            F.count_distinct("channel").alias("channels"),
        )
    )
    return grouped.select(
        "customer_id", "orders", "units", _revenue().alias("revenue"), "first_sale", "last_sale", "channels"
    )


def cohort_retention(unified: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: the cohort's size, its buyers then and their revenue.

    Sales without a customer or a time are left out. One row per customer and month is made
    first, so a customer with many sales is small from then on.
    """
    monthly = (
        unified.where("customer_id is not null and sold_at is not null")
        .groupBy("customer_id", utc_month(F.col("sold_at")).alias("month"))
        .agg(F.sum(to_cents(F.col("line_total"))).alias("_cents"))
    )
    first = Window.partitionBy("customer_id")
    since = F.months_between("month", "cohort_month").cast("int")
    cohorts = monthly.withColumn("cohort_month", F.min("month").over(first)).withColumn("months_since", since)
    grouped = cohorts.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("customers"), F.sum("_cents").alias("_cents_sum"))
    # In its first month, all of a cohort buys.
    size = F.first("customers").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return grouped.select("cohort_month", "months_since", size.alias("cohort_size"), "customers", _revenue().alias("revenue"))


def product_revenue(unified: DataFrame) -> DataFrame:
    """Per product label: orders, units, revenue and unweighted mean unit price."""
    grouped = _with_units(unified).groupBy("product").agg(_orders(), _units(), _revenue_sum(), *_price_parts())
    return grouped.select(
        "product", "orders", "units", _revenue().alias("revenue"), _avg_unit_price().alias("avg_unit_price")
    )


def daily_channel_revenue(unified: DataFrame) -> DataFrame:
    """Daily orders and revenue per sales channel."""
    grouped = (
        _with_units(unified)
        .withColumn("sale_date", utc_date(F.col("sold_at")))
        .groupBy("sale_date", "channel")
        .agg(_orders(), _revenue_sum())
    )
    return grouped.select("sale_date", "channel", "orders", _revenue().alias("revenue"))


def monthly_category_revenue(unified: DataFrame) -> DataFrame:
    """Monthly orders, units and revenue per category, summed from line totals."""
    grouped = (
        _with_units(unified)
        .withColumn("month", utc_month(F.col("sold_at")))
        .groupBy("month", "category")
        .agg(_orders(), _units(), _revenue_sum())
    )
    return grouped.select("month", "category", "orders", "units", _revenue().alias("revenue"))


def top_categories_per_day(daily_mart: DataFrame, k: int = 3) -> DataFrame:
    """The k categories of each day with the highest revenue (ties by category, nulls last).

    The daily mart holds one row per day and category, so each window
    partition is one day's categories.
    """
    order = Window.partitionBy("sale_date").orderBy(
        F.col("revenue").desc(), F.col("category").asc_nulls_last()
    )
    ranked = daily_mart.where(F.col("sale_date").isNotNull() & F.col("revenue").isNotNull()).withColumn(
        "rank", F.row_number().over(order)
    )
    return ranked.where(F.col("rank") <= k).select("sale_date", "rank", "category", "revenue")


def approx_distinct(col: str, lg_k: int = 14):
    """Estimated distinct non-null values with a mergeable HLL sketch (DataSketches).

    Each task builds a small sketch per group and only sketches are shuffled.
    With lg_k=14 small groups are counted exactly (the sketch keeps a list of
    hashes until it fills) and larger ones have a relative standard error of
    about 0.8%. The sketch skips empty strings, so every value gets a
    one-character prefix first: values stay distinct, "" is counted and null
    stays null.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("#"), F.col(col).cast("string")), lg_k))


def approx_orders_by_day_category(unified: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct orders per UTC day and category."""
    return (
        unified.withColumn("sale_date", utc_date(F.col("sold_at")))
        .groupBy("sale_date", "category")
        .agg(approx_distinct("sale_id", lg_k).alias("approx_orders"))
    )


def approx_customers_by_channel(unified: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-null customers per channel."""
    return unified.groupBy("channel").agg(approx_distinct("customer_id", lg_k).alias("approx_customers"))
