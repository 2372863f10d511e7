"""Silver layer: validate, clean and type both feeds into the same eleven columns.

One set of rules serves both feeds. Each feed is first brought to the same
"sale fields" shape (text times, double price, integer quantity), then one
quality rule and one cleaning projection produce the silver rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brinelake.functions.money import line_total
from brinelake.functions.payload import AddedField, added_field, parse_payload, sale_value, sale_values
from brinelake.functions.text import clean_label, is_number_text, parse_number, trim_spaces
from brinelake.functions.times import parse_sale_time
from brinelake.schemas import SALE_FIELDS, SILVER_COLUMNS

_LINEAGE = ["_ingested_at", "_source"]


def parse_once(row: Column) -> Column:
    """Expand a struct built from a parser's output into columns, parsing each record once.

    The optimizer pushes filters below projections by copying the projected
    expression into the filter, so a filter on parsed fields would run the
    JSON or CSV parser again. A one-element array expanded with `inline` is a
    generator, which filters on its output cannot cross.
    """
    return F.inline(F.array(row))


def _numeric(df: DataFrame, name: str) -> Column:
    """A field as double: numeric columns are cast, text is read as a number or null."""
    if isinstance(df.schema[name].dataType, T.StringType):
        return parse_number(F.col(name))
    return F.col(name).cast("double")


def batch_fields(bronze_batch: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Bronze batch rows as sale fields; also keeps the price text as read, and the columns named in `carry`."""
    price_text = F.col("price").cast("string")
    return bronze_batch.select(
        "sale_id",
        F.col("sold_at").cast("string").alias("sold_at"),
        "customer_id",
        "product",
        "category",
        _numeric(bronze_batch, "price").alias("price"),
        _numeric(bronze_batch, "quantity").try_cast("int").alias("quantity"),
        "channel",
        *_LINEAGE,
        price_text.alias("price_text"),
        *carry,
    )


def stream_fields(bronze_stream: DataFrame, carry: tuple[str, ...] = (), added: Sequence[AddedField] = ()) -> DataFrame:
    """Bronze stream rows as sale fields, and those in `added`, parsed from the JSON payload.

    Columns named in `carry` (such as the broker timestamp) are kept.
    """
    names = [f.name for f in added]
    parsed = F.struct(parse_payload(F.col("raw_payload")).alias("p"), *_LINEAGE, *carry)
    found = F.struct(sale_values(F.col("p")).alias("sale"), *_LINEAGE, *carry, *[added_field(F.col("p"), f).alias(f.name) for f in added])
    return bronze_stream.select(parse_once(parsed)).select(parse_once(found)).select(
        *[sale_value(F.col("sale")[n], n).alias(n) for n in SALE_FIELDS], *_LINEAGE, *carry, *names
    )


def quality_rule(fields: DataFrame) -> Column:
    """The silver rule: an id is present and the price is above zero (NaN passes)."""
    return F.col("sale_id").isNotNull() & (F.col("price") > 0)


def rejection_reason(fields: DataFrame) -> Column:
    """Why a row fails the silver rule, or null when it passes."""
    return (
        F.when(F.col("sale_id").isNull(), F.lit("missing_id"))
        .when(F.col("price").isNull(), F.lit("missing_price"))
        .when(~(F.col("price") > 0), F.lit("price_not_positive"))
    )


def conform(fields: DataFrame, allow_zulu: bool, carry: tuple[str, ...] = ()) -> DataFrame:
    """Filter by the silver rule, then trim, upper-case, type and derive the line total.

    The filter runs before the trim, so a blank id passes and becomes "".
    """
    unit_price = F.col("price")
    quantity = F.col("quantity")
    return fields.where(quality_rule(fields)).select(
        trim_spaces(F.col("sale_id")).alias("sale_id"),
        parse_sale_time(F.col("sold_at"), allow_zulu).alias("sold_at"),
        trim_spaces(F.col("customer_id")).alias("customer_id"),
        trim_spaces(F.col("product")).alias("product"),
        clean_label(F.col("category")).alias("category"),
        unit_price.alias("unit_price"),
        quantity.alias("quantity"),
        line_total(unit_price, quantity).alias("line_total"),
        clean_label(F.col("channel")).alias("channel"),
        *_LINEAGE,
        *carry,
    )


def silver_batch(bronze_batch: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid, normalised, typed batch sales in the silver shape, with the columns in `keep`."""
    return conform(batch_fields(bronze_batch, keep), allow_zulu=False, carry=keep).select(*SILVER_COLUMNS, *keep)


def silver_stream(bronze_stream: DataFrame, added: Sequence[AddedField] = ()) -> DataFrame:
    """Valid, normalised, typed message sales in the silver shape, then the fields in `added`; broker columns dropped."""
    names = tuple(f.name for f in added)
    return conform(stream_fields(bronze_stream, added=added), allow_zulu=True, carry=names).select(*SILVER_COLUMNS, *names)


def rejected_sales(bronze_batch: DataFrame, bronze_stream: DataFrame) -> DataFrame:
    """Rows that the silver rule drops, per feed, with the id and price as read and the reason.

    A message that does not parse has no id, so it counts as missing_id.
    """

    def rejected(fields: DataFrame, feed: str) -> DataFrame:
        reason = rejection_reason(fields)
        return fields.where(reason.isNotNull()).select(
            F.lit(feed).alias("feed"), "sale_id", F.col("price").alias("price"), reason.alias("reason")
        )

    return rejected(batch_fields(bronze_batch), "batch").unionByName(
        rejected(stream_fields(bronze_stream), "stream")
    )


def quality_summary(bronze_batch: DataFrame, bronze_stream: DataFrame) -> DataFrame:
    """Rows kept and rejected per feed and reason; per feed the rows add up to bronze."""

    def outcomes(fields: DataFrame, feed: str) -> DataFrame:
        return fields.select(
            F.lit(feed).alias("feed"), F.coalesce(rejection_reason(fields), F.lit("kept")).alias("reason")
        )

    both = outcomes(batch_fields(bronze_batch), "batch").unionByName(
        outcomes(stream_fields(bronze_stream), "stream")
    )
    return both.groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("rows"))


def strict_violations(bronze_batch: DataFrame, bronze_stream: DataFrame) -> DataFrame:
    """Values a strict refresh cannot read: sale times and batch price texts.

    Unreadable times count in rows that pass the silver rule; price texts count
    in batch rows with an id. The lenient default nulls such a time, and drops
    such a row through the price rule.
    """

    def bad_times(fields: DataFrame, feed: str, allow_zulu: bool) -> DataFrame:
        text = F.col("sold_at")
        unreadable = text.isNotNull() & parse_sale_time(text, allow_zulu).isNull()
        return fields.where(quality_rule(fields) & unreadable).select(
            F.lit(feed).alias("feed"), "sale_id", F.lit("sold_at").alias("field"), text.alias("value")
        )

    batch = batch_fields(bronze_batch)
    price_text = F.col("price_text")
    bad_prices = batch.where(
        F.col("sale_id").isNotNull() & price_text.isNotNull() & ~is_number_text(price_text)
    ).select(F.lit("batch").alias("feed"), "sale_id", F.lit("price").alias("field"), price_text.alias("value"))
    return (
        bad_times(batch, "batch", False)
        .unionByName(bad_prices)
        .unionByName(bad_times(stream_fields(bronze_stream), "stream", True))
    )


class StrictValidationError(ValueError):
    """Raised when a strict refresh meets values it cannot read."""


def assert_strict(bronze_batch: DataFrame, bronze_stream: DataFrame) -> None:
    """Fail when any time or price text is unreadable; run before writing past bronze."""
    sample = strict_violations(bronze_batch, bronze_stream).limit(5).collect()
    if sample:
        shown = ", ".join(f"{r.feed}.{r.field}={r.value!r} (sale {r.sale_id!r})" for r in sample)
        raise StrictValidationError(f"unreadable values in strict mode, e.g. {shown}")
