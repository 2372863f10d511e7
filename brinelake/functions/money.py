"""Exact money arithmetic.

Money is stored as double, as in the silver tables, but sums and means are
computed exactly in whole units: cents for line totals (already rounded to
two places) and billionths for unit prices. A line total from 1e25 on, or a unit price from
1e18 on, is no sum of money that the units can hold: like NaN, it has no part in sums and means.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_total(unit_price: Column, quantity: Column) -> Column:
    """unit_price x quantity, rounded half up to 2 places from its shortest decimal form."""
    return F.round(unit_price * quantity, 2)


def _units(amount: Column, digits: int) -> Column:
    """The amount's shortest decimal form times 10^digits, as a whole number; null if it is no number or too large."""
    finite = amount.isNotNull() & ~F.isnan(amount) & (F.abs(amount) != F.lit(float("inf")))
    scaled = amount.try_cast(f"decimal(27,{digits})") * F.lit(10**digits).cast("decimal(10,0)")
    return F.when(finite, scaled.cast("decimal(28,0)"))


def to_cents(amount: Column) -> Column:
    """A 2-decimal amount as exact whole cents; null, NaN, infinities and amounts from 1e25 on give null."""
    return _units(amount, 2)


def to_billionths(amount: Column) -> Column:
    """An amount as exact whole billionths; null, NaN, infinities and amounts from 1e18 on give null."""
    return _units(amount, 9)


def money_from_cents(cents: Column) -> Column:
    """Cents back to a double amount: the double nearest to the exact decimal value."""
    return cents.cast("double") / F.lit(100.0)


def half_up_div(numerator: Column, denominator: Column) -> Column:
    """Integer quotient rounded half away from zero, computed exactly.

    Both sides are widened to decimal(38,0) so that nothing overflows; the
    quotient of |n| * 2 + d by d * 2, truncated, is |n| / d rounded half up.
    Null when the denominator is null or zero.
    """
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    doubled = F.abs(num) * 2 + den
    # What is left behind the remainder divides evenly, so no digit is rounded.
    magnitude = ((doubled - doubled % (den * 2)) / (den * 2)).cast("decimal(38,0)")
    return F.when(den > 0, F.when(num < 0, -magnitude).otherwise(magnitude))
