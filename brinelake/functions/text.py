"""Text cleaning rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction,
# and an optional exponent. Text such as "12.50 BRL", "N/A" or "abc" is not one.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def trim_spaces(col: Column) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(col)


def clean_label(col: Column) -> Column:
    """Trim spaces and upper-case a label such as a category or a channel."""
    return F.upper(trim_spaces(col))


def is_number_text(col: Column) -> Column:
    """True when the text is a plain decimal number."""
    return col.rlike(NUMBER_PATTERN)


def parse_number(col: Column) -> Column:
    """Read text as a decimal number, giving a double, or null when it is not one."""
    return F.when(is_number_text(col), col.try_cast("double"))
