"""Sale time parsing and UTC calendar arithmetic.

All results are independent of the session time zone: text is read as UTC by
appending an explicit zone, and dates are derived from epoch microseconds.
"""

import datetime as dt
from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted sale times: "yyyy-MM-dd HH:mm:ss", the same with "T", optional
# fractional seconds, or a bare date that means midnight.
CSV_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"

# Message times also accept a trailing "Z" after the time of day.
MESSAGE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?)?$"

_MICROS_PER_DAY = 86_400_000_000


def sale_time_readable(text: Column, allow_zulu: bool = False) -> Column:
    """True when the text has an accepted shape (the calendar may still reject it)."""
    return text.rlike(MESSAGE_TIME_PATTERN if allow_zulu else CSV_TIME_PATTERN)


def parse_sale_time(text: Column, allow_zulu: bool = False) -> Column:
    """Parse a sale time as UTC; text of another shape or an impossible date gives null."""
    midnight = F.when(F.length(text) == 10, F.concat(text, F.lit(" 00:00:00Z")))
    utc_text = midnight.when(F.endswith(text, F.lit("Z")), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(sale_time_readable(text, allow_zulu), utc_text.try_cast("timestamp"))


def times_before(time: Column, times: Sequence[dt.datetime], including: bool = False) -> Column:
    """How many of the ascending `times` lie before a time, or also at it if `including`; 0 for a null time.

    They are passed block by block and then one by one, so a row takes few comparisons however many times there are.
    """
    block = max(isqrt(len(times)), 1)
    passed = (lambda t: t <= time) if including else (lambda t: t < time)
    whole = F.size(F.filter(F.array(*map(F.lit, times[block - 1 :: block])), passed)) * block
    return whole + F.size(F.filter(F.slice(F.array(*map(F.lit, times)), whole + 1, F.lit(block)), passed))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")
