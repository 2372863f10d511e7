"""Column expressions used by every layer: text, time, money and payload rules.

Each helper returns a Spark Column built from built-in functions, so it stays
inside whole-stage code generation and never leaves the JVM.
"""

from brinelake.functions.money import (
    half_up_div,
    line_total,
    money_from_cents,
    to_cents,
    to_billionths,
)
from brinelake.functions.payload import decode_utf8, parse_payload
from brinelake.functions.text import clean_label, parse_number, trim_spaces
from brinelake.functions.times import parse_sale_time, utc_date, utc_month

__all__ = [
    "clean_label",
    "decode_utf8",
    "half_up_div",
    "line_total",
    "money_from_cents",
    "parse_number",
    "parse_payload",
    "parse_sale_time",
    "to_cents",
    "to_billionths",
    "trim_spaces",
    "utc_date",
    "utc_month",
]
