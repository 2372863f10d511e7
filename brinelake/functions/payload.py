"""Message body decoding and parsing."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from brinelake.functions.text import parse_number
from brinelake.schemas import SALE_FIELDS

# Strict JSON: neither single quotes nor bare NaN.
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The JSON type that a column of each type takes.
_JSON_KINDS = {"string": "STRING", "int": "BIGINT", "bigint": "BIGINT", "boolean": "BOOLEAN"}


class AddedField(NamedTuple):
    """A field of the messages beside the eight of a sale."""

    name: str
    #: Its keys from the outermost object inwards, joined by dots.
    path: str
    #: string, int, bigint or boolean.
    kind: str


def decode_utf8(value: Column) -> Column:
    """Bytes as UTF-8 text, each invalid byte sequence replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(value.cast("string"))


def parse_payload(text: Column) -> Column:
    """Parse one JSON sale as a VARIANT; give it to `payload_field` to read each field.

    Text that is not one well-formed JSON object (broken, cut off, an array, empty, or
    followed by more text) gives null. Spark's reader stops behind the first complete value,
    so the text is read as the only element of a list inside an object.
    """
    wrapped = F.concat(F.lit('{"one":['), text, F.lit("]}"))
    lists = F.array(F.from_json(wrapped, "one array<variant>", _STRICT)["one"])
    # Through a lambda's variable, so that the text is parsed once.
    alone = F.transform(lists, lambda found: F.when(F.size(found) == 1, F.get(found, F.lit(0))))
    return F.when(text.rlike(r"^\s*\{"), F.get(alone, F.lit(0)))


def payload_field(parsed: Column, name: str) -> Column:
    """One sale field of a parsed payload, null when absent, null or of another JSON type.

    Keys match case-sensitively. Text fields must be JSON strings; price must be a number
    (the string "NaN" reads as NaN); quantity must be an integer.
    """
    return sale_value(F.try_variant_get(parsed, f"$.{name}", "variant"), name)


def sale_values(parsed: Column) -> Column:
    """The eight sale fields of a parsed payload as a struct of VARIANTs, found in one pass; read each with `sale_value`."""
    return F.try_variant_get(parsed, "$", f"struct<{', '.join(f'{name}: variant' for name in SALE_FIELDS)}>")


def sale_value(value: Column, name: str) -> Column:
    """The value of one sale field, by the rules of `payload_field`."""
    kind = F.schema_of_variant(value)
    if name == "price":
        number = F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get(value, "$", "double"))
        is_nan = (kind == "STRING") & (F.try_variant_get(value, "$", "string") == "NaN")
        return F.when(is_nan, F.lit(float("nan"))).otherwise(number)
    if name == "quantity":
        return F.when(kind == "BIGINT", F.try_variant_get(value, "$", "int"))
    return F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))


def added_field(parsed: Column, field: AddedField) -> Column:
    """Any other field of a parsed payload, as sent; null when absent, null, too large or of another JSON type."""
    path = f"$.{field.path}"
    found = F.schema_of_variant(F.try_variant_get(parsed, path, "variant")) == _JSON_KINDS[field.kind]
    return F.when(found, F.try_variant_get(parsed, path, field.kind))


def parse_payload_leniently(text: Column) -> Column:
    """Parse one JSON sale, or an array of exactly one, as a map of its keys; give it to `lenient_field`.

    Other text gives null.
    """
    wrapped = F.concat(F.lit('{"one":['), text, F.lit("]}"))
    sale = "map<string, variant>"

    def alone(lists: Column) -> Column:
        return F.when(F.size(lists) == 1, F.get(lists, F.lit(0)))

    single = alone(F.from_json(wrapped, f"one array<{sale}>", _STRICT)["one"])
    listed = alone(alone(F.from_json(wrapped, f"one array<array<{sale}>>", _STRICT)["one"]))
    return F.when(text.rlike(r"^\s*\{"), single).when(text.rlike(r"^\s*\["), listed)


def lenient_field(parsed: Column, name: str) -> Column:
    """One sale field, whatever the case of its key: the exact key wins, else the first in the text.

    Price and quantity may be quoted or fractional. They are then read as in a CSV file:
    a price as a decimal number, a quantity truncated toward zero.
    """
    pairs = F.map_entries(parsed)
    exact = F.filter(pairs, lambda p: p["key"] == name)
    value = F.get(F.concat(exact, F.filter(pairs, lambda p: F.lower(p["key"]) == name)), F.lit(0))["value"]
    kind = F.schema_of_variant(value)
    text = F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))
    if name not in ("price", "quantity"):
        return text
    number = F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get(value, "$", "double"))
    read = F.coalesce(number, parse_number(text))
    if name == "quantity":
        return read.try_cast("int")
    return F.when(text == "NaN", F.lit(float("nan"))).otherwise(read)
