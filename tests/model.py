"""A row-by-row Python model of the lakehouse rules, used as a brute-force check.

It follows the written rules directly, one record at a time, with exact
decimals, and shares no code with the library.
"""

from __future__ import annotations

import csv
import datetime as dt
import json
import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
CSV_TIME = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]+))?)?")
MSG_TIME = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]+))?Z?)?")
FIELDS = ["sale_id", "sold_at", "customer_id", "product", "category", "price", "quantity", "channel"]
CENT = Decimal("0.01")


def csv_rows(lines):
    """lines: iterable of (file_name, line_no, line); yields dicts of field text."""
    for _file, line_no, line in lines:
        if line_no == 1 or line == "":
            continue
        values = next(csv.reader([line]))
        values += [""] * (8 - len(values))
        yield {f: (v if v != "" else None) for f, v in zip(FIELDS, values)}


def is_number(text):
    return text is not None and NUMBER.fullmatch(text) is not None


def parse_time(text, zulu):
    if text is None:
        return None
    m = (MSG_TIME if zulu else CSV_TIME).fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        micros = int((frac or "0")[:6].ljust(6, "0"))
        return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), micros)
    except ValueError:
        return None


def trim(s):
    return None if s is None else s.strip(" ")


def label(s):
    return None if s is None else s.strip(" ").upper()


def round2(x):
    if x is None or math.isnan(x) or math.isinf(x):
        return x
    return float(Decimal(repr(x)).quantize(CENT, ROUND_HALF_UP))


def conform(row, source, zulu):
    """The silver row for a record's fields, or None when the rule drops it."""
    price = row["price"]
    if row["sale_id"] is None or price is None or not (price > 0 or math.isnan(price)):
        return None
    qty = row["quantity"]
    total = None if qty is None else round2(price * qty)
    return {
        "sale_id": trim(row["sale_id"]),
        "sold_at": parse_time(row["sold_at"], zulu),
        "customer_id": trim(row["customer_id"]),
        "product": trim(row["product"]),
        "category": label(row["category"]),
        "unit_price": price,
        "quantity": qty,
        "line_total": total,
        "channel": label(row["channel"]),
        "_source": source,
    }


def batch_fields(lines):
    raw = list(csv_rows(lines))
    numeric = {f for f in FIELDS if all(r[f] is None or is_number(r[f]) for r in raw)}
    out = []
    for r in raw:
        price = float(r["price"]) if is_number(r["price"]) else None
        qty = r["quantity"]
        q = None
        if is_number(qty):
            v = float(qty)
            q = int(v) if abs(v) < 2**31 else None
        out.append({**r, "price": price, "quantity": q})
    return out, numeric


def payload_fields(value: bytes | None):
    empty = {f: None for f in FIELDS}
    if value is None:
        return empty
    try:
        obj = json.loads(value.decode("utf-8", "replace"))
    except ValueError:
        return empty
    if not isinstance(obj, dict):
        return empty
    out = {}
    for f in FIELDS:
        v = obj.get(f)
        if f == "price":
            if isinstance(v, bool):
                v = None
            elif isinstance(v, (int, float)):
                v = float(v)
            elif v == "NaN":
                v = float("nan")
            else:
                v = None
        elif f == "quantity":
            v = v if isinstance(v, int) and not isinstance(v, bool) and abs(v) < 2**31 else None
        else:
            v = v if isinstance(v, str) else None
        out[f] = v
    return out


def silver_batch(lines):
    rows, _ = batch_fields(lines)
    return [s for s in (conform(r, "BATCH_CSV", False) for r in rows) if s is not None]


def silver_stream(records):
    """records: iterable of (topic, value)."""
    out = []
    for topic, value in records:
        if topic != "store-sales":
            continue
        s = conform(payload_fields(value), "STREAMING_KAFKA", True)
        if s is not None:
            out.append(s)
    return out


def _nulls_last(v):
    return (1, 0) if v is None else (0, v)


def _number_key(v):
    if v is None:
        return (2, 0)
    if math.isnan(v):
        return (1, 0)
    return (0, v)


def survivor_key(r):
    ts = r["sold_at"]
    return (
        (1, 0) if ts is None else (0, -ts.timestamp()),
        0 if r["_source"] == "STREAMING_KAFKA" else 1,
        _nulls_last(r["customer_id"]),
        _nulls_last(r["product"]),
        _nulls_last(r["category"]),
        _number_key(r["unit_price"]),
        _nulls_last(r["quantity"]),
        _nulls_last(r["channel"]),
    )


def unify(batch, stream):
    groups = defaultdict(list)
    for r in batch + stream:
        groups[r["sale_id"]].append(r)
    return [min(rows, key=survivor_key) for rows in groups.values()]


def _money_sum(values):
    ds = [Decimal(repr(v)) for v in values if v is not None and not math.isnan(v)]
    return (float(sum(ds).quantize(CENT, ROUND_HALF_UP)) if ds else None), ds


def _mean(ds):
    if not ds:
        return None
    return float((sum(ds) / len(ds)).quantize(CENT, ROUND_HALF_UP))


def daily_category(unified):
    groups = defaultdict(list)
    for r in unified:
        d = None if r["sold_at"] is None else r["sold_at"].date()
        groups[(d, r["category"])].append(r)
    out = []
    for (d, c), rows in groups.items():
        qs = [r["quantity"] for r in rows if r["quantity"] is not None]
        revenue, ds = _money_sum([r["line_total"] for r in rows])
        out.append((d, c, len(rows), sum(qs) if qs else None, revenue, _mean(ds)))
    return out


def channel_category(unified):
    groups = defaultdict(list)
    for r in unified:
        groups[(r["channel"], r["category"])].append(r)
    out = []
    for (ch, c), rows in groups.items():
        revenue, _ = _money_sum([r["line_total"] for r in rows])
        _, prices = _money_sum([r["unit_price"] for r in rows])
        out.append((ch, c, len(rows), revenue, _mean(prices)))
    return out
