"""Stored field types of CSV files, and products that customers buy together."""

import datetime as dt
import random
from itertools import combinations

import pytest

from brinelake.operators.baskets import products_bought_together
from brinelake.plans.file_types import field_types, record_file_types
from brinelake.plans.lakehouse import Lakehouse
from brinelake.schemas import CSV_HEADER

START = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)


def test_each_file_is_read_once_and_types_merge(spark, tmp_path):
    """The sales are made up for the test."""
    files = {
        "a.csv": ["7,2026-01-01,,12,,1,2,Web", "8,2026-01-02T10:00:00,,13,,2,3,Web"],
        "b.csv": ["9,2026-02-30,,2026-01-01,,1.5,2,Web", "10,,,,,,,"],
        "c.csv": [],
        "d.csv": ["11,2026-01-01,,5,, 1,1e2,5\r"],
    }
    rows = [(n, START + dt.timedelta(days=i), k, line) for i, (n, f) in enumerate(files.items()) for k, line in enumerate([CSV_HEADER, *f], 1)]
    lines = spark.createDataFrame(rows, "file_name string, landed_at timestamp, line_no int, line string")
    lake = Lakehouse(spark, f"{tmp_path}/lake", "unused", use_catalog=False)
    record_file_types(lake, lines.where("file_name < 'b.csv'"))
    # A recorded file is not read again, even if its lines are other ones now.
    record_file_types(lake, lines.selectExpr("file_name", "landed_at", "line_no", "if(file_name = 'a.csv', 'x,x,x,x,x,x,x,x', line) line"))
    found = {(r.file_name[0], r.field): (r.file_type, r.folder_type) for r in field_types(lake).collect()}
    assert len(found) == 32
    assert [found[f, "sale_id"] for f in "abcd"] == [("integer", "integer"), ("integer", "integer"), (None, "integer"), ("integer", "integer")]
    assert [found[f, "sold_at"] for f in "abcd"] == [("time", "time"), ("string", "string"), (None, "string"), ("time", "string")]
    assert [found[f, "product"] for f in "abcd"] == [("integer", "integer"), ("time", "string"), (None, "string"), ("integer", "string")]
    assert [found[f, "price"] for f in "abcd"] == [("integer", "integer"), ("number", "number"), (None, "number"), ("string", "string")]
    assert [found[f, "quantity"] for f in "abcd"] == [("integer", "integer"), ("integer", "integer"), (None, "integer"), ("number", "number")]
    assert found["a", "customer_id"] == (None, None) and found["d", "channel"] == ("string", "string")


@pytest.mark.parametrize("per_task", [3, 1000])
def test_products_bought_together_are_those_of_a_loop(spark, per_task):
    rng = random.Random(4)
    sales = [(rng.choice("abcdefgh"), rng.choice("PQRSTp ")) for _ in range(60)] + [("hot", p) for p in "PQRSTUVWXYZp"] * 2
    sales += [(None, "P"), ("a", None), ("", "")]
    bought = {}
    for customer, product in sales:
        if customer is not None and product is not None:
            bought.setdefault(customer, set()).add(product)
    want = {}
    for a, b in combinations(sorted(set().union(*bought.values())), 2):
        both = sum({a, b} <= s for s in bought.values())
        if both:
            want[a, b] = both, both * len(bought) / (sum(a in s for s in bought.values()) * sum(b in s for s in bought.values()))
    found = products_bought_together(spark.createDataFrame(sales, "customer_id string, product string"), per_task).collect()
    assert len(found) == len(want)
    assert {(r.product_a, r.product_b): (r.customers, pytest.approx(r.lift)) for r in found} == want


def test_pairs_of_products_are_counted_without_their_names(spark):
    sales = spark.createDataFrame([("a", "P"), ("a", "Q")], "customer_id string, product string")
    plan = products_bought_together(sales)._jdf.queryExecution().executedPlan().toString()
    counted = [line for line in plan.splitlines() if "count(" in line and "_a#" in line and "_b#" in line]
    assert counted and not any("product" in line for line in counted)
