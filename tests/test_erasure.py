"""Erasing customers. The sales are made up for the test."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from brinelake import queries
from brinelake.plans.erasure import erase_customers
from brinelake.plans.lakehouse import Lakehouse
from brinelake.plans.refresh import run_refresh, table_counts
from brinelake.schemas import CSV_HEADER, TABLE_ORDER
from brinelake.storage import new_folder, new_schema_name
from brinelake.streaming.landing import recorded_topic_stream

LINES = "file_name string, line_no int, line string, landed_at timestamp"
RECORDS = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
START = dt.datetime(2026, 1, 1)


def lines(spark, sales):
    rows = [CSV_HEADER, *(f"{sale},2026-01-0{day} 10:00:00,{customer},Pen,Office,{price},1,Web" for sale, customer, day, price in sales)]
    return spark.createDataFrame([("a.csv", i, line, START) for i, line in enumerate(rows, 1)], LINES)


def deliver(spark, topic, first, sales):
    fields = ("sale_id", "customer_id", "sold_at", "price", "quantity")
    bodies = [json.dumps(dict(zip(fields, (sale, customer, f"2026-01-0{day} 10:00:00", price, 1)))) for sale, customer, day, price in sales]
    rows = [(None, body.encode(), "store-sales", 0, first + i, START, 0) for i, body in enumerate([*bodies, "{broken"])]
    spark.createDataFrame(rows, RECORDS).write.mode("append").parquet(topic)


@pytest.mark.parametrize("use_catalog", [True, False])
def test_erased_customers_leave_every_layer_for_good(spark, use_catalog):
    topic, root = new_folder(spark, "topic"), new_folder(spark, "lake")
    stream = lambda: recorded_topic_stream(spark, topic)
    lake = Lakehouse(spark, root, new_schema_name(), use_catalog=use_catalog)
    files = lines(spark, [("S1", "ann", 1, 2), ("S2", "  bob ", 1, 3), ("S3", "", 1, 4), ("S4", "bob", 1, 0), ("S5", "Bob", 1, 5)])
    # Bob's message wins sale S1 over Ann's line until it is erased.
    deliver(spark, topic, 0, [("S1", "bob", 2, 9), ("S6", "bob ", 2, 1), ("S7", None, 2, 1), ("S8", "ann", 2, 0.5)])
    run_refresh(lake, files, stream)
    assert {r.sale_id: r.customer_id for r in lake.read("silver_unified").collect()}["S1"] == "bob"

    requests = spark.createDataFrame([(" bob  ",), ("bob",), (None,), ("nobody",)], "customer_id string")
    assert erase_customers(lake, requests) == []

    def check(extra=()):
        unified = {r.sale_id: r.customer_id for r in lake.read("silver_unified").collect()}
        assert unified == {"S1": "ann", "S3": None, "S5": "Bob", "S7": None, "S8": "ann", **dict(extra)}
        assert lake.read("bronze_batch").count() == 3 and lake.read("bronze_stream").count() == 3 + 2 * len(extra)
        assert lake.read("gold_daily_category").agg(F.sum("orders")).first()[0] == len(unified)

    check()
    assert not spark.read.option("recursiveFileLookup", "true").text(f"{root}/tables").where(F.col("value").contains("bob")).count()
    # The next refreshes land only new records, and still none of Bob's.
    deliver(spark, topic, 5, [("S9", "cleo", 3, 1), ("S10", "bob", 3, 1)])
    for options in ({}, {"incremental": True}, {"full": True}):
        run_refresh(lake, files, stream, **options)
        check({"S9": "cleo"}.items())


def test_erasure_equals_a_refresh_without_the_customers(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = {r.table_name: (r.rows_before, r.rows_after) for r in queries.customer_erasure(spark, folder).collect()}
    assert [*got] and set(got) == set(TABLE_ORDER)
    full = {r.table_name: r.rows for r in table_counts(queries.published(spark, folder)).collect()}
    assert {t: b for t, (b, _) in got.items()} == full
    asked = {r[0].strip(" ") for r in spark.read.parquet(f"{folder}/erasure_requests.parquet").select("customer_id").collect() if r[0]}
    for name in ("silver_batch", "silver_stream"):
        kept = [r for r in queries.published(spark, folder).read(name).select("customer_id").collect() if r[0] not in asked]
        assert got[name][1] == len(kept)
