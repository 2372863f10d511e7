"""Fields added to the silver tables after the first refresh. The sales are made up for the test."""

import datetime as dt
import json
from collections import Counter

import pytest

from brinelake import queries
from brinelake.functions.payload import AddedField
from brinelake.plans.added_fields import add_fields
from brinelake.plans.lakehouse import Lakehouse
from brinelake.plans.refresh import run_refresh
from brinelake.schemas import CSV_HEADER, SILVER_COLUMNS
from brinelake.storage import new_folder, new_schema_name
from brinelake.streaming.landing import recorded_topic_stream
from tests.helpers import as_multiset

LINES = "file_name string, line_no int, line string, landed_at timestamp"
RECORDS = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
START = dt.datetime(2026, 1, 1)


def deliver(spark, topic, first, tails):
    bodies = ['{"sale_id": "%s", "sold_at": "2026-01-02", "price": 2, "quantity": 1%s}' % t for t in tails]
    rows = [(None, body.encode(), "store-sales", 0, first + i, START, 0) for i, body in enumerate(bodies)]
    spark.createDataFrame(rows, RECORDS).write.mode("append").parquet(topic)


@pytest.mark.parametrize("use_catalog", [True, False])
def test_past_and_later_sales_get_the_fields(spark, use_catalog):
    topic = new_folder(spark, "topic")
    stream = lambda: recorded_topic_stream(spark, topic)
    lake = Lakehouse(spark, new_folder(spark, "lake"), new_schema_name(), use_catalog=use_catalog)
    lines = [("a.csv", i, line, START) for i, line in enumerate([CSV_HEADER, "F1,2026-01-01,ann,Pen,Office,3,1,Web"], 1)]
    files = spark.createDataFrame(lines, LINES)
    deliver(spark, topic, 0, [
        ("M1", ', "coupon": " ten ", "device": {"os": "ios", "build": 7}'),
        ("M2", ', "Coupon": "ten", "device": {"OS": "ios", "build": 7.0}'),
        ("M3", ', "coupon": 10, "device": "ios"'),
        ("M4", ', "coupon": null, "device": [{"os": "ios"}]'),
        ("M5", ', "coupon": "", "device": {"os": {"a": 1}, "build": 3000000000}'),
        ("M6", ""),
        # Equal but for the added fields: nulls come last, then the smallest decide.
        ("M7", ""), ("M7", ', "coupon": "b", "device": {"build": 1}'), ("M7", ', "coupon": "a", "device": {"build": 9}'), ("M7", ', "coupon": "a", "device": {"build": 8}'),
    ])
    run_refresh(lake, files, stream, incremental=True)
    before = {t: as_multiset(lake.read(t).collect()) for t in ("silver_unified", "gold_daily_category", "gold_channel_category")}
    want = {
        "F1": (None, None, None), "M1": (" ten ", "ios", 7), "M2": (None, None, None), "M3": (None, None, None),
        "M4": (None, None, None), "M5": ("", None, None), "M6": (None, None, None), "M7": ("a", None, 8),
    }

    def found():
        assert lake.read("silver_stream").columns == lake.read("silver_unified").columns == [*SILVER_COLUMNS, "coupon", "device_os", "device_build"]
        return {r.sale_id: (r.coupon, r.device_os, r.device_build) for r in lake.read("silver_unified").collect()}

    for _ in range(2):  # the second time, all fields are there already
        add_fields(lake, queries.PROMO_FIELDS)
        assert found() == want
    after = {t: as_multiset(lake.read(t).drop("coupon", "device_os", "device_build").collect()) for t in before}
    assert after == before
    for i, options in enumerate(({"incremental": True}, {}, {"full": True})):
        deliver(spark, topic, 20 + i, [(f"N{i}", ', "coupon": "new"')])
        run_refresh(lake, files, stream, **options)
        want[f"N{i}"] = ("new", None, None)
        assert found() == want
    add_fields(lake, [AddedField("device_build_is_true", "device.build", "boolean")])
    assert lake.read("silver_unified").columns[-1] == "device_build_is_true"


def test_recorded_sales_get_what_their_messages_say(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    sent = {}
    for r in queries.published(spark, folder).read("bronze_stream").select("raw_payload").collect():
        try:
            sale = json.loads(r[0])
            device = sale.get("device") or {}
            sent.setdefault(sale["sale_id"].strip(" "), set()).add((sale.get("coupon"), device.get("os"), device.get("build")))
        except (AttributeError, KeyError, TypeError, ValueError):
            continue
    rows = queries.promo_fields_backfill(spark, folder).collect()
    old = queries.silver_unified(spark, folder).drop("_ingested_at").collect()
    assert as_multiset(tuple(r)[:9] + (r._source,) for r in rows) == as_multiset(old)
    filled = Counter(r._source for r in rows if r.coupon is not None)
    assert filled["STREAMING_KAFKA"] > 20 and set(filled) == {"STREAMING_KAFKA"}
    for r in rows:
        if r._source == "STREAMING_KAFKA":
            assert (r.coupon, r.device_os, r.device_build) in sent[r.sale_id]
