"""Silver, merge and mart rules on small rows built here, one dirty case at a time.

All sales, ids and payloads below are made up for the tests.
"""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from brinelake.functions.times import times_before
from brinelake.operators import marts, silver, unify
from brinelake.schemas import CSV_HEADER, TOPIC_RECORD_SCHEMA
from brinelake.sources.csv_drop import bronze_batch
from brinelake.sources.topic import bronze_stream_rows, sales_records

T0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
STAMP = dt.datetime(2026, 3, 2, 3, 0, tzinfo=dt.timezone.utc)


def lines_df(spark, *lines):
    rows = [("f1.csv", T0, 1, CSV_HEADER)] + [("f1.csv", T0, i + 2, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp, line_no int, line string")


def records_df(spark, *payloads, topic="store-sales"):
    rows = []
    for i, p in enumerate(payloads):
        value = None if p is None else (p if isinstance(p, bytes) else (p if isinstance(p, str) else json.dumps(p)).encode("utf-8"))
        rows.append((b"CLI-1", value, topic, 0, i, T0, 0))
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def sale(**changes):
    base = {
        "sale_id": "A1",
        "sold_at": "2026-03-01 10:00:00",
        "customer_id": "CLI-1",
        "product": "Desk",
        "category": "toys",
        "price": 10.0,
        "quantity": 2,
        "channel": "Web_Store",
    }
    base.update(changes)
    return base


def batch_silver(spark, *lines):
    return silver.silver_batch(bronze_batch(lines_df(spark, *lines), STAMP))


def stream_silver(spark, *payloads, topic="store-sales"):
    return silver.silver_stream(bronze_stream_rows(sales_records(records_df(spark, *payloads, topic=topic)), STAMP))


def test_padding_and_case_are_cleaned(spark):
    row = batch_silver(spark, " A1 ,2026-03-01 10:00:00,CLI-1 ,Desk, toys ,10.00,2, web_store ").first()
    assert (row.sale_id, row.customer_id, row.category, row.channel) == ("A1", "CLI-1", "TOYS", "WEB_STORE")
    assert row.line_total == 20.0 and row.unit_price == 10.0 and row.quantity == 2


def test_missing_id_and_bad_prices_are_dropped(spark):
    rows = batch_silver(
        spark,
        ",2026-03-01,CLI-1,Desk,toys,10.00,2,Web",
        "A2,2026-03-01,CLI-1,Desk,toys,0,2,Web",
        "A3,2026-03-01,CLI-1,Desk,toys,-1,2,Web",
        "A4,2026-03-01,CLI-1,Desk,toys,,2,Web",
        "A5,2026-03-01,CLI-1,Desk,toys,abc,2,Web",
        "A6,2026-03-01,CLI-1,Desk,toys,12.50 BRL,2,Web",
        "A7,2026-03-01,CLI-1,Desk,toys,10.00,2,Web",
    ).collect()
    assert [r.sale_id for r in rows] == ["A7"]


def test_blank_id_survives_as_empty_and_collapses(spark):
    rows = batch_silver(spark, " ,2026-03-01,CLI-1,Desk,toys,10.00,2,Web", " ,2026-03-02,CLI-1,Desk,toys,10.00,2,Web")
    assert [r.sale_id for r in rows.collect()] == ["", ""]
    merged = unify.unify(rows, rows.limit(0)).collect()
    assert len(merged) == 1 and merged[0].sold_at == dt.datetime(2026, 3, 2)


def test_quantities(spark):
    rows = {
        r.sale_id: r
        for r in batch_silver(
            spark,
            "Q1,2026-03-01,CLI-1,Desk,toys,10.00,,Web",
            "Q2,2026-03-01,CLI-1,Desk,toys,10.00,-1,Web",
            "Q3,2026-03-01,CLI-1,Desk,toys,10.00,2.7,Web",
        ).collect()
    }
    assert rows["Q1"].quantity is None and rows["Q1"].line_total is None
    assert rows["Q2"].line_total == -10.0
    assert rows["Q3"].quantity == 2 and rows["Q3"].line_total == 20.0
    stream = stream_silver(spark, sale(quantity=2.7), sale(sale_id="Q5", quantity="3")).collect()
    assert [r.quantity for r in stream] == [None, None]


def test_times(spark):
    rows = {
        r.sale_id: r.sold_at
        for r in batch_silver(
            spark,
            "T1,2026-03-01T10:00:00,c,p,k,1,1,w",
            "T2,2026-03-01,c,p,k,1,1,w",
            "T3,2026-02-30 09:00:00,c,p,k,1,1,w",
            "T4,31/12/2026 10:00,c,p,k,1,1,w",
            "T5,2026-03-01 10:00:00.250,c,p,k,1,1,w",
            "T6,2026-03-01T10:00:00Z,c,p,k,1,1,w",
        ).collect()
    }
    assert rows == {
        "T1": dt.datetime(2026, 3, 1, 10),
        "T2": dt.datetime(2026, 3, 1),
        "T3": None,
        "T4": None,
        "T5": dt.datetime(2026, 3, 1, 10, 0, 0, 250000),
        "T6": None,
    }
    stream = {
        r.sale_id: r.sold_at
        for r in stream_silver(
            spark,
            sale(sale_id="S1", sold_at="2026-03-01T10:00:00Z"),
            sale(sale_id="S2", sold_at="1772000000"),
            sale(sale_id="S3", sold_at="2026/03/01 10:00"),
            sale(sale_id="S4", sold_at=""),
        ).collect()
    }
    assert stream == {"S1": dt.datetime(2026, 3, 1, 10), "S2": None, "S3": None, "S4": None}


def test_tabs_and_no_break_spaces_are_kept(spark):
    row = batch_silver(spark, "\tA1,2026-03-01,CLI-1,Desk,toys\t,10.00,2, Web").first()
    assert row.sale_id == "\tA1" and row.category == "TOYS\t" and row.channel == " WEB"


def test_message_payload_rules(spark):
    rows = stream_silver(
        spark,
        "{oops",
        '[{"sale_id": "X"}]',
        "",
        None,
        '{"sale_id": "P1", "price": "10.00", "quantity": 1}',
        '{"Sale_Id": "P2", "price": 10.0, "quantity": 1}',
        sale(sale_id="P3", price="NaN"),
        b'{"sale_id": "P4", "product": "D\xffesk", "price": 10.0, "quantity": 1}',
        sale(sale_id="P5", coupon="X", device={"os": "web"}),
        sale(sale_id="P6"),
        sale(sale_id=12),
        '{"sale_id": "P8", "price": 10.0, "quantity": 1} and more',
        '{"sale_id": "P9", "price": 10.0, "quantity": 1}\n',
        sale(sale_id="P7", category={"name": "toys"}, customer_id=7),
    )
    rows = {r.sale_id: r for r in rows.collect()}
    assert set(rows) == {"P3", "P4", "P5", "P6", "P7", "P9"}
    assert rows["P7"].category is None and rows["P7"].customer_id is None
    assert math.isnan(rows["P3"].unit_price) and math.isnan(rows["P3"].line_total)
    assert rows["P4"].product == "D�esk"
    sandbox = stream_silver(spark, sale(), topic="store-sales-sandbox")
    assert sandbox.count() == 0


def test_strict_mode_lists_and_fails(spark):
    bronze_b = bronze_batch(lines_df(spark, "A1,nope,c,p,k,abc,1,w", "A2,2026-03-01,c,p,k,10,1,w"), STAMP)
    bronze_s = bronze_stream_rows(records_df(spark, sale(sale_id="S1", sold_at="later")), STAMP)
    found = {(r.feed, r.field, r.value) for r in silver.strict_violations(bronze_b, bronze_s).collect()}
    assert found == {("batch", "price", "abc"), ("stream", "sold_at", "later")}
    with pytest.raises(silver.StrictValidationError):
        silver.assert_strict(bronze_b, bronze_s)


def test_survivor_order(spark):
    batch = batch_silver(
        spark,
        "D1,2026-03-01 10:00:00,CLI-1,Desk,toys,10.00,1,Web",
        "D1,2026-03-02 10:00:00,CLI-9,Desk,toys,10.00,1,Web",
        "D2,2026-03-01 10:00:00,CLI-1,Desk,toys,10.00,1,Web",
        "D3,,CLI-1,Desk,toys,10.00,1,Web",
        "D3,2026-01-01,CLI-2,Desk,toys,10.00,1,Web",
    )
    stream = stream_silver(spark, sale(sale_id="D2", customer_id="CLI-5"))
    won = {r.sale_id: r for r in unify.unify(batch, stream).collect()}
    assert won["D1"].customer_id == "CLI-9"
    assert won["D2"].customer_id == "CLI-5" and won["D2"]._source == "STREAMING_KAFKA"
    assert won["D3"].customer_id == "CLI-2"


def test_marts_round_exactly(spark):
    rows = batch_silver(
        spark,
        "M1,2026-03-01,c,p,k,1.00,1,w",
        "M2,2026-03-01,c,p,k,1.01,1,w",
        "M3,2026-03-02,c,p,k,10.00,1,w",
        "M4,2026-03-02,c,p,k,20.00,3,w",
    )
    daily = {r.sale_date: r for r in marts.daily_category(rows).collect()}
    assert daily[dt.date(2026, 3, 1)].avg_line_total == 1.01
    assert daily[dt.date(2026, 3, 2)].avg_line_total == 35.0
    assert daily[dt.date(2026, 3, 2)].revenue == 70.0 and daily[dt.date(2026, 3, 2)].units == 4
    channel = marts.channel_category(rows.where(F.col("sale_id").isin("M3", "M4"))).first()
    assert channel.avg_unit_price == 15.0 and channel.orders == 2


def test_nan_totals_are_skipped_but_counted(spark):
    rows = stream_silver(spark, sale(sale_id="N1", price="NaN"), sale(sale_id="N2", price=10.0, quantity=1))
    day = marts.daily_category(rows).first()
    assert day.orders == 2 and day.revenue == 10.0 and day.avg_line_total == 10.0
    only_nan = marts.daily_category(rows.where(F.col("sale_id") == "N1")).first()
    assert only_nan.orders == 1 and only_nan.revenue is None and only_nan.avg_line_total is None


def test_times_before_counts_like_a_search_through_all_of_them(spark):
    day = [dt.datetime(2026, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 13)]
    for count in (1, 2, 5, 11):
        times = sorted([*day[1 : count + 1], day[1]])
        rows = spark.createDataFrame([(t,) for t in [*day, None]], "time timestamp")
        found = rows.select("time", times_before(F.col("time"), times), times_before(F.col("time"), times, including=True)).collect()
        assert [r[1] for r in found] == [*(sum(t < d for t in times) for d in day), 0]
        assert [r[2] for r in found] == [*(sum(t <= d for t in times) for d in day), 0]
