"""Sales recovered from rejected messages, against a plain Python reading of the same bodies."""

import datetime as dt
import json
import re

from brinelake import queries
from brinelake.operators.silver import conform, stream_fields
from brinelake.plans.recovery import recover_rejected
from brinelake.plans.refresh import run_refresh
from brinelake.schemas import SALE_FIELDS, TOPIC_RECORD_SCHEMA
from brinelake.streaming.landing import recorded_topic_stream

PLACE = ("_kafka_partition", "_kafka_offset")
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def leniently(body):
    """(sale_id, price, quantity) of a body, or None if it stays rejected."""
    try:
        sale = json.loads(body, object_pairs_hook=lambda pairs: ("object", pairs))
    except (TypeError, ValueError):
        return None
    if isinstance(sale, list) and len(sale) == 1:
        sale = sale[0]
    if not isinstance(sale, tuple):
        return None
    found = {}
    for name in SALE_FIELDS:
        values = [v for k, v in sale[1] if k == name] + [v for k, v in sale[1] if k.lower() == name]
        found[name] = values[0] if values else None
    number = lambda v: float(v) if type(v) in (int, float) or isinstance(v, str) and NUMBER.fullmatch(v) else None
    price, quantity = number(found["price"]), number(found["quantity"])
    if not isinstance(found["sale_id"], str) or price is None or not price > 0:
        return None
    return found["sale_id"].strip(" "), price, None if quantity is None else int(quantity)


def test_recovered_sales_are_merged_and_the_others_stay(spark, data_dir, tmp_path):
    """The first bodies are made up for the test; the others are recorded ones."""
    bodies = [
        '{"sale_id":"R1","price":"12.50","quantity":"2.7","sold_at":"2026-01-02"}',
        '{"SALE_ID":" R2 ","Price":3,"PRICE":4,"quantity":2.5}',
        '[{"sale_id":"R3","price":1e1,"quantity":1}]',
        '[{"sale_id":"R4","price":1},{"sale_id":"R5","price":1}]',
        '{"sale_id":"R6","price":null,"Price":3}',
        '{"sale_id":"R7","price":"12 BRL"}',
        '{"sale_id":"R8","price":5,"sold_at":"2026-01-03"}',
        '{"sale_id":"R8","price":"6","sold_at":"2026-01-02"}',
        '{"sale_id":"R9","price":5,"sold_at":"2026-01-01"}',
        '{"sale_id":"R9","price":"6","sold_at":"2026-01-02"}',
        '{"sale_id":"R9","price":"6","sold_at":"2026-01-02"}',
        '{"sale_id":"R10","price":"6"} x', "[]", "[null]", "", "7", None,
    ]
    at = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    made = [(None, b if b is None else bytearray(b, "utf-8"), "store-sales", 99, i, at, 0) for i, b in enumerate(bodies)]
    recorded = queries.records_of(spark, f"{data_dir}/sf0.001").select(*TOPIC_RECORD_SCHEMA.fieldNames())
    spark.createDataFrame(made, TOPIC_RECORD_SCHEMA).unionByName(recorded).write.parquet(f"{tmp_path}/topic")
    lake = queries.new_lakehouse(spark, "recovery")
    run_refresh(lake, queries.lines_of(spark, f"{data_dir}/sf0.001"), lambda: recorded_topic_stream(spark, f"{tmp_path}/topic"))
    bronze = lake.read("bronze_stream").collect()
    passing = conform(stream_fields(lake.read("bronze_stream"), PLACE), allow_zulu=True, carry=PLACE)
    cleaned = {tuple(r) for r in passing.select(*PLACE).collect()}
    found = {(r.partition, r.offset): r for r in recover_rejected(lake).collect()}
    want = {}
    for r in bronze:
        sale = leniently(r.raw_payload)
        if sale and (r._kafka_partition, r._kafka_offset) not in cleaned:
            want[r._kafka_partition, r._kafka_offset] = sale
    assert {k: (r.sale_id, r.unit_price, r.quantity) for k, r in found.items()} == want
    assert {o: r.merged for (p, o), r in found.items() if p == 99} == {0: True, 1: True, 2: True, 7: False, 9: True, 10: True}
    unified = {r.sale_id: r.unit_price for r in lake.read("silver_unified").collect()}
    assert (unified["R1"], unified["R2"], unified["R8"], unified["R9"]) == (12.5, 3.0, 5.0, 6.0)
    assert lake.read("quarantine_unrecovered").count() == len(bronze) - len(cleaned) - len(found)
