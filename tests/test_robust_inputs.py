"""Inputs that come in another file layout, late, very large or damaged."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from brinelake import queries
from brinelake.functions.payload import parse_payload, payload_field
from brinelake.operators.marts import channel_category, daily_category
from brinelake.operators.unify import keep_first, survivor_order
from brinelake.plans.upsert import UnifiedTable
from brinelake.schemas import SILVER_SCHEMA, TABLE_ORDER
from brinelake.sources.inputs import read_input
from brinelake.streaming.csv_drop import csv_drop_stream, land_csv_drop
from tests.helpers import as_multiset, diff


def sale(sale_id, price, quantity=1):
    when = dt.datetime(2026, 2, 1, 12)
    return (sale_id, when, "C", "P", "CAT", float(price), quantity, round(float(price) * quantity, 2), "WEB", when, "batch")


def test_part_files_give_the_same_tables(spark, data_dir, tmp_path):
    single = os.path.join(data_dir, "sf0.001")
    for name in (queries.LINES, queries.MESSAGES):
        read_input(spark, single, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    one, many = (queries.refresh_into(spark, folder, queries.new_lakehouse(spark)) for folder in (single, str(tmp_path)))
    for name in TABLE_ORDER:
        left, right = (lake.read(name).drop("_ingested_at").collect() for lake in (one, many))
        assert left and sorted(map(str, left)) == sorted(map(str, right)), diff(left, right)


def test_large_totals_and_small_prices_count(spark):
    sales = spark.createDataFrame([sale("a", 2e15), sale("b", 10), sale("c", 0.0049999)], SILVER_SCHEMA)
    assert daily_category(sales).first()["revenue"] == 2e15 + 10
    assert channel_category(sales.where("sale_id = 'c'")).first()["avg_unit_price"] == 0.0


def test_a_late_file_is_read_under_its_own_name(spark, tmp_path):
    header = "sale_id,sold_at,customer_id,product,category,price,quantity,channel\n"
    for name, age in {"new one+.csv": 0, "old é.csv": 30 * 86_400}.items():
        path = tmp_path / "drop" / name
        path.parent.mkdir(exist_ok=True)
        path.write_text(header + "1,,,,,1,1,\n", encoding="utf-8")
        os.utime(path, (path.stat().st_mtime - age,) * 2)
        land_csv_drop(csv_drop_stream(spark, str(tmp_path / "drop")), f"{tmp_path}/sink", f"{tmp_path}/progress")
    assert {r["file_name"] for r in spark.read.parquet(f"{tmp_path}/sink").collect()} == {"new one+.csv", "old é.csv"}


def test_price_texts(spark):
    prices = spark.createDataFrame([('{"price": "NaN"}',), ('{"price": "Infinity"}',), ('{"price": "12.50"}',), ('{"price": 7}',)], "text string")
    got = [r[0] for r in prices.select(payload_field(parse_payload(F.col("text")), "price")).collect()]
    assert got[0] != got[0] and got[1:] == [None, None, 7.0]


def test_a_reopened_table_keeps_its_rows(spark, tmp_path):
    path = f"{tmp_path}/unified"
    UnifiedTable(spark, path).rebuild(spark.createDataFrame([sale(f"s{i}", 5) for i in range(40)], SILVER_SCHEMA))
    again = UnifiedTable(spark, path)
    again.merge(spark.createDataFrame([sale("new", 5)], SILVER_SCHEMA))
    assert again.read().count() == UnifiedTable(spark, path).read().count() == 41


def test_merged_layers_equal_one_merge(spark, tmp_path):
    rng = random.Random(3)
    table, every, stopped = UnifiedTable(spark, f"{tmp_path}/unified"), [], []
    assert table.read().count() == 0 and table.layers() == []
    for i in range(9):
        new = [sale(f"s{rng.randrange(60)}", rng.randrange(1, 9)) for _ in range(400 if i == 0 else 12)]
        every += new
        table.merge(spark.createDataFrame(new, SILVER_SCHEMA))
        if i == 5:  # as a fold that was stopped leaves it
            stopped = [f"{tmp_path}/unified/layer-1-{table.layers()[-1].last + 1}"]
            os.makedirs(stopped[0])
        if i % 2:
            assert table.remove_folded() in ([], stopped)
    want = as_multiset(keep_first(spark.createDataFrame(every, SILVER_SCHEMA), ["sale_id"], survivor_order()).collect())
    assert as_multiset(table.read().collect()) == want
    again = UnifiedTable(spark, f"{tmp_path}/unified")
    again.merge(spark.createDataFrame(every[-12:], SILVER_SCHEMA))
    again.fold()
    assert len(again.layers()) == 1 and as_multiset(again.read().collect()) == want
    # Layers that another object has written are left to their owner.
    left = again.remove_folded()
    assert left and all(os.path.isdir(folder) for folder in left) and as_multiset(again.read().collect()) == want


def test_the_oldest_of_equal_rows_stays(spark, tmp_path):
    table = UnifiedTable(spark, f"{tmp_path}/unified")
    row = spark.createDataFrame([sale("a", 5)], SILVER_SCHEMA)
    for day in (3, 1, 2):
        table.merge(row.withColumn("_ingested_at", F.lit(dt.datetime(2026, 1, day))))
    assert [r._ingested_at.day for r in table.read().collect()] == [3]
