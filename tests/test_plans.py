"""Physical plan shape of the core jobs: what makes them hold up at scale."""

import contextlib
import io

import pytest

from brinelake import queries
from brinelake.operators import marts, silver, unify
from brinelake.sources.csv_drop import bronze_batch
from brinelake.sources.topic import bronze_stream_rows, sales_records


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def raw_chain(spark, folder):
    lines = queries.lines_of(spark, folder)
    records = queries.records_of(spark, folder)
    batch = silver.silver_batch(bronze_batch(lines, numeric_fields=["quantity"]))
    stream = silver.silver_stream(bronze_stream_rows(sales_records(records)))
    return batch, stream, unify.unify(batch, stream)


def test_no_python_in_the_core_plans(raw_chain):
    _, _, merged = raw_chain
    text = plan(marts.daily_category(merged)) + plan(marts.channel_category(merged))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert python_node not in text


def test_merge_limits_each_key_before_the_shuffle(raw_chain):
    _, _, merged = raw_chain
    lines = merged._jdf.queryExecution().executedPlan().toString().splitlines()

    def first(marker):
        return next(i for i, line in enumerate(lines) if marker in line)

    # The tree prints parents first: Final limit, then the shuffle on sale_id, then the
    # Partial limit that keeps one row per key in each task before the shuffle.
    final = first("row_number(), 1, Final")
    shuffle = first("Exchange hashpartitioning(sale_id")
    partial = first("row_number(), 1, Partial")
    assert final < shuffle < partial


def test_messages_are_parsed_once_per_record(raw_chain):
    _, stream, _ = raw_chain
    physical = stream._jdf.queryExecution().executedPlan().toString()
    assert physical.count("from_json(") == 1
    assert "Generate inline" in physical


def test_marts_aggregate_partially_before_shuffling(raw_chain):
    _, _, merged = raw_chain
    text = plan(marts.daily_category(merged))
    assert "partial_sum" in text and "partial_count" in text


def test_scans_push_filters_and_prune_columns(spark, folder):
    lookup = queries.sales_in_period(spark, folder)
    text = plan(lookup)
    assert "PushedFilters: [IsNotNull(sold_at), GreaterThanOrEqual(sold_at" in text
    daily = marts.daily_category(queries.silver_unified(spark, folder))
    read_schema = [line for line in plan(daily).splitlines() if line.startswith("ReadSchema")][0]
    assert "customer_id" not in read_schema and "product" not in read_schema and "_ingested_at" not in read_schema


def test_a_parsed_message_is_searched_once_for_all_fields(raw_chain):
    _, stream, _ = raw_chain
    physical = stream._jdf.queryExecution().executedPlan().toString()
    assert ", $.sale_id" not in physical and physical.count("try_variant_get(p#") == 1
