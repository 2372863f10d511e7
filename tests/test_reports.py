"""Reports and serving reads, each checked against a plain Python recomputation."""

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from brinelake import queries
from brinelake.schemas import TABLE_ORDER
from tests import model
from tests.helpers import as_multiset, diff

CENT = Decimal("0.01")


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def unified(spark, folder):
    return [r.asDict() for r in queries.silver_unified(spark, folder).collect()]


@pytest.fixture(scope="module")
def records(folder):
    return pq.read_table(f"{folder}/sale_messages.parquet").to_pylist()


def money(values):
    ds = [Decimal(repr(v)) for v in values if v is not None and not math.isnan(v)]
    return float(sum(ds).quantize(CENT, ROUND_HALF_UP)) if ds else None


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_daily_channel_and_monthly(spark, folder, unified):
    by_day = defaultdict(list)
    by_month = defaultdict(list)
    for r in unified:
        day = r["sold_at"].date() if r["sold_at"] else None
        by_day[(day, r["channel"])].append(r)
        by_month[(day.replace(day=1) if day else None, r["category"])].append(r)
    want = [(d, c, len(rs), money([x["line_total"] for x in rs])) for (d, c), rs in by_day.items()]
    got = rows_of(queries.daily_channel_revenue(spark, folder))
    assert as_multiset(got) == as_multiset(want), diff(got, want)
    want = [
        (m, c, len(rs), sum(x["quantity"] for x in rs if x["quantity"] is not None) if any(x["quantity"] is not None for x in rs) else None, money([x["line_total"] for x in rs]))
        for (m, c), rs in by_month.items()
    ]
    got = rows_of(queries.monthly_category_revenue(spark, folder))
    assert as_multiset(got) == as_multiset(want), diff(got, want)


def test_customer_summary(spark, folder, unified):
    groups = defaultdict(list)
    for r in unified:
        groups[r["customer_id"]].append(r)
    want = []
    for c, rs in groups.items():
        qs = [x["quantity"] for x in rs if x["quantity"] is not None]
        times = [x["sold_at"] for x in rs if x["sold_at"] is not None]
        want.append(
            (c, len(rs), sum(qs) if qs else None, money([x["line_total"] for x in rs]),
             min(times) if times else None, max(times) if times else None,
             len({x["channel"] for x in rs if x["channel"] is not None}))
        )
    got = rows_of(queries.customer_sales_summary(spark, folder))
    assert as_multiset(got) == as_multiset(want), diff(got, want)


def test_serving_orders(spark, folder, unified):
    by_id = sorted(unified, key=lambda r: r["sale_id"])
    got = queries.sales_by_id(spark, folder).orderBy("position").collect()
    assert [r.sale_id for r in got] == [r["sale_id"] for r in by_id]
    assert [r.position for r in got] == list(range(1, len(by_id) + 1))
    latest = sorted(unified, key=lambda r: (r["sold_at"] is None, -(r["sold_at"] or dt.datetime(1970, 1, 1)).timestamp(), r["sale_id"]))[:10]
    got = queries.latest_sales(spark, folder).orderBy("rank").collect()
    assert [(r.rank, r.sale_id) for r in got] == [(i + 1, r["sale_id"]) for i, r in enumerate(latest)]
    daily = queries.daily_mart_ordered(spark, folder).orderBy("position").collect()
    keys = [(r.sale_date, r.revenue, r.category) for r in daily]
    def order_key(k):
        d, rev, cat = k
        return (d is None, -(d.toordinal() if d else 0), rev is None, -(rev or 0), cat is None, cat or "")
    assert keys == sorted(keys, key=order_key)
    assert [r.position for r in daily] == list(range(1, len(daily) + 1))


def test_lookups(spark, folder, unified):
    start, end = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 8)
    want = sorted(r["sale_id"] for r in unified if r["sold_at"] is not None and start <= r["sold_at"] < end)
    assert sorted(r.sale_id for r in queries.sales_in_period(spark, folder).collect()) == want
    want = sorted(r["sale_id"] for r in unified if r["customer_id"] == "CLI-000")
    assert sorted(r.sale_id for r in queries.customer_sales_lookup(spark, folder).collect()) == want
    latest = {}
    for r in unified:
        key = (r["sold_at"] is None, -(r["sold_at"].timestamp() if r["sold_at"] else 0), r["sale_id"])
        if r["customer_id"] not in latest or key < latest[r["customer_id"]][0]:
            latest[r["customer_id"]] = (key, r["sale_id"])
    got = {r.customer_id: r.sale_id for r in queries.dedup_by_key(spark, folder).collect()}
    assert got == {c: v[1] for c, v in latest.items()}


def test_top_categories_and_channel_totals(spark, folder):
    daily = [r for r in queries.gold_daily_category(spark, folder).collect() if r.sale_date and r.revenue is not None]
    per_day = defaultdict(list)
    for r in daily:
        per_day[r.sale_date].append(r)
    want = []
    for d, rs in per_day.items():
        rs.sort(key=lambda r: (-r.revenue, r.category is None, r.category or ""))
        want += [(d, i + 1, r.category, r.revenue) for i, r in enumerate(rs[:3])]
    got = rows_of(queries.top_categories_per_day(spark, folder))
    assert as_multiset(got) == as_multiset(want), diff(got, want)
    totals = defaultdict(list)
    for r in queries.gold_channel_category(spark, folder).collect():
        totals[r.channel].append(r.revenue)
    want = [(c, money(v)) for c, v in totals.items()]
    got = rows_of(queries.revenue_by_channel(spark, folder))
    assert as_multiset(got) == as_multiset(want), diff(got, want)


def test_quality_reports_add_up(spark, folder):
    lake = queries.published(spark, folder)
    summary = {(r.feed, r.reason): r.rows for r in queries.quality_summary(spark, folder).collect()}
    assert sum(v for (f, _), v in summary.items() if f == "batch") == lake.read("bronze_batch").count()
    assert sum(v for (f, _), v in summary.items() if f == "stream") == lake.read("bronze_stream").count()
    assert summary[("batch", "kept")] == lake.read("silver_batch").count()
    assert summary[("stream", "kept")] == lake.read("silver_stream").count()
    rejected = Counter((r.feed, r.reason) for r in queries.rejected_sales(spark, folder).collect())
    assert rejected == Counter({k: v for k, v in summary.items() if k[1] != "kept"})


def test_estimates_are_within_bounds(spark, folder):
    exact = {(r.sale_date, r.category): r.orders for r in queries.gold_daily_category(spark, folder).collect()}
    approx = {(r.sale_date, r.category): r.approx_orders for r in queries.approx_orders_by_day_category(spark, folder).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert approx[k] == n if n < 100 else abs(approx[k] - n) <= 0.05 * n
    customers = defaultdict(set)
    for r in queries.silver_unified(spark, folder).collect():
        customers[r.channel].add(r.customer_id)
    got = {r.channel: r.approx_customers for r in queries.approx_customers_by_channel(spark, folder).collect()}
    for ch, ids in customers.items():
        n = len(ids - {None})
        assert got[ch] == n if n < 100 else abs(got[ch] - n) <= 0.05 * n


def test_tables_and_catalog(spark, folder):
    checks = {r.check: r.ok for r in queries.gold_consistency_check(spark, folder).collect()}
    assert checks == {"ids_unique": True, "daily_orders": True, "channel_orders": True, "revenue": True}
    counts = {r.table_name: r.rows for r in queries.refresh_end_to_end(spark, folder).collect()}
    assert list(counts) == TABLE_ORDER or set(counts) == set(TABLE_ORDER)
    layers = defaultdict(int)
    for r in queries.layer_row_counts(spark, folder).collect():
        layers[r.table_name] += r.rows
    assert dict(layers) == {k: v for k, v in counts.items() if v}
    assert sorted(r.table_name for r in queries.catalog_listing(spark, folder).collect()) == sorted(TABLE_ORDER)
    props = queries.table_properties(spark, folder).collect()
    assert len(props) == 21 and all(r.value == "merge-on-read" for r in props)
    assert {r.table_name: r.present for r in queries.table_exists(spark, folder).collect()}["no_such_table"] is False
    batch = queries.silver_batch(spark, folder)
    appended = queries.table_append(spark, folder)
    assert as_multiset(rows_of(appended)) == {k: 2 * v for k, v in as_multiset(rows_of(batch)).items()}
    assert as_multiset(rows_of(queries.table_overwrite(spark, folder))) == as_multiset(rows_of(batch))
    twice = {(r.table_name, r.run): r.rows for r in queries.refresh_rerun(spark, folder).collect()}
    assert all(twice[(t, 1)] == twice[(t, 2)] and twice[(t, 2)] > 0 for t in TABLE_ORDER)


def test_union_by_name_matches_columns_by_name(spark, folder):
    lake = queries.published(spark, folder)
    stacked = queries.union_by_name(spark, folder)
    assert stacked.columns == lake.read("silver_batch").columns
    want = rows_of(lake.read("silver_batch")) + rows_of(lake.read("silver_stream"))
    assert as_multiset(rows_of(stacked)) == as_multiset(want)
    with pytest.raises(Exception):
        from brinelake.operators.unify import union_feeds

        union_feeds(lake.read("silver_batch"), lake.read("silver_stream").drop("channel")).columns
