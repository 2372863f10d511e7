"""Reports on when customers buy and when records arrive, recomputed in Python."""

import datetime as dt
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from brinelake import queries


def test_cohorts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    sales = [r for r in queries.silver_unified(spark, folder).collect() if r["customer_id"] is not None and r["sold_at"]]
    months = defaultdict(lambda: defaultdict(list))
    for r in sales:
        months[r["customer_id"]][r["sold_at"].year * 12 + r["sold_at"].month - 1].append(r["line_total"])
    size, buyers, spent = defaultdict(int), defaultdict(int), defaultdict(list)
    for by_month in months.values():
        first = min(by_month)
        size[first] += 1
        for month, totals in by_month.items():
            buyers[first, month - first] += 1
            spent[first, month - first] += [Decimal(repr(t)) for t in totals if t is not None and t == t]
    want = {
        (dt.date(m // 12, m % 12 + 1, 1), since): (size[m], n, float(sum(spent[m, since]).quantize(Decimal("0.01"), ROUND_HALF_UP)) if spent[m, since] else None)
        for (m, since), n in buyers.items()
    }
    got = {(r["cohort_month"], r["months_since"]): (r["cohort_size"], r["customers"], r["revenue"]) for r in queries.customer_cohort_retention(spark, folder).collect()}
    assert got == want
