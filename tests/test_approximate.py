"""Approximate queries stay inside their stated error bounds on the real tables."""

from __future__ import annotations

import math

from saffron.operators import sales
from saffron.plans import jobs


def test_approx_daily_order_counts_bounds(spark, medium):
    approx = {r.date: r.n_orders_approx for r in jobs.approx_daily_order_counts(spark, medium).collect()}
    exact = {r.date: r.n_orders for r in jobs.daily_sales(spark, medium).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        if n < 100:
            assert approx[day] == n, day
        else:
            assert abs(approx[day] - n) <= 0.05 * n, day


def test_approx_monetary_quintiles_bounds(spark, medium):
    got = {round(r.p, 1): r.value for r in jobs.approx_monetary_quintiles(spark, medium).collect()}
    from saffron.operators import rfm

    values = sorted(float(r.Monetary) for r in rfm.rfm_metrics(jobs.transactions(spark, medium)).collect())
    n = len(values)
    assert sorted(got) == [0.2, 0.4, 0.6, 0.8]
    for p, v in got.items():
        a = max(1, math.ceil((p - 0.01) * n))
        b = min(n, math.ceil((p + 0.01) * n))
        assert values[a - 1] <= v <= values[b - 1], p


def test_approx_daily_order_counts_odd_ids(spark):
    rows = [("a", "1"), ("a", "1"), ("a", ""), ("a", None), ("b", None)]
    got = sales.approx_daily_order_counts(spark.createDataFrame(rows, "date string, OrderID string"))
    assert {r.date: r.n_orders_approx for r in got.collect()} == {"a": 2, "b": 0}
