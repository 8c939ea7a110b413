"""Backtests of the revenue forecast."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from saffron.ml.backtest import backtest, boosted_trees
from saffron.operators import timeseries


def series(spark, days, change=lambda k: 0):
    """A made-up year of daily totals with a weekly pattern, closed on the tenth of each month."""
    start = dt.date(2023, 1, 1)
    rows = [(start + dt.timedelta(k), float(100 + 40 * (k % 7) + k % 11 + change(k))) for k in range(days) if (start + dt.timedelta(k)).day != 10]
    daily = spark.createDataFrame(rows, "date date, revenue double").select("date", "revenue", *(F.lit(1).alias(c) for c in ("profit", "quantity", "n_orders")))
    return timeseries.series_features(daily)


def predict(trees, x):
    total = 0.0
    for t in trees:
        node = 0
        while t["left"][node] >= 0:
            node = t["left"][node] if x[t["feature"][node]] <= t["threshold"][node] else t["right"][node]
        total += t["weight"] * t["value"][node]
    return total


def test_trees_follow_steps_and_stop_at_equal_rows():
    rng = np.random.default_rng(0)
    x = rng.uniform(0, 1, (300, 3))
    y = np.where(x[:, 1] > 0.4, 5.0, 1.0) + (x[:, 2] > 0.7)
    trees = boosted_trees(x, y, trees=150)
    assert max(abs(predict(trees, row) - want) for row, want in zip(x, y, strict=True)) < 0.01
    first = boosted_trees(x, y, trees=1, rate=1.0, depth=1)
    assert (first[1]["feature"][0], round(first[1]["threshold"][0], 1)) == (1, 0.4)
    assert predict(boosted_trees(np.zeros((4, 2)), np.arange(4.0)), np.zeros(2)) == 1.5


def test_later_sales_change_no_forecast(spark):
    rows = {r.cutoff: r for r in backtest(series(spark, 360)).collect()}
    assert sorted(rows) == [dt.date(2023, 3, 31), dt.date(2023, 6, 30), dt.date(2023, 9, 30)]
    for cutoff, row in rows.items():
        known = series(spark, 360).where(F.col("date") <= F.lit(cutoff))
        assert row.train_days == known.count() - 28
        base = {r.date: r.revenue for r in timeseries.recursive_mean_forecast(known).collect()}
        later = [(r.revenue, base[r.date]) for r in series(spark, 360).collect() if r.date in base]
        assert row.test_days == len(later) and abs(row.baseline_mae - np.mean([abs(a - b) for a, b in later])) < 1e-9
        assert row.model_mae < row.baseline_mae

    turn = (dt.date(2023, 6, 30) - dt.date(2023, 1, 1)).days + 31
    changed = {r.cutoff: r for r in backtest(series(spark, 360, lambda k: 500 * (k >= turn))).collect()}
    errors = {c: [abs(a - b) for a, b in zip(changed[c][1:], rows[c][1:], strict=True)] for c in rows}
    assert [max(errors[c]) > 1e-6 for c in sorted(rows)] == [False, False, True], errors


def test_too_short_series_has_no_cutoff(spark):
    assert backtest(series(spark, 60)).count() == 0
