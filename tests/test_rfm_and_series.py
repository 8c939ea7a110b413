"""RFM scoring and daily-series windows on hand-built data (made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from saffron.operators import rfm, timeseries
from saffron.operators.cleaning import clean_transactions
from tests.rows import line, lines_df, money


def test_recency_counts_whole_days(spark):
    rows = [line(order_id="RES_ORD_1.0", sale_date="01/01/2023", sale_time="20:00"),
            line(order_id="RES_ORD_2.0", sale_date="02/01/2023", sale_time="10:00")]
    m = {r.OrderID: r.Recency for r in rfm.rfm_metrics(clean_transactions(lines_df(spark, rows))).collect()}
    assert m == {"1": 1, "2": 1}
    # a session time zone far from the Python process's must not move the snapshot
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        m = {r.OrderID: r.Recency for r in rfm.rfm_metrics(clean_transactions(lines_df(spark, rows))).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert m == {"1": 1, "2": 1}


def test_frequency_counts_named_lines(spark):
    rows = [line(item_name="A", gross_sales=money(1)), line(item_name=None, gross_sales=money(2)),
            line(item_name="B", gross_sales=money(3))]
    r = rfm.rfm_metrics(clean_transactions(lines_df(spark, rows))).first()
    assert r.Frequency == 2 and r.Monetary == Decimal("6.00")


def test_segment_rule(spark):
    df = spark.createDataFrame([(4, 4, 4), (3, 3, 3), (2, 2, 2), (2, 2, 1), (3, 1, 1)], "r int, f int, m int")
    got = [x[0] for x in df.select(rfm.rfm_segment("r", "f", "m")).collect()]
    assert got == ["High Value", "Good Value", "Average", "Lapsed", "Low Value"]


def test_equal_values_tie_break_on_text_id(spark):
    metrics = spark.createDataFrame(
        [(str(i), 1, 1, Decimal("5.00"), dt.datetime(2023, 1, 1)) for i in (9, 10)] +
        [(str(i), 1, 2 + i, Decimal(i), dt.datetime(2023, 1, 1)) for i in range(20, 28)],
        "OrderID string, Recency long, Frequency long, Monetary decimal(28,2), OrderDate timestamp_ntz",
    )
    scores = rfm.rfm_scores(metrics).collect()
    ranks = {r.OrderID: r.F_Score for r in scores}
    # '10' sorts before '9' as text, so it never scores above '9'
    assert ranks["10"] <= ranks["9"]


def _daily_with_gaps(spark):
    start = dt.date(2023, 1, 2)
    # 40 trading days, every other calendar day closed
    rows = [(start + dt.timedelta(days=2 * i), Decimal(i + 1)) for i in range(40)]
    return spark.createDataFrame(rows, "date date, revenue decimal(28,2)")


def test_lags_and_means_count_rows(spark):
    daily = _daily_with_gaps(spark)
    feats = timeseries.add_prior_means(timeseries.add_lags(timeseries.add_trend(timeseries.add_calendar(daily))))
    feats = timeseries.moving_averages(feats).orderBy("date").collect()
    row8 = feats[7]
    assert row8.lag_7 == Decimal("1.00") and row8.rolling_7 == 4.0 and row8.ma_7 == 5.0
    assert feats[6].rolling_7 is None
    complete = [r for r in feats if r.lag_28 is not None and r.rolling_28 is not None]
    assert len(complete) == 12 and complete[0].trend == 28
    split = timeseries.forecast_split(spark.createDataFrame(feats)).groupBy("split").count().collect()
    assert {r.split: r["count"] for r in split} == {"train": 10, "test": 2}


def test_forecast_errors(spark):
    df = spark.createDataFrame([(0.0, 1.0), (9.0, -3.0)], "y double, p double")
    e = timeseries.forecast_errors(df, "y", "p").first()
    assert e.mae == 5.0 and abs(e.mape - 95.0) < 1e-9


def test_recursive_mean_forecast(spark):
    daily = spark.createDataFrame([(dt.date(2023, 1, d), Decimal(v)) for d, v in [(1, 10), (2, 20), (3, 30)]],
                                  "date date, revenue decimal(28,2)")
    out = timeseries.recursive_mean_forecast(daily, horizon=3).orderBy("step").collect()
    assert [r.date for r in out] == [dt.date(2023, 1, 4), dt.date(2023, 1, 5), dt.date(2023, 1, 6)]
    v = [10.0, 20.0, 30.0]
    for r in out:
        p = sum(v[-7:]) / len(v[-7:])
        v.append(p)
        assert abs(r.revenue - p) < 1e-9


def test_future_calendar(spark):
    daily = spark.createDataFrame([(dt.date(2025, 2, 28), Decimal(1))], "date date, revenue decimal(28,2)")
    cal = timeseries.future_calendar(daily, 3).orderBy("step").collect()
    assert [(r.date, r.day_name, r.is_weekend, r.trend) for r in cal] == [
        (dt.date(2025, 3, 1), "Saturday", 1, 1), (dt.date(2025, 3, 2), "Sunday", 1, 2),
        (dt.date(2025, 3, 3), "Monday", 0, 3)]
