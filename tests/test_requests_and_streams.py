"""Per-request reports and streaming jobs on hand-built data (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from saffron.operators.cleaning import clean_transactions
from saffron.sources import REPORT_REQUESTS_SCHEMA
from saffron.streaming import run_daily_revenue, run_transactions
from tests.rows import line, lines_df, money


def _lines(spark):
    rows = []
    for day in range(1, 11):
        d = f"{day:02d}/03/2023"
        rows.append(line(order_id=f"RES_ORD_{day}.0", sale_date=d, category="MAINS", order_type="Delivery",
                         gross_sales=money(day)))
        rows.append(line(order_id=f"RES_ORD_{day}.0", sale_date=d, category="DRINKS", order_type="Delivery",
                         gross_sales=money(1)))
        rows.append(line(order_id=f"RES_ORD_{100 + day}.0", sale_date=d, category=None, order_type="Collection",
                         gross_sales=money(2)))
    # an order with lines either side of midnight
    rows.append(line(order_id="RES_ORD_500.0", sale_date="04/03/2023", sale_time="23:55", category="MAINS"))
    rows.append(line(order_id="RES_ORD_500.0", sale_date="05/03/2023", sale_time="00:10", category="MAINS"))
    return clean_transactions(lines_df(spark, rows))


def _requests(spark):
    rows = [
        (1, dt.datetime(2023, 4, 1), dt.date(2023, 3, 2), dt.date(2023, 3, 6), None, ["MAINS"], None),
        (1, dt.datetime(2023, 4, 1), dt.date(2023, 3, 2), dt.date(2023, 3, 6), None, ["MAINS"], None),
        (2, dt.datetime(2023, 4, 1), dt.date(2023, 3, 8), dt.date(2023, 3, 3), None, None, 7),
        (3, dt.datetime(2023, 4, 1), None, None, ["delivery"], [], 10),
        (4, dt.datetime(2023, 4, 1), None, dt.date(2023, 3, 4), [], ["Mains", "DRINKS"], 7),
        (5, dt.datetime(2023, 4, 1), None, None, ["Collection"], None, 7),
    ]
    return spark.createDataFrame(rows, REPORT_REQUESTS_SCHEMA)


def _brute(tx: pd.DataFrame, req) -> pd.DataFrame:
    sel = tx
    if req.start_date is not None:
        sel = sel[sel.date >= req.start_date]
    if req.end_date is not None:
        sel = sel[sel.date <= req.end_date]
    if req.order_types:
        sel = sel[sel.OrderType.isin(req.order_types)]
    if req.categories:
        sel = sel[sel.Category.isin(req.categories)]
    return sel


def _write_exports(spark, folder, rows):
    lines_df(spark, rows).write.mode("append").parquet(folder)


def test_streams_resume_without_loss_or_repeats(spark, scratch):
    landing = os.path.join(scratch, "landing")
    first = [line(order_id=f"RES_ORD_{i}.0", sale_date=f"{1 + i % 5:02d}/03/2023", gross_sales=money(i)) for i in range(20)]
    second = [line(order_id=f"RES_ORD_{i}.0", sale_date=f"{1 + i % 7:02d}/02/2023", gross_sales=money(i),
                   cancelled="Yes" if i % 4 == 0 else "No") for i in range(20, 35)]
    _write_exports(spark, landing, first)
    run_transactions(spark, landing, f"{scratch}/tx", f"{scratch}/ck_tx")
    run_daily_revenue(spark, landing, f"{scratch}/daily", f"{scratch}/ck_daily")
    _write_exports(spark, landing, second)
    tx = run_transactions(spark, landing, f"{scratch}/tx", f"{scratch}/ck_tx")
    run_daily_revenue(spark, landing, f"{scratch}/daily", f"{scratch}/ck_daily")
    daily = run_daily_revenue(spark, landing, f"{scratch}/daily", f"{scratch}/ck_daily")
    expected = clean_transactions(lines_df(spark, first + second))
    assert tx.count() == expected.count()
    assert sorted(r.OrderID for r in tx.collect()) == sorted(r.OrderID for r in expected.collect())
    from saffron.operators.sales import daily_sales

    want = {r.date: (r.revenue, r.n_orders) for r in daily_sales(expected).collect()}
    assert {r.date: (r.revenue, r.n_orders) for r in daily.collect()} == want
