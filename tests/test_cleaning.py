"""Cleaning rules on hand-built lines (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from saffron.operators import cleaning, sales
from tests.rows import line, lines_df, money


def test_three_sample_lines(spark):
    rows = [
        line(order_id="RES_ORD_931.0", sale_time="18:50", category="APETISERS", item_name="Chicken Suya", quantity=2,
             price_per_item=money(3.5), gross_sales=money(7.0), est_cost=money(2.45), est_profit=money(4.55)),
        line(order_id="RES_ORD_930.0", sale_time="18:32", category="MAIN COURSES", item_name="Boiled Rice",
             price_per_item=money(8), gross_sales=money(8), est_cost=money(2.8), est_profit=money(5.2)),
        line(order_id="RES_ORD_928.0", sale_time="18:08", category="MAIN COURSES", item_name="Fried Rice",
             price_per_item=money(7.5), gross_sales=money(7.5), est_cost=money(2.62), est_profit=money(4.88)),
    ]
    tx = cleaning.clean_transactions(lines_df(spark, rows))
    got = sorted((r.OrderID, r.day_of_week, r.hour) for r in tx.collect())
    assert got == [("928", 1, 18), ("930", 1, 18), ("931", 1, 18)]
    k = sales.sales_kpis(tx).first()
    assert k.revenue == Decimal("22.50") and k.profit == Decimal("14.63")
    assert k.orders == 3 and k.revenue_per_order == 7.5 and k.items_sold == 4


def test_only_exact_no_is_a_sale(spark):
    rows = [line(cancelled=v) for v in ("No", "Yes", "no", None, " No", "YES")]
    df = lines_df(spark, rows)
    assert cleaning.clean_transactions(df).count() == 1
    outcomes = {r.outcome: r.lines for r in cleaning.outcome_counts(cleaning.line_outcome(df)).collect()}
    assert outcomes == {"kept": 1, "cancelled": 1, "not_sale": 4}


def test_day_first_stamp_rule(spark):
    rows = [
        line(sale_date="3/1/2023", sale_time="8:05"),
        line(sale_date="31/02/2023", sale_time="10:00"),
        line(sale_date="03/01/2023", sale_time="18:50:11"),
        line(sale_date="03/01/2023", sale_time=None),
        line(sale_date="2023-01-03", sale_time="10:00"),
        line(sale_date="1/1/2023", sale_time="24:00"),
        line(sale_date="12/03/2023", sale_time="02:30"),
    ]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = sorted(r.InvoiceDate for r in cleaning.clean_transactions(lines_df(spark, rows)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2023, 1, 3, 8, 5), dt.datetime(2023, 3, 12, 2, 30)]


def test_order_id_normalisation(spark):
    ids = ["RES_ORD_931.0", "RES_ORD_100.0", "RES_ORD_1.05", None, "\tRES_ORD_7.0 ", " RES_ORD_8"]
    tx = cleaning.clean_transactions(lines_df(spark, [line(order_id=i) for i in ids]))
    got = sorted(tx.select("OrderID").collect(), key=lambda r: (r[0] is None, r[0]))
    assert [r[0] for r in got] == ["100", "15", "7", "8", "931", None]


def test_intake_by_file_counts_every_outcome(spark):
    rows = [
        line(source_file="a", received_at=dt.datetime(2023, 1, 4, 2)),
        line(source_file="a", received_at=dt.datetime(2023, 1, 20, 2), sale_date="03/01/2023"),
        line(source_file="a", cancelled="Yes"),
        line(source_file="b", cancelled=None),
        line(source_file="b", sale_date="bad"),
    ]
    got = {r.source_file: r for r in cleaning.intake_by_file(lines_df(spark, rows)).collect()}
    assert (got["a"].lines, got["a"].kept, got["a"].cancelled, got["a"].max_delay_days) == (3, 2, 1, 17)
    assert (got["b"].not_sale, got["b"].bad_timestamp, got["b"].max_delay_days) == (1, 1, None)


def test_margins_and_null_keys(spark):
    rows = [
        line(category=None, gross_sales=money(16), est_profit=money(1)),
        line(category="X", gross_sales=money(0), est_profit=money(0)),
    ]
    tx = cleaning.clean_transactions(lines_df(spark, rows))
    assert sales.sales_kpis(tx).first().lines == 2
    from saffron.operators import products

    cats = {r.Category: r for r in products.category_margins(products.category_revenue(tx)).collect()}
    assert list(cats) == ["X"] and cats["X"].margin_pct is None
    monthly = sales.monthly_summary(tx).first()
    assert monthly.margin_pct == 6.2
