"""Readers and writers: the POS CSV export, stored tables and CSV exports round-trip."""

from __future__ import annotations

import os
from decimal import Decimal

from saffron.operators.cleaning import clean_transactions
from saffron.operators.sales import preview
from saffron.sources import export_csv, read_sales_csv, read_table, write_table

# made-up export rows in the point-of-sale header layout
CSV = """OrderID,Date,DayOfWeek,Time,Category,Line item name,Quantity,Price Per Item,Gross Sales,Est. Cost,Est. Profit,OrderType,Payment,Cancelled
RES_ORD_931.0,03/01/2023,Tuesday,18:50,APETISERS,Chicken Suya,2,3.5,7.0,2.45,4.55,Delivery,Card,No
RES_ORD_930.0,03/01/2023,Tuesday,18:32,MAIN COURSES,"Rice, Stew",1,8.0,8.0,2.80,5.20,Delivery,Card,No
RES_ORD_928.0,03/01/2023,Tuesday,18:08,MAIN COURSES,Fried Rice,1,7.5,7.5,2.62,4.88,Collection,Cash,Yes
"""


def test_sales_csv_round_trip(spark, scratch):
    path = os.path.join(scratch, "export_20230104.csv")
    with open(path, "w") as f:
        f.write(CSV)
    lines = read_sales_csv(spark, path)
    rows = lines.orderBy("order_id").collect()
    assert len(rows) == 3 and rows[1].item_name == "Rice, Stew" and rows[0].gross_sales == Decimal("7.50")
    assert rows[0].source_file == "export_20230104.csv" and rows[0].received_at is not None
    tx = clean_transactions(lines)
    write_table(tx, scratch, "transactions", ["year"])
    back = read_table(spark, scratch, "transactions")
    assert sorted(r.OrderID for r in back.collect()) == ["930", "931"]
    export_csv(back, os.path.join(scratch, "tx_csv"))
    again = spark.read.option("header", True).csv(os.path.join(scratch, "tx_csv"))
    assert again.count() == 2 and "line_revenue" in again.columns
    assert preview(back, 1).count() == 1
