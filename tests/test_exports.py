"""CSV exports with broken records."""

from __future__ import annotations

import os
from decimal import Decimal

from saffron.plans import jobs
from saffron.sources import read_table

HEADER = "OrderID,Date,DayOfWeek,Time,Category,Line item name,Quantity,Price Per Item,Gross Sales,Est. Cost,Est. Profit,OrderType,Payment,Cancelled\n"
# made-up records: a whole one with quotes and a line break, one that breaks off, a word for a number, and one of empty fields
WHOLE = 'RES_ORD_1.0,03/01/2023,Tuesday,18:50," MAINS ","Rice, ""hot""\nand\\ red",2,3.5,7,2.45,4.55,Delivery,Card,No\n'
SHORT = "RES_ORD_2.0,03/01/2023\n"
WORD = 'RES_ORD_3.0,03/01/2023,Tuesday,18:50,MAINS,"Stew\nred",two,3.5,7,2.45,4.55,Delivery,Card,No\n'
EMPTY = ',,,,"",,,,,,,,,\n'


def test_broken_records_are_set_aside(spark, scratch):
    for name, text in (("a.csv", HEADER + WHOLE + SHORT + WHOLE), ("b.csv", HEADER + SHORT + WORD + EMPTY), ("c.csv", HEADER)):
        with open(os.path.join(scratch, name), "w") as f:
            f.write(text)
    got = jobs.load_csv_exports(spark, scratch).orderBy("source_file", "outcome", "order_id").collect()
    assert [(r.source_file, r.outcome) for r in got] == [
        ("a.csv", "loaded"), ("a.csv", "loaded"), ("a.csv", "short"), ("b.csv", "bad_number"), ("b.csv", "loaded"), ("b.csv", "short")]
    assert got[0] == got[1] and (got[0].category, got[0].item_name, got[0].quantity, got[0].price_per_item) == (
        " MAINS ", 'Rice, "hot"\nand\\ red', 2, Decimal("3.50"))
    assert all(value is None for r in got[2:] for value in r[2:])
    aside = read_table(spark, jobs.output_dir(spark, scratch), "csv_quarantine").collect()
    assert sorted((r.source_file, r.record) for r in aside) == [("a.csv", SHORT[:-1]), ("b.csv", SHORT[:-1]), ("b.csv", WORD[:-1])]
    assert read_table(spark, jobs.output_dir(spark, scratch), "csv_order_lines").count() == 3
