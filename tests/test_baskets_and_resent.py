"""Item pairs and resent lines on small made-up orders."""

from __future__ import annotations

import datetime as dt

from saffron.operators import cleaning
from saffron.operators.baskets import items_bought_together
from tests.rows import line, lines_df


def test_pairs_count_orders_not_lines(spark):
    orders = {1: ["Tea", "Rice", "Rice"], 2: ["Tea", "Rice"], 3: ["Tea"], 4: ["Soup", None], None: ["Soup", "Tea"]}
    rows = [line(order_id=None if o is None else f"RES_ORD_{o}.0", item_name=i) for o, items in orders.items() for i in items]
    got = items_bought_together(cleaning.clean_transactions(lines_df(spark, rows))).collect()
    assert [tuple(r) for r in got] == [("Rice", "Tea", 2, 0.5, 1.0, 2 / 3, 4 / 3)]


def test_no_lines_no_pairs(spark):
    assert items_bought_together(cleaning.clean_transactions(lines_df(spark, []))).collect() == []
