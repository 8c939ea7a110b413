"""Builders for small hand-made order lines (made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from saffron.sources import ORDER_LINES_SCHEMA

_DEFAULT = {
    "order_id": "RES_ORD_1.0",
    "sale_date": "03/01/2023",
    "weekday_name": "Tuesday",
    "sale_time": "18:50",
    "category": "MAINS",
    "item_name": "Fried Rice",
    "quantity": 1,
    "price_per_item": Decimal("7.50"),
    "gross_sales": Decimal("7.50"),
    "est_cost": Decimal("2.62"),
    "est_profit": Decimal("4.88"),
    "order_type": "Delivery",
    "payment": "Card",
    "cancelled": "No",
    "source_file": "pos_export_20230104.csv",
    "received_at": dt.datetime(2023, 1, 4, 2, 0),
}


def line(**overrides):
    row = dict(_DEFAULT)
    row.update(overrides)
    return tuple(row[f.name] for f in ORDER_LINES_SCHEMA.fields)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, ORDER_LINES_SCHEMA)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))
