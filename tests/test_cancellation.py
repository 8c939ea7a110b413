"""The cancellation model on lines of which many are equal."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from saffron.operators.ranking import split_counted_rows
from saffron.sources import ORDER_LINES_SCHEMA


@pytest.fixture(scope="module")
def lines(spark):
    """Made-up order lines: 40 different ones, each 25 times; large quantities are cancelled more often."""
    kinds = spark.range(40).select(
        F.lit("1/3/2023").alias("sale_date"), F.format_string("%d:00", 10 + F.col("id") % 5).alias("sale_time"),
        F.lit("MAINS").alias("category"), (1 + F.col("id") % 8).cast("int").alias("quantity"),
        F.lit(5).cast("decimal(18,2)").alias("price_per_item"), F.lit("Delivery").alias("order_type"),
        F.when(F.col("id") % 8 > 5, "Yes").otherwise("No").alias("cancelled"))
    rows = kinds.crossJoin(spark.range(25).select()).withColumns(
        {f.name: F.lit(None).cast(f.dataType) for f in ORDER_LINES_SCHEMA if f.name not in kinds.columns})
    return rows.select(*ORDER_LINES_SCHEMA.names)


def test_counted_rows_are_split_like_single_ones(spark):
    rows = spark.createDataFrame([(i, int(i % 7 == 0), 1 + i % 5) for i in range(60)], "x int, y int, n int")
    split = split_counted_rows(rows.withColumn("n", F.col("n").cast("long")), "y", "n", 0.2, 42)
    sums = {(r.y, r.split): r.n for r in split.groupBy("y", "split").agg(F.sum("n").alias("n")).collect()}
    assert sums == {(0, "test"): 31, (0, "train"): 123, (1, "test"): 5, (1, "train"): 21}
    assert {r.x: r.n for r in split.groupBy("x").agg(F.sum("n").alias("n")).collect()} == {i: 1 + i % 5 for i in range(60)}
