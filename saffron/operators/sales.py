"""Sales reports over the transactions table.

Every report is one aggregation: Spark runs a partial aggregate in each
task before the shuffle, so a hot key (a best-selling item, a busy day)
sends one row per task, not one per line.  Distinct order counts are exact.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saffron.functions import (
    day_name,
    format_count,
    format_money,
    format_percent,
    margin_pct,
    month_period,
    safe_ratio,
    zero_money,
)


def _money_sum(col: str, alias: str) -> Column:
    return zero_money(F.sum(col)).alias(alias)


def _qty_sum(alias: str) -> Column:
    return F.coalesce(F.sum("Quantity"), F.lit(0)).cast("long").alias(alias)


def _orders(alias: str = "orders") -> Column:
    return F.count_distinct("OrderID").alias(alias)


def dataset_profile(tx: DataFrame) -> DataFrame:
    """One row: lines, distinct orders, items, categories, revenue, profit, date span."""
    return tx.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("OrderID").alias("orders"),
        F.count_distinct("Description").alias("items"),
        F.count_distinct("Category").alias("categories"),
        _money_sum("line_revenue", "revenue"),
        _money_sum("profit", "profit"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def filter_options(tx: DataFrame) -> DataFrame:
    """Date bounds and the sorted distinct order types and categories."""
    return tx.agg(
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.sort_array(F.collect_set("OrderType")).alias("order_types"),
        F.sort_array(F.collect_set("Category")).alias("categories"),
    )


def filter_sales(
    tx: DataFrame,
    start: _dt.date | str | None = None,
    end: _dt.date | str | None = None,
    order_types: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Inclusive date range and optional value lists; ``None`` or ``[]`` adds no predicate.

    A lone bound keeps that side open.  The date predicate is on the stored
    ``date`` column, so it reaches the scan (and prunes ``year`` partitions
    when the table is partitioned by year).
    """
    out = tx
    if start is not None:
        s = F.lit(start).cast("date")
        out = out.where(F.col("date") >= s)
        out = out.where(F.col("year") >= F.year(s)) if "year" in tx.columns else out
    if end is not None:
        e = F.lit(end).cast("date")
        out = out.where(F.col("date") <= e)
        out = out.where(F.col("year") <= F.year(e)) if "year" in tx.columns else out
    if order_types:
        out = out.where(F.col("OrderType").isin(list(order_types)))
    if categories:
        out = out.where(F.col("Category").isin(list(categories)))
    return out


def sales_kpis(tx: DataFrame) -> DataFrame:
    """Lines, revenue, profit, orders, revenue per order, margin and items sold."""
    base = tx.agg(
        F.count(F.lit(1)).alias("lines"),
        _money_sum("line_revenue", "revenue"),
        _money_sum("profit", "profit"),
        _orders(),
        _qty_sum("items_sold"),
    )
    return base.select(
        "lines",
        "revenue",
        "profit",
        "orders",
        F.when(F.col("orders") > 0, F.col("revenue").cast("double") / F.col("orders")).otherwise(0.0)
        .alias("revenue_per_order"),
        margin_pct("profit", "revenue", places=None, when_no_revenue=0.0, guard_non_positive=True)
        .alias("margin_pct"),
        "items_sold",
    )


def daily_sales(tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per date (and series keys ``by``): revenue, profit, quantity, distinct orders."""
    rows = tx
    for key in by:
        rows = rows.where(F.col(key).isNotNull())
    return rows.groupBy("date", *by).agg(
        _money_sum("line_revenue", "revenue"),
        _money_sum("profit", "profit"),
        _qty_sum("quantity"),
        _orders("n_orders"),
    )


def monthly_summary(tx: DataFrame) -> DataFrame:
    """Per yyyy-MM: revenue, profit, cost, margin to 1 place, orders, items sold."""
    agg = tx.groupBy(month_period("date").alias("month")).agg(
        _money_sum("line_revenue", "revenue"),
        _money_sum("profit", "profit"),
        _money_sum("cost", "cost"),
        _orders(),
        _qty_sum("items_sold"),
    )
    return agg.select(
        "month", "revenue", "profit", "cost",
        margin_pct("profit", "revenue").alias("margin_pct"),
        "orders", "items_sold",
    )


def monthly_by_order_type(tx: DataFrame) -> DataFrame:
    """Revenue per month and non-null order type."""
    return (
        tx.where(F.col("OrderType").isNotNull())
        .groupBy(month_period("date").alias("month"), "OrderType")
        .agg(_money_sum("line_revenue", "revenue"))
    )


def revenue_by_weekday(tx: DataFrame) -> DataFrame:
    """Total revenue per weekday that has lines, Monday first, short labels."""
    return tx.groupBy("day_of_week").agg(_money_sum("line_revenue", "revenue")).select(
        "day_of_week", day_name("day_of_week", full=False).alias("day_name"), "revenue"
    )


def revenue_by_hour(tx: DataFrame) -> DataFrame:
    """Total revenue per hour of day that has lines."""
    return tx.groupBy("hour").agg(_money_sum("line_revenue", "revenue"))


def complete_grid(cells: DataFrame, keys: list[str], row: str, col: str, value: str) -> DataFrame:
    """Fill a row x column grid over the observed row and column values, empty cells 0.

    ``cells`` holds at most one value per (keys, row, col); each key's cells
    (at most 7 x 24 for a weekday-hour matrix) are collected into one map,
    and the grid is exploded from its distinct rows and columns and looked
    up in that map, so no join is needed.
    """
    packed = cells.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(F.struct(row, col), value))).alias("_m"),
        F.array_distinct(F.collect_list(row)).alias("_rows"),
        F.array_distinct(F.collect_list(col)).alias("_cols"),
    )
    grid = packed.select(*keys, "_m", "_cols", F.explode("_rows").alias(row)).select(
        *keys, "_m", row, F.explode("_cols").alias(col)
    )
    return grid.select(
        *keys, row, col,
        zero_money(F.element_at("_m", F.struct(F.col(row), F.col(col)))).alias(value),
    )


def revenue_heatmap(tx: DataFrame) -> DataFrame:
    """Weekday x hour revenue over the observed weekdays and hours; empty cells 0."""
    cells = tx.groupBy("day_of_week", "hour").agg(F.sum("line_revenue").alias("revenue"))
    return complete_grid(cells, [], "day_of_week", "hour", "revenue")


def top_items(tx: DataFrame, k: int = 10) -> DataFrame:
    """The k item names with most revenue, whatever their category; ties by name."""
    per_item = tx.where(F.col("Description").isNotNull()).groupBy("Description").agg(
        _money_sum("line_revenue", "revenue"),
        _money_sum("profit", "profit"),
        _orders(),
        _qty_sum("quantity"),
    )
    top = per_item.orderBy(F.desc("revenue"), F.asc("Description")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("Description"))).cast("int")
    )
    return ranked.select("rank", "Description", "revenue", "profit", "orders", "quantity")


def add_share(df: DataFrame, col: str, alias: str = "share") -> DataFrame:
    """Each row's share of the column total; null if the total is 0.

    Meant for already-aggregated rows (a handful of groups), so the
    whole-frame window is small.
    """
    total = F.sum(col).over(Window.partitionBy())
    return df.withColumn(alias, safe_ratio(F.col(col), total))


def histogram(df: DataFrame, col: str, bins: int, alias: str = "orders") -> DataFrame:
    """Equal-width bins over [min, max] of ``col``: bin, lower, upper, row count.

    A value on the upper edge falls in the last bin; every value falls in
    bin 1 when min = max.  Empty bins are present with 0.  The two bounds
    are one aggregated row read back as literals, so the binning pass is a
    plain projection.
    """
    x = F.col(col).cast("double")
    lo, hi = df.agg(F.min(x), F.max(x)).first()
    spark = df.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        counts = all_bins.limit(0).withColumn(alias, F.lit(0).cast("long"))
        lo = hi = 0.0
    else:
        width = (hi - lo) / bins
        if width > 0:
            b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
        else:
            b = F.lit(1)
        counts = df.where(x.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias(alias))
    width = (hi - lo) / bins
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        (F.lit(float(lo)) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(float(lo)) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce(F.col(alias), F.lit(0)).cast("long").alias(alias),
    )


def value_counts(df: DataFrame, col: str, alias: str = "count") -> DataFrame:
    """Rows per value of ``col``."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(alias))


def daily_sales_by_order_type(tx: DataFrame) -> DataFrame:
    """Per date and non-null order type: revenue, profit, quantity, distinct orders."""
    return daily_sales(tx, by=("OrderType",)).select(
        "date", "OrderType", "revenue", "profit", "quantity", "n_orders"
    )


def approx_daily_order_counts(tx: DataFrame, log_entries: int = 14) -> DataFrame:
    """Approximate distinct orders per date with theta sketches.

    One pass with no shuffle of (date, order) pairs.  A sketch counts exactly
    until it holds ``2 ** log_entries`` orders; beyond that the standard error
    is under 1%.  Lines without order id do not count.
    """
    # sketches skip empty strings, so each id gets a prefix
    order = F.concat(F.lit("#"), F.col("OrderID").cast("string"))
    return tx.groupBy("date").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(order, log_entries)).cast("long").alias("n_orders_approx")
    )


def formatted_monthly_report(monthly: DataFrame) -> DataFrame:
    """The monthly summary as report text: '£1,234', '65.0%', '1,234'."""
    return monthly.select(
        F.col("month").alias("Month"),
        format_money("revenue").alias("Revenue"),
        format_money("profit").alias("Profit"),
        format_percent("margin_pct").alias("Margin"),
        format_count("orders").alias("Orders"),
        format_count("items_sold").alias("Items"),
    )


def preview(df: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` rows of a frame, for a quick look at an input."""
    return df.limit(n)
