"""Product, category and order-type reports.

``product_summary`` is the one pass over lines; the other product reports
read its output, which has one row per (item, category) pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saffron.functions import margin_pct, zero_money
from saffron.operators.ranking import global_rank
from saffron.operators.sales import add_share

PRODUCT_COLUMNS = ["Description", "Category", "total_revenue", "total_qty", "n_orders", "avg_price", "total_profit"]


def product_summary(tx: DataFrame) -> DataFrame:
    """Per (item, category): revenue, quantity, orders, plain mean price, profit.

    Lines with a null item name or category are left out; the same name
    under two categories gives two rows.
    """
    return (
        tx.where(F.col("Description").isNotNull() & F.col("Category").isNotNull())
        .groupBy("Description", "Category")
        .agg(
            zero_money(F.sum("line_revenue")).alias("total_revenue"),
            F.coalesce(F.sum("Quantity"), F.lit(0)).cast("long").alias("total_qty"),
            F.count_distinct("OrderID").alias("n_orders"),
            F.avg(F.col("Price").cast("double")).alias("avg_price"),
            zero_money(F.sum("profit")).alias("total_profit"),
        )
    )


def category_revenue(tx: DataFrame) -> DataFrame:
    """Per non-null category (exact text): revenue, profit, orders, quantity."""
    return (
        tx.where(F.col("Category").isNotNull())
        .groupBy("Category")
        .agg(
            zero_money(F.sum("line_revenue")).alias("revenue"),
            zero_money(F.sum("profit")).alias("profit"),
            F.count_distinct("OrderID").alias("orders"),
            F.coalesce(F.sum("Quantity"), F.lit(0)).cast("long").alias("qty"),
        )
    )


def order_type_revenue(tx: DataFrame) -> DataFrame:
    """Per non-null order type: revenue, profit, orders and share of revenue."""
    agg = (
        tx.where(F.col("OrderType").isNotNull())
        .groupBy("OrderType")
        .agg(
            zero_money(F.sum("line_revenue")).alias("revenue"),
            zero_money(F.sum("profit")).alias("profit"),
            F.count_distinct("OrderID").alias("orders"),
        )
    )
    return add_share(agg, "revenue")


def category_margins(categories: DataFrame) -> DataFrame:
    """Category margin to one place, and rank by revenue (ties by name)."""
    w = Window.orderBy(F.desc("revenue"), F.asc("Category"))
    return categories.select(
        "Category", "revenue", "profit",
        margin_pct("profit", "revenue").alias("margin_pct"),
        F.row_number().over(w).cast("int").alias("revenue_rank"),
    )


def product_kpis(products: DataFrame) -> DataFrame:
    """Product rows, revenue, profit and quantity over the product table."""
    return products.agg(
        F.count(F.lit(1)).alias("products"),
        zero_money(F.sum("total_revenue")).alias("revenue"),
        zero_money(F.sum("total_profit")).alias("profit"),
        F.coalesce(F.sum("total_qty"), F.lit(0)).cast("long").alias("quantity"),
    )


def category_item_rollup(products: DataFrame) -> DataFrame:
    """Item revenue with category subtotals, as a treemap uses them.

    A category's colour is the revenue-weighted mean of its items' profit.
    ``rollup`` computes both levels in one aggregation; the grand total is
    dropped by its grouping id.
    """
    rev = F.col("total_revenue")
    agg = products.rollup("Category", "Description").agg(
        F.grouping_id().alias("_level"),
        zero_money(F.sum(rev)).alias("revenue"),
        F.sum(rev.cast("double") * F.col("total_profit").cast("double")).alias("_weighted"),
        F.sum(rev.cast("double")).alias("_rev"),
        F.first("total_profit").alias("_profit"),
    )
    return agg.where(F.col("_level") < 3).select(
        F.when(F.col("_level") == 0, "item").otherwise("category").alias("level"),
        "Category",
        "Description",
        "revenue",
        F.when(F.col("_level") == 0, F.col("_profit").cast("double"))
        .otherwise(F.try_divide(F.col("_weighted"), F.col("_rev")))
        .alias("colour"),
    )


def top_products(products: DataFrame, metric: str, k: int) -> DataFrame:
    """The k product rows with the highest ``metric``; ties by name, then category."""
    order: list[Column] = [F.desc(metric), F.asc("Description"), F.asc("Category")]
    top = products.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "Description", "Category", "total_revenue", "total_qty", "total_profit"
    )


def product_listing(products: DataFrame) -> DataFrame:
    """All product rows by falling revenue, with their 1-based position.

    Ticket notes in item names make this table grow with the order lines, so
    it is ranked across partitions.
    """
    order = [F.desc("total_revenue"), F.asc("Description"), F.asc("Category")]
    return global_rank(products, order, "position").select(F.col("position").cast("int"), *PRODUCT_COLUMNS)


def top_category(categories: DataFrame) -> DataFrame:
    """Highest-revenue category (ties by name) with revenue and margin; 'N/A', 0, 0 if none."""
    best = categories.agg(
        F.min_by(
            F.struct("Category", "revenue", "profit"),
            F.struct((-F.col("revenue")).alias("r"), F.col("Category").alias("c")),
        ).alias("best")
    )
    return best.select(
        F.coalesce(F.col("best.Category"), F.lit("N/A")).alias("Category"),
        zero_money(F.col("best.revenue")).alias("revenue"),
        F.coalesce(margin_pct("best.profit", "best.revenue", when_no_revenue=0.0), F.lit(0.0)).alias("margin_pct"),
    )


def star_items(products: DataFrame) -> DataFrame:
    """Top item by revenue and its revenue, and top item by units; 'N/A' if none."""
    tie = [F.col("Description").alias("d"), F.col("Category").alias("c")]
    agg = products.agg(
        F.min_by(F.struct("Description", "total_revenue"),
                 F.struct((-F.col("total_revenue")).alias("v"), *tie)).alias("by_revenue"),
        F.min_by(F.col("Description"), F.struct((-F.col("total_qty")).alias("v"), *tie)).alias("by_qty"),
    )
    return agg.select(
        F.coalesce(F.col("by_revenue.Description"), F.lit("N/A")).alias("top_revenue_item"),
        zero_money(F.col("by_revenue.total_revenue")).alias("top_revenue"),
        F.coalesce(F.col("by_qty"), F.lit("N/A")).alias("top_quantity_item"),
    )


def filter_products(products: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Product rows of the given categories; ``None`` or ``[]`` keeps all."""
    return products.where(F.col("Category").isin(categories)) if categories else products


__all__ = [
    "PRODUCT_COLUMNS",
    "category_item_rollup",
    "category_margins",
    "category_revenue",
    "filter_products",
    "order_type_revenue",
    "product_kpis",
    "product_listing",
    "product_summary",
    "star_items",
    "top_category",
    "top_products",
]
