"""Why revenue changed from month to month, and what price changes did.

Both reports group the lines by the menu texts as they stand, bring those few
rows under unified names, and go on from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saffron.functions import month_period, zero_money
from saffron.operators.naming import menu_names, with_unified_names

# Trading days before and after a price change that are compared.
SPAN = 28


def _by_product(tx: DataFrame, *keys: str) -> DataFrame:
    """Lines, units, revenue and profit per unified item, category and further keys."""
    totals = [F.sum("lines").alias("lines"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("units", "revenue", "profit"))]
    counted = tx.select(*keys, "Description", "Category", F.lit(1).alias("lines"), F.col("Quantity").alias("units"),
                        F.col("line_revenue").alias("revenue"), "profit").groupBy(*keys, "Description", "Category").agg(*totals)
    counted = counted.checkpoint(eager=True)
    return with_unified_names(counted, menu_names(counted, "lines")).groupBy(*keys, "Description", "Category").agg(*totals)


def revenue_changes(tx: DataFrame) -> DataFrame:
    """Per month with sales, but the first: its revenue, that of the month with sales before, and four effects.

    For products sold in both months, prices count at the new amounts
    (``price_effect``), the total amount at the old mean price
    (``volume_effect``), and the choice among products is the rest
    (``mix_effect``).  All other products make up ``range_effect``.  The effects
    add up to the change.
    """
    sold = _by_product(tx.withColumn("month", month_period("date")), "month").checkpoint(eager=True)
    # one row per calendar month
    months = sold.select("month").distinct().withColumn("next", F.lead("month").over(Window.orderBy("month")))
    first = months.agg(F.min("month").alias("first"))

    def side(month: str, now: int) -> DataFrame:
        return sold.join(months, "month").select(
            F.col(month).alias("month"), "Description", "Category",
            *(F.when(F.lit(now == late), F.col(c)).otherwise(0).alias(f"{c}{late}") for c in ("units", "revenue") for late in (0, 1)))

    both = side("month", 1).unionByName(side("next", 0).where(F.col("month").isNotNull())).groupBy("month", "Description", "Category").agg(
        *(F.sum(c).alias(c) for c in ("units0", "units1", "revenue0", "revenue1")))
    kept = (F.col("units0") > 0) & (F.col("units1") > 0)
    q0, q1, r0, r1 = (F.col(c).cast("double") for c in ("units0", "units1", "revenue0", "revenue1"))
    at_old_price = q1 * r0 / F.when(kept, q0)

    def over(value) -> Column:
        return F.coalesce(F.sum(F.when(kept, value)), F.lit(0.0))

    sums = both.groupBy("month").agg(
        zero_money(F.sum("revenue1")).alias("revenue"), zero_money(F.sum("revenue0")).alias("previous_revenue"),
        over(r1 - at_old_price).alias("price_effect"), over(at_old_price - r0).alias("moved"),
        F.coalesce(F.try_divide((over(q1) - over(q0)) * over(r0), over(q0)), F.lit(0.0)).alias("volume_effect"),
        zero_money(F.sum(F.when(~kept, F.col("revenue1") - F.col("revenue0")))).alias("range_effect"))
    return sums.join(first, F.col("month") > F.col("first")).select(
        "month", "revenue", "previous_revenue", "price_effect", "volume_effect",
        (F.col("moved") - F.col("volume_effect")).alias("mix_effect"), "range_effect")


def price_changes(tx: DataFrame) -> DataFrame:
    """Per price change of an item in a category: old and new price, and units and profit per trading day around it.

    A day's price is the most frequent one above 0 among its lines, ties to the
    lower.  Means cover SPAN trading days of the business, days without a sale of
    the item included; they are null where the series has fewer.  Lines without
    item or category are left out.
    """
    priced = _by_product(tx, "date", "Price").checkpoint(eager=True)
    # one row per trading day
    order = Window.orderBy("date")
    days = priced.select("date").distinct().select("date", F.row_number().over(order).alias("day"), F.count("*").over(Window.partitionBy()).alias("days"))
    usual = F.min(F.when(F.col("Price") > 0, F.struct(-F.col("lines"), "Price"))).getField("Price")
    daily = priced.dropna(subset=["Description", "Category"]).groupBy("date", "Description", "Category").agg(
        usual.alias("new_price"), F.sum("units").alias("units"), F.sum("profit").alias("profit")).join(days, "date")
    series = Window.partitionBy("Description", "Category").orderBy("day")

    def mean(c: str, start: int, end: int, enough) -> Column:
        return F.when(enough, F.coalesce(F.sum(c).over(series.rangeBetween(start, end)), F.lit(0)).cast("double") / SPAN)

    before, after = F.col("day") > SPAN, F.col("days") - F.col("day") + 1 >= SPAN
    rows = daily.select(
        F.col("Description").alias("item"), F.col("Category").alias("category"), F.col("date").alias("changed_on"),
        F.last("new_price", True).over(series.rowsBetween(Window.unboundedPreceding, -1)).alias("old_price"), "new_price",
        mean("units", -SPAN, -1, before).alias("units_before"), mean("units", 0, SPAN - 1, after).alias("units_after"),
        mean("profit", -SPAN, -1, before).alias("profit_before"), mean("profit", 0, SPAN - 1, after).alias("profit_after"))
    return rows.where("new_price != old_price")
