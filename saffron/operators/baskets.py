"""Menu items that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saffron.session import ensure_checkpoint_dir


def items_bought_together(tx: DataFrame, order: str = "OrderID", item: str = "Description") -> DataFrame:
    """Each pair of different items that share an order, with support, confidences and lift.

    An order holds each item once, however many lines name it; lines without
    order or item are left out.  Pairs come from a join on the order, which
    Spark can split where one order is very large, and are counted before they
    are shuffled.
    """
    ensure_checkpoint_dir(tx.sparkSession)
    bought = tx.where(F.col(order).isNotNull() & F.col(item).isNotNull()).select(order, item).distinct().checkpoint(eager=True)
    total = F.lit(float(bought.select(order).distinct().count()))
    sold = bought.groupBy(item).agg(F.count("*").cast("double").alias("n"))
    pairs = (
        bought.select(order, F.col(item).alias("item_a"))
        .join(bought.select(order, F.col(item).alias("item_b")), order)
        .where("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("orders"))
    )
    n_a, n_b = (sold.select(F.col(item).alias(f"item_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    return pairs.join(n_a, "item_a").join(n_b, "item_b").select(
        "item_a", "item_b", "orders",
        (F.col("orders") / total).alias("support"),
        (F.col("orders") / F.col("n_a")).alias("confidence_ab"),
        (F.col("orders") / F.col("n_b")).alias("confidence_ba"),
        (F.col("orders") * total / (F.col("n_a") * F.col("n_b"))).alias("lift"),
    )
