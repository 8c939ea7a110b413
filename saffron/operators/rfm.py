"""Recency, frequency and monetary (RFM) scoring per order.

There is no customer id in the sales data, so the entity is the order.
The snapshot time is one aggregated value, read back as a literal.  The F
and M scores cut an exact unique ranking of all orders in equal parts; the
orders at the cuts are found by counting, so none is sorted.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saffron.functions import elapsed_days, zero_money
from saffron.operators.ranking import quantile_edges, quantile_score, ranked_score
from saffron.operators.sales import add_share
from saffron.session import ensure_checkpoint_dir

RFM_COLUMNS = [
    "OrderID", "Recency", "Frequency", "Monetary", "OrderDate",
    "R_Score", "F_Score", "M_Score", "RFM_Total", "Segment",
]


def rfm_metrics(tx: DataFrame, entity: str = "OrderID", snapshot: _dt.datetime | None = None) -> DataFrame:
    """Per entity: Recency (whole days to the snapshot), Frequency (lines with
    an item name), Monetary (revenue) and OrderDate (latest time).

    The totals are checkpointed, so that lines are read once: the snapshot is
    found in the totals, of which one belongs to the lines without an id.
    """
    ensure_checkpoint_dir(tx.sparkSession)
    totals = (
        tx.groupBy(entity)
        .agg(
            F.max("InvoiceDate").alias("OrderDate"),
            F.count("Description").alias("Frequency"),
            zero_money(F.sum("line_revenue")).alias("Monetary"),
        )
        .checkpoint(eager=True)
    )
    if snapshot is None:
        latest = totals.agg(F.max("OrderDate")).first()[0]
        snapshot = latest and latest + _dt.timedelta(days=1)
    return with_recency(totals.where(F.col(entity).isNotNull()), snapshot, entity)


def with_recency(totals: DataFrame, snapshot: _dt.datetime | None, entity: str = "OrderID") -> DataFrame:
    """RFM metrics from each entity's OrderDate, Frequency and Monetary."""
    # from text, so no time zone (of the session or of Python) can shift it
    snap_lit = F.lit(snapshot.isoformat(sep=" ") if snapshot is not None else None).cast("timestamp_ntz")
    return totals.select(
        entity,
        elapsed_days("OrderDate", snap_lit).cast("long").alias("Recency"),
        F.col("Frequency").cast("long").alias("Frequency"),
        "Monetary",
        "OrderDate",
    )


def rfm_segment(r: Column | str, f: Column | str, m: Column | str) -> Column:
    """Segment rule: total >= 12 High Value, >= 9 Good Value, >= 6 Average,
    else R <= 2 Lapsed, else Low Value."""
    rc, fc, mc = (F.col(x) if isinstance(x, str) else x for x in (r, f, m))
    total = rc + fc + mc
    return (
        F.when(total >= 12, "High Value")
        .when(total >= 9, "Good Value")
        .when(total >= 6, "Average")
        .when(rc <= 2, "Lapsed")
        .otherwise("Low Value")
    )


def rfm_scores(metrics: DataFrame, entity: str = "OrderID", q: int = 5) -> DataFrame:
    """Quintile scores, their total and the segment for each entity.

    R: interpolated quintile edges of Recency, closed right, labelled 5 down
    to 1.  F and M: a unique rank by (value, id as text), cut into q equal
    rank ranges, so equal values may score differently.
    """
    edges = quantile_edges(metrics, "Recency", q)
    n = metrics.count()
    scored = metrics.select(
        entity, "Recency", "Frequency", "Monetary", "OrderDate",
        quantile_score("Recency", edges, q, reverse=True).alias("R_Score"),
        ranked_score(metrics, "Frequency", entity, n, q).alias("F_Score"),
        ranked_score(metrics, "Monetary", entity, n, q).alias("M_Score"),
    )
    return scored.withColumn("RFM_Total", (F.col("R_Score") + F.col("F_Score") + F.col("M_Score")).cast("int")) \
        .withColumn("Segment", rfm_segment("R_Score", "F_Score", "M_Score"))


def rfm_table(tx: DataFrame, entity: str = "OrderID") -> DataFrame:
    """RFM metrics and scores straight from transactions."""
    return rfm_scores(rfm_metrics(tx, entity), entity).select(*RFM_COLUMNS)


def rfm_kpis(rfm: DataFrame) -> DataFrame:
    """Order count and mean order value, lines and recency."""
    return rfm.agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("Monetary").cast("double")).alias("avg_value"),
        F.avg(F.col("Frequency").cast("double")).alias("avg_lines"),
        F.avg(F.col("Recency").cast("double")).alias("avg_recency"),
    )


def segment_counts(rfm: DataFrame) -> DataFrame:
    """Orders per segment."""
    return rfm.groupBy("Segment").agg(F.count(F.lit(1)).alias("orders"))


def segment_summary(rfm: DataFrame) -> DataFrame:
    """Per segment: orders, mean value, revenue, mean lines, mean recency, revenue rank."""
    from pyspark.sql import Window

    agg = rfm.groupBy("Segment").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("Monetary").cast("double")).alias("avg_value"),
        zero_money(F.sum("Monetary")).alias("revenue"),
        F.avg(F.col("Frequency").cast("double")).alias("avg_lines"),
        F.avg(F.col("Recency").cast("double")).alias("avg_recency"),
    )
    w = Window.orderBy(F.desc("revenue"), F.asc("Segment"))
    return agg.withColumn("revenue_rank", F.row_number().over(w).cast("int"))


def segment_revenue_share(rfm: DataFrame) -> DataFrame:
    """Revenue and its share of the total per segment."""
    agg = rfm.groupBy("Segment").agg(zero_money(F.sum("Monetary")).alias("revenue"))
    return add_share(agg, "revenue")
