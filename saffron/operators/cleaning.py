"""From raw order lines to the typed transactions table, and line audits.

Cleaning is a chain of narrow projections and filters with no shuffle; the
``cancelled = 'No'`` predicate reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saffron.functions import calendar_parts, normalize_order_id, sale_timestamp

TRANSACTION_COLUMNS = [
    "OrderID", "DayOfWeek", "Category", "Description", "Quantity", "Price", "line_revenue",
    "cost", "profit", "OrderType", "Payment", "Cancelled", "InvoiceDate", "date", "year",
    "month", "day_of_week", "hour",
]

# Line outcomes, in the order they are tested.
OUTCOMES = ["cancelled", "not_sale", "bad_timestamp", "kept"]


def drop_cancelled(lines: DataFrame) -> DataFrame:
    """Keep only lines whose ``cancelled`` is exactly 'No' (null is dropped)."""
    return lines.where(F.col("cancelled") == "No")


def with_invoice_time(lines: DataFrame) -> DataFrame:
    """Add ``InvoiceDate`` parsed day first from sale_date and sale_time."""
    return lines.withColumn("InvoiceDate", sale_timestamp("sale_date", "sale_time"))


def to_transactions(lines: DataFrame) -> DataFrame:
    """Project parsed lines onto the transactions columns."""
    parts = calendar_parts("InvoiceDate")
    return lines.select(
        normalize_order_id("order_id").alias("OrderID"),
        F.col("weekday_name").alias("DayOfWeek"),
        F.col("category").alias("Category"),
        F.col("item_name").alias("Description"),
        F.col("quantity").alias("Quantity"),
        F.col("price_per_item").alias("Price"),
        F.col("gross_sales").alias("line_revenue"),
        F.col("est_cost").alias("cost"),
        F.col("est_profit").alias("profit"),
        F.col("order_type").alias("OrderType"),
        F.col("payment").alias("Payment"),
        F.col("cancelled").alias("Cancelled"),
        "InvoiceDate",
        *[expr.alias(name) for name, expr in parts.items()],
    )


def sale_lines(lines: DataFrame) -> DataFrame:
    """Raw lines that are sales with a valid stamp, with ``InvoiceDate``."""
    return with_invoice_time(drop_cancelled(lines)).where(F.col("InvoiceDate").isNotNull())


def clean_transactions(lines: DataFrame) -> DataFrame:
    """Sales only, parsed timestamps, normalised ids and calendar parts.

    Identical lines stay: there is no line key, and a repeated line is
    counted every time it appears.
    """
    return to_transactions(sale_lines(lines))


def line_outcome(lines: DataFrame) -> DataFrame:
    """Add ``outcome``: why cleaning keeps or rejects each line.

    'cancelled' if cancelled is exactly 'Yes'; 'not_sale' for any other value
    but 'No' (null included); 'bad_timestamp' if the stamp does not parse;
    else 'kept'.
    """
    ts = sale_timestamp("sale_date", "sale_time")
    c = F.col("cancelled")
    outcome = (
        F.when(c == "Yes", "cancelled")
        .when(c.isNull() | (c != "No"), "not_sale")
        .when(ts.isNull(), "bad_timestamp")
        .otherwise("kept")
    )
    return lines.withColumn("outcome", outcome)


def outcome_counts(classified: DataFrame) -> DataFrame:
    """Lines per outcome that occurs."""
    return classified.groupBy("outcome").agg(F.count(F.lit(1)).alias("lines"))


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The lines cleaning drops, with their outcome: the quarantine table."""
    return classified.where(F.col("outcome") != "kept")


def intake_by_file(lines: DataFrame) -> DataFrame:
    """Per export file: lines per outcome, arrival span and worst lateness."""
    classified = line_outcome(lines).withColumn(
        "_delay",
        F.when(
            F.col("outcome") == "kept",
            F.datediff(F.to_date("received_at"), F.to_date(sale_timestamp("sale_date", "sale_time"))),
        ),
    )
    counts = [F.count(F.when(F.col("outcome") == o, 1)).alias(o) for o in OUTCOMES]
    return classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        counts[3],
        counts[0],
        counts[1],
        counts[2],
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.max("_delay").cast("int").alias("max_delay_days"),
    ).select(
        "source_file", "lines", "kept", "cancelled", "not_sale", "bad_timestamp",
        "first_received", "last_received", "max_delay_days",
    )


def parseable_lines(lines: DataFrame) -> DataFrame:
    """All lines whose sale stamp parses, whatever ``cancelled`` holds."""
    return with_invoice_time(lines).where(F.col("InvoiceDate").isNotNull())


def cancellation_rate(lines: DataFrame) -> DataFrame:
    """Share of parseable lines whose ``cancelled`` is exactly 'Yes'."""
    return parseable_lines(lines).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("cancelled") == "Yes", 1)).alias("cancelled"),
    ).withColumn("cancel_rate", F.try_divide(F.col("cancelled").cast("double"), F.col("lines").cast("double")))


def lateness_days(received_at: str = "received_at", sale_day: str = "date"):
    """Whole days from a sale day to the day its line arrived."""
    return F.datediff(F.to_date(received_at), F.col(sale_day))


__all__ = [
    "OUTCOMES",
    "TRANSACTION_COLUMNS",
    "cancellation_rate",
    "clean_transactions",
    "drop_cancelled",
    "intake_by_file",
    "lateness_days",
    "line_outcome",
    "outcome_counts",
    "parseable_lines",
    "rejected_lines",
    "sale_lines",
    "to_transactions",
    "with_invoice_time",
]
