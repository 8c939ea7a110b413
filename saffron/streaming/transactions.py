"""Structured Streaming over the nightly point-of-sale exports.

Exports land as Parquet files in a landing folder (one folder per export
file is fine).  The file source picks up new files in modification order;
its offset log in the checkpoint folder records which files each
micro-batch read, so a restart resumes after the last committed batch and
replays an interrupted one with exactly the same files.

* :func:`stream_transactions` cleans each batch (a stateless projection)
  and appends to the transactions table through the file sink, whose own
  log makes every batch's output appear exactly once.
* :func:`stream_daily_revenue` keeps a daily table current.  Distinct
  order counts are not additive, so each batch writes its per-(date,
  order) partial sums under its batch id (an idempotent overwrite), then
  recomputes only the months the batch touched from all partials of those
  months.  Lines arriving weeks late simply touch an old month again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saffron.functions import zero_money
from saffron.operators.cleaning import clean_transactions
from saffron.sources import ORDER_LINES_SCHEMA, path_exists


def _source(spark: SparkSession, landing: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(ORDER_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "10 seconds")


def stream_transactions(spark: SparkSession, landing: str, table: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        interval: str | None = None) -> StreamingQuery:
    """Start the stream that appends cleaned lines to ``table`` (partitioned by year)."""
    tx = clean_transactions(_source(spark, landing, max_files_per_trigger))
    writer = (
        tx.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("year")
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start(table)


def run_transactions(spark: SparkSession, landing: str, table: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every export not yet processed, then return the transactions table."""
    query = stream_transactions(spark, landing, table, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    return spark.read.parquet(table)


def _daily_batch(parts: str, daily: str):
    """The per-batch update of the daily table (idempotent for a replayed batch id).

    Partials and the daily table are partitioned by month, so a batch
    rewrites only the months it touched and the folder count stays small.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        partial = (
            clean_transactions(batch)
            .groupBy("date", "OrderID")
            .agg(
                F.sum("line_revenue").alias("revenue"),
                F.sum("profit").alias("profit"),
                F.sum("Quantity").alias("quantity"),
            )
            .withColumn("month", F.date_format("date", "yyyy-MM"))
            .persist()
        )
        touched = [r["month"] for r in partial.select("month").distinct().collect()]
        if touched:
            (
                partial.withColumn("batch_id", F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("month", "batch_id")
                .parquet(parts)
            )
            rows = spark.read.parquet(parts).where(F.col("month").isin(touched))
            days = rows.groupBy("month", "date").agg(
                zero_money(F.sum("revenue")).alias("revenue"),
                zero_money(F.sum("profit")).alias("profit"),
                F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"),
                F.count_distinct("OrderID").alias("n_orders"),
            )
            (
                days.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("month")
                .parquet(daily)
            )
        partial.unpersist()

    return apply


def stream_daily_revenue(spark: SparkSession, landing: str, state: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         interval: str | None = None) -> StreamingQuery:
    """Start the stream that keeps ``state/daily`` current; partials live in ``state/parts``."""
    lines = _source(spark, landing, max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(_daily_batch(f"{state}/parts", f"{state}/daily")).option(
        "checkpointLocation", checkpoint
    )
    return _trigger(writer, available_now, interval).start()


def read_daily_table(spark: SparkSession, state: str) -> DataFrame:
    """The stored daily table: date, revenue, profit, quantity, n_orders."""
    path = f"{state}/daily"
    if not path_exists(spark, path):
        schema = "date date, revenue decimal(28,2), profit decimal(28,2), quantity bigint, n_orders bigint"
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).select("date", "revenue", "profit", "quantity", "n_orders")


def run_daily_revenue(spark: SparkSession, landing: str, state: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every export not yet processed, then return the daily table."""
    query = stream_daily_revenue(spark, landing, state, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    return read_daily_table(spark, state)
