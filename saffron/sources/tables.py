"""Declared schemas and the readers and writers of stored tables.

Inputs are always read with a declared schema, never inferred, so a bad
file fails at the scan instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.errors import AnalysisException

MONEY = DecimalType(18, 2)

ORDER_LINES_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("sale_date", StringType()),
        StructField("weekday_name", StringType()),
        StructField("sale_time", StringType()),
        StructField("category", StringType()),
        StructField("item_name", StringType()),
        StructField("quantity", IntegerType()),
        StructField("price_per_item", MONEY),
        StructField("gross_sales", MONEY),
        StructField("est_cost", MONEY),
        StructField("est_profit", MONEY),
        StructField("order_type", StringType()),
        StructField("payment", StringType()),
        StructField("cancelled", StringType()),
        StructField("source_file", StringType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

REPORT_REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("requested_at", TimestampNTZType()),
        StructField("start_date", DateType()),
        StructField("end_date", DateType()),
        StructField("order_types", ArrayType(StringType())),
        StructField("categories", ArrayType(StringType())),
        StructField("horizon_days", IntegerType()),
    ]
)

SENTIMENT_LEXICON_SCHEMA = StructType(
    [StructField("token", StringType()), StructField("valence", DoubleType())]
)

# Header of the point-of-sale CSV export, mapped to the order_lines names.
SALES_CSV_HEADER = {
    "OrderID": "order_id",
    "Date": "sale_date",
    "DayOfWeek": "weekday_name",
    "Time": "sale_time",
    "Category": "category",
    "Line item name": "item_name",
    "Quantity": "quantity",
    "Price Per Item": "price_per_item",
    "Gross Sales": "gross_sales",
    "Est. Cost": "est_cost",
    "Est. Profit": "est_profit",
    "OrderType": "order_type",
    "Payment": "payment",
    "Cancelled": "cancelled",
}


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def table_version(spark: SparkSession, root: str, name: str) -> str:
    """A short key that changes with the name, size or time of any file of a table; no file is opened."""
    files = spark.read.format("binaryFile").load(table_path(root, name)).select(
        F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("file"))
    return f"{int(files.agg(F.coalesce(F.sum("file"), F.lit(0))).first()[0]) % (1 << 48):012x}"


def read_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw order lines, with the declared schema."""
    return spark.read.schema(ORDER_LINES_SCHEMA).parquet(table_path(root, "order_lines"))


def read_report_requests(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard report requests, with the declared schema."""
    return spark.read.schema(REPORT_REQUESTS_SCHEMA).parquet(table_path(root, "report_requests"))


def read_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """The (token, valence) sentiment lexicon."""
    return spark.read.schema(SENTIMENT_LEXICON_SCHEMA).parquet(table_path(root, "sentiment_lexicon"))


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read point-of-sale CSV exports into the order_lines shape.

    Money columns are read as text and cast to decimals, so ``7.0`` and
    ``7.00`` load alike.  ``source_file`` is the export's file name and
    ``received_at`` its modification time.
    """
    text = StructType([StructField(name, StringType()) for name in SALES_CSV_HEADER])
    raw = spark.read.csv(path, schema=text, header=True, escape='"', enforceSchema=False)
    typed = raw.select(
        *[
            F.col(f"`{src}`").try_cast(ORDER_LINES_SCHEMA[dst].dataType).alias(dst)
            if dst in ("quantity", "price_per_item", "gross_sales", "est_cost", "est_profit")
            else F.col(f"`{src}`").alias(dst)
            for src, dst in SALES_CSV_HEADER.items()
        ],
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("source_file"),
        F.col("_metadata.file_modification_time").cast(TimestampNTZType()).alias("received_at"),
    )
    return typed


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Scan a table written by :func:`write_table`; a partitioned one without rows needs its schema."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(f"{root.rstrip('/')}/{name}")


def write_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Replace stored table ``name`` under ``root``; returns its path."""
    path = f"{root.rstrip('/')}/{name}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def export_csv(df: DataFrame, path: str) -> str:
    """Export a table as CSV files with a header row."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True
