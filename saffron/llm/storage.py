"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from saffron.session import shared_dir

_SCRATCH: ContextVar[str | None] = ContextVar("scratch", default=None)


def stored(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and return it read back.

    Later steps start from the written rows: a lost executor costs no
    recomputation of what stands before, and a result used twice is made once.
    Inside a ``scratch`` block, only ``lasting`` tables outlive it.
    """
    spark = df.sparkSession
    folder = (None if lasting else _SCRATCH.get()) or f"{shared_dir(spark)}/llm"
    path = f"{folder}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Keep the tables stored in this block in a new folder, which is removed at its end."""
    folder = f"{shared_dir(spark)}/llm/scratch-{uuid.uuid4().hex}"
    before = _SCRATCH.set(folder)
    try:
        yield
    finally:
        _SCRATCH.reset(before)
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
