"""Saving and loading models with their feature list and metrics.

A model folder holds ``model/`` (a saved ``PipelineModel``) and
``metadata/`` (one JSON row: features in order, metrics).  The metadata is
written last, so a folder without it is an unfinished save and loads as
``None``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType, DoubleType, MapType, StringType, StructField, StructType

from saffron.sources import path_exists

METADATA_SCHEMA = StructType(
    [
        StructField("features", ArrayType(StringType())),
        StructField("metrics", MapType(StringType(), DoubleType())),
        StructField("params", MapType(StringType(), StringType())),
    ]
)


@dataclass
class SavedModel:
    model: PipelineModel | None
    features: list[str]
    metrics: dict[str, float]
    params: dict[str, str] = field(default_factory=dict)


def save_metadata(spark: SparkSession, path: str, features: list[str], metrics: dict[str, float],
                  params: dict[str, str] | None = None) -> None:
    row = [(list(features), {k: float(v) for k, v in metrics.items()}, dict(params or {}))]
    spark.createDataFrame(row, METADATA_SCHEMA).coalesce(1).write.mode("overwrite").json(f"{path}/metadata")


def load_metadata(spark: SparkSession, path: str) -> tuple[list[str], dict[str, float], dict[str, str]] | None:
    meta_path = f"{path}/metadata"
    if not path_exists_dir(spark, meta_path):
        return None
    rows = spark.read.schema(METADATA_SCHEMA).json(meta_path).collect()
    if not rows:
        return None
    r = rows[0]
    return list(r["features"] or []), dict(r["metrics"] or {}), dict(r["params"] or {})


def save_model(spark: SparkSession, model: PipelineModel, features: list[str], metrics: dict[str, float],
               path: str, params: dict[str, str] | None = None) -> None:
    """Save a fitted pipeline, then its metadata."""
    model.write().overwrite().save(f"{path}/model")
    save_metadata(spark, path, features, metrics, params)


def load_model(spark: SparkSession, path: str) -> SavedModel | None:
    """Load a saved pipeline with its metadata; ``None`` when absent or unfinished."""
    meta = load_metadata(spark, path)
    if meta is None:
        return None
    features, metrics, params = meta
    model = PipelineModel.load(f"{path}/model") if path_exists_dir(spark, f"{path}/model") else None
    return SavedModel(model, features, metrics, params)


def path_exists_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


__all__ = ["SavedModel", "load_metadata", "load_model", "path_exists", "save_metadata", "save_model"]
