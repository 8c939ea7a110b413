"""Quality score of documents by kernel ridge regression on their statistics.

Each text becomes a few statistics.  Random Fourier features of the
standardised statistics stand in for a Gaussian kernel.  Every partition sums
its part of the normal equations, Spark adds the parts, and the driver solves
one small system however many labelled documents there are.  Isotonic
regression turns the raw predictions into probabilities; it is fitted on
predictions for documents that their model has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saffron.llm.storage import stored

FEATURES = 160
SLICE = 1 << 20
# Raw predictions are pooled to this fineness before the calibration.
STEPS = 1000

# Classes of bytes: 0 letter, part of one, or digit; 1 capital, 2 space, 3 mark of prose, 4 other.
CLASSES = np.array([
    0 if b >= 128 or chr(b).isdigit() or chr(b).islower() else 1 if chr(b).isupper() else 2 if chr(b).isspace()
    else 3 if chr(b) in ".,;:?'\"()-+=@" else 4 for b in range(256)], np.uint8)


def statistics(text: str | None) -> list[float]:
    """Statistics of a whole text; null counts as empty."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    kinds = sum((np.bincount(CLASSES[data[at : at + SLICE]], minlength=5) for at in range(0, len(data), SLICE)), np.zeros(5))
    words = (text or "").split()
    n, size = max(len(words), 1), max(len(data), 1)
    return [
        float(np.log1p(len(words))),
        min(size / n, 15.0),
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        sum(len(w) < 4 for w in words) / n,
        *(float(k) for k in kinds[[1, 3, 4]] / size),
        min(float(kinds[4]) / n, 3.0),
    ]


@dataclass
class QualityModel:
    """Fourier features, their weights and the calibration."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phase: np.ndarray
    weights: np.ndarray | None = None
    raw: np.ndarray | None = None
    calibrated: np.ndarray | None = None

    def features(self, x: np.ndarray) -> np.ndarray:
        waves = np.cos((x - self.mean) / self.scale @ self.waves + self.phase) * np.sqrt(2 / len(self.phase))
        return np.hstack([waves, np.ones((len(x), 1))])

    def score(self, x: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.ones(len(x))
        return np.interp(self.features(x) @ self.weights, self.raw, self.calibrated)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.to_list(), float).reshape(len(column), -1)


def pooled(total: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Rising means closest to total / count: adjacent violators are pooled."""
    blocks: list[list[float]] = []
    for t, c in zip(total, count, strict=True):
        blocks.append([t, c, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            t, c, k = blocks.pop()
            blocks[-1] = [blocks[-1][0] + t, blocks[-1][1] + c, blocks[-1][2] + k]
    return np.repeat([t / c for t, c, _ in blocks], [int(k) for _, _, k in blocks])


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the column ``statistics`` (array of double)."""

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts], dtype=object)

    return docs.withColumn("statistics", measured(text))


def fit_quality(rows: DataFrame, width: float = 3.0, ridge: float = 1e-3, seed: int = 11) -> QualityModel:
    """Fit on all rows of ``statistics``, ``label`` (0 or 1) and ``fold`` (a small integer).

    Rows without label are left out.  Without any labelled row every text
    scores 1.
    """
    rows = rows.where("label is not null").select("statistics", F.col("label").cast("double"), "fold")
    size, random = len(statistics("")), np.random.default_rng(seed)
    waves, phase = random.normal(0, 1 / width, (size, FEATURES)), random.uniform(0, 2 * np.pi, FEATURES)
    if rows.isEmpty():
        return QualityModel(np.zeros(size), np.ones(size), waves, phase)
    summary = rows.agg(Summarizer.metrics("mean", "std").summary(array_to_vector("statistics")).alias("s")).first().s
    model = QualityModel(summary.mean.toArray(), np.maximum(summary.std.toArray(), 1e-6), waves, phase)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for fold, part in batch.groupby("fold"):
                phi = model.features(_matrix(part.statistics))
                sums[fold] = sums.get(fold, 0) + phi.T @ np.hstack([phi, part.label.to_numpy()[:, None]])
        for fold, total in sums.items():
            yield pd.DataFrame({"fold": fold, "line": range(len(total)), "part": list(total)})

    summed = rows.mapInPandas(partial, "fold int, line int, part array<double>").groupBy("fold", "line").agg(
        vector_to_array(Summarizer.sum(array_to_vector("part"))).alias("part")).collect()
    equations: dict[int, np.ndarray] = {}
    for row in summed:
        equations.setdefault(row.fold, np.zeros((FEATURES + 1, FEATURES + 2)))[row.line] = row.part

    def solved(total: np.ndarray) -> np.ndarray:
        penalty = ridge * max(total[-1, -2], 1) * np.eye(FEATURES + 1)
        return np.linalg.solve(total[:, :-1] + penalty, total[:, -1])

    everything = sum(equations.values())
    unseen = {f: solved(everything - own if len(equations) > 1 else own) for f, own in equations.items()}

    def predicted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            phi = model.features(_matrix(batch.statistics))
            raw = (phi * np.array([unseen[f] for f in batch.fold]).reshape(phi.shape)).sum(axis=1)
            yield pd.DataFrame({"raw": (np.clip(raw, -1, 2) * STEPS).round().astype("int64"), "label": batch.label})

    steps = rows.mapInPandas(predicted, "raw long, label double").groupBy("raw").agg(
        F.sum("label").alias("good"), F.count("*").alias("n")).orderBy("raw").toPandas()
    model.weights = solved(everything)
    model.raw = steps.raw.to_numpy() / STEPS
    model.calibrated = pooled(steps.good.to_numpy(float), steps.n.to_numpy(float))
    return model


def score_quality(rows: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """Replace ``statistics`` by ``score`` (0 to 1) and ``predicted`` (1 from the threshold on)."""

    @F.pandas_udf("double")
    def scored(column: pd.Series) -> pd.Series:
        return pd.Series(model.score(_matrix(column)) if len(column) else [], dtype=float)

    return rows.withColumn("score", scored("statistics")).drop("statistics").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def rated(docs: DataFrame, labels: DataFrame, held_out: int = 2, key: str = "doc_id", text: str = "text",
          threshold: float = 0.7) -> DataFrame:
    """Return key, ``held_out``, ``score`` and ``predicted`` of every document.

    ``labels`` has the key and ``quality``.  A document belongs to the part
    crc32(key as text) mod 4; labels of the part ``held_out`` are never used.
    Rows are kept as they come, repeated ones too.
    """
    fold = (F.crc32(F.col(key).cast("string")) % 4).cast("int")
    measured = stored(with_statistics(docs.select(key, text), text).select(key, F.coalesce(fold, F.lit(0)).alias("fold"), "statistics"), "statistics")
    marked = labels.where("quality is not null").groupBy(key).agg(F.max("quality").alias("label"))
    known = measured.where(F.col("fold") != held_out).join(marked, key)
    return score_quality(measured, fit_quality(known), threshold).select(
        key, (F.col("fold") == held_out).alias("held_out"), "score", "predicted")


def keep_good(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """Keep the documents that the classifier accepts, with their columns; those without key stay."""
    rejected = rated(docs, labels, key=key).where("predicted = 0").select(key)
    return docs.join(rejected, key, "left_anti")
