"""What the revenue forecast would have said at earlier times, against what came.

Each cutoff has a model of its own, fitted on the days up to it.  A series has few
days, so one task fits one model; the models are fitted side by side.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saffron.ml.forecast import make_step_runner
from saffron.operators.timeseries import FORECAST_FEATURES

# Day rows that a complete row needs before it, its own included.
FIRST_COMPLETE = 29


def boosted_trees(x: np.ndarray, y: np.ndarray, trees: int = 300, rate: float = 0.05, depth: int = 4) -> list[dict[str, np.ndarray]]:
    """Regression trees, each fitted to what those before it leave over, as node arrays for ``make_step_runner``.

    The first one is the mean.  Every value between two neighbours is tried as a split.
    """
    fitted = [{"feature": np.array([-1]), "threshold": np.zeros(1), "left": np.array([-1]), "right": np.array([-1]),
               "value": np.array([y.mean()]), "weight": np.float64(1)}]
    rest = y - y.mean()
    for _ in range(trees):
        nodes = {name: [] for name in ("feature", "threshold", "left", "right", "value")}
        step = np.zeros(len(y))

        def grow(rows: np.ndarray, level: int) -> int:
            at = len(nodes["value"])
            for name, value in zip(nodes, (-1, 0.0, -1, -1, rest[rows].mean()), strict=True):
                nodes[name].append(value)
            split = _best_split(x[rows], rest[rows]) if level < depth else None
            if split is None:
                step[rows] = nodes["value"][at]
            else:
                nodes["feature"][at], nodes["threshold"][at] = split
                low = x[rows, split[0]] <= split[1]
                nodes["left"][at] = grow(rows[low], level + 1)
                nodes["right"][at] = grow(rows[~low], level + 1)
            return at

        grow(np.arange(len(y)), 0)
        rest = rest - rate * step
        fitted.append({name: np.array(values) for name, values in nodes.items()} | {"weight": np.float64(rate)})
    return fitted


def _best_split(x: np.ndarray, rest: np.ndarray) -> tuple[int, float] | None:
    """The feature and threshold that lower the squared error most; ``None`` if none does."""
    order = np.argsort(x, axis=0, kind="stable")
    values = np.take_along_axis(x, order, axis=0)
    n = np.arange(1, len(x))[:, None]
    below = np.cumsum(rest[order], axis=0)[:-1]
    gain = np.where(values[1:] > values[:-1], below**2 / n + (rest.sum() - below) ** 2 / (len(x) - n), -np.inf)
    if not gain.size or gain.max() <= rest.sum() ** 2 / len(x) + 1e-9:
        return None
    place, feature = np.unravel_index(gain.argmax(), gain.shape)
    return int(feature), float(values[place : place + 2, feature].mean())


def quarter_ends(daily: DataFrame, horizon: int = 30) -> list:
    """The last trading day of each quarter that has enough days before it and ``horizon`` days after it."""
    ends = daily.groupBy(F.trunc("date", "quarter").alias("quarter")).agg(F.max("date").alias("cutoff"), F.max("trend").alias("trend"))
    last = daily.agg(F.max("date").alias("last"))
    far = F.date_add("cutoff", horizon) <= F.col("last")
    rows = ends.join(F.broadcast(last), far).where(F.col("trend") >= FIRST_COMPLETE - 1).select("cutoff").collect()
    return sorted(row["cutoff"] for row in rows)


def _forecaster(horizon: int, window: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Fit a model on the days of one cutoff, and tell its forecast and that of the running mean."""
    def run(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date").assign(_n=len(days))
        complete = days.dropna(subset=FORECAST_FEATURES)
        trees = boosted_trees(complete[FORECAST_FEATURES].to_numpy(float), complete["revenue"].to_numpy(float))
        out = make_step_runner(trees, horizon, ["cutoff"], FORECAST_FEATURES)(days)
        values = days["revenue"].astype(float).tolist()
        for _ in range(horizon):
            values.append(max(float(np.mean(values[-window:])), 0.0))
        return pd.DataFrame({"cutoff": out["cutoff"], "train_days": len(complete), "date": out["date"], "forecast": out["revenue"],
                             "baseline": values[-horizon:]})
    return run


def backtest(daily: DataFrame, horizon: int = 30, window: int = 7) -> DataFrame:
    """Errors of the recursive forecast from each quarter's end, and of the mean of the last ``window`` days.

    ``daily`` is the daily feature table.  Forecasts are compared on the
    trading days among the next ``horizon`` days; both errors are null if there
    is none.  Days after a cutoff never reach its model.
    """
    schema = "cutoff date, train_days long, date date, forecast double, baseline double"
    cutoffs = F.array(*map(F.lit, quarter_ends(daily, horizon))).cast("array<date>")
    days = daily.select("date", F.col("revenue").cast("double").alias("revenue"), *(F.col(c).cast("double").alias(c) for c in FORECAST_FEATURES))
    known = days.withColumn("cutoff", F.explode(F.filter(cutoffs, lambda c: c >= F.col("date"))))
    told = known.groupBy("cutoff").applyInPandas(_forecaster(horizon, window), schema)
    return told.join(days.select("date", "revenue"), "date", "left").groupBy("cutoff", "train_days").agg(
        F.count("revenue").alias("test_days"),
        F.avg(F.abs(F.col("revenue") - F.col("forecast"))).alias("model_mae"),
        F.avg(F.abs(F.col("revenue") - F.col("baseline"))).alias("baseline_mae"))
