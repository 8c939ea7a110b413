"""The daily revenue series: features, windows, seasonality and baselines.

One row per trading day, so after the first aggregation every frame here
is bounded by the calendar (about a thousand days), whatever the number of
lines.  Windows are ordered by date within the optional series keys ``by``;
lags and means count rows (trading days), not calendar days, and are null
until their frame is full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saffron.functions import clip_at_zero, day_name, month_name
from saffron.operators.sales import daily_sales

LAGS = (1, 7, 14, 28)
MEAN_SIZES = (7, 28)
FORECAST_FEATURES = [
    "day_of_week", "month", "is_weekend", "trend",
    "lag_1", "lag_7", "lag_14", "lag_28", "rolling_7", "rolling_28",
]


def _w(by: Sequence[str]) -> Window:
    return Window.partitionBy(*by).orderBy("date")


def add_calendar(daily: DataFrame) -> DataFrame:
    """day_of_week (0 = Monday), month and is_weekend of the date."""
    dow = F.weekday("date")
    return daily.withColumns(
        {
            "day_of_week": dow,
            "month": F.month("date"),
            "is_weekend": F.when(dow >= 5, 1).otherwise(0),
        }
    )


def add_trend(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Zero-based position of the date within its series."""
    return daily.withColumn("trend", (F.row_number().over(_w(by)) - 1).cast("int"))


def add_lags(daily: DataFrame, lags: Sequence[int] = LAGS, by: Sequence[str] = (), col: str = "revenue") -> DataFrame:
    """``lag_n``: the value n rows earlier, null if none."""
    w = _w(by)
    return daily.withColumns({f"lag_{n}": F.lag(col, n).over(w) for n in lags})


def _full_mean(col: str, w: Window, size: int):
    frame_count = F.count(col).over(w)
    return F.when(frame_count == size, F.avg(F.col(col).cast("double")).over(w))


def add_prior_means(daily: DataFrame, sizes: Sequence[int] = MEAN_SIZES, by: Sequence[str] = (),
                    col: str = "revenue") -> DataFrame:
    """``rolling_n``: mean of the previous n rows, current row excluded."""
    return daily.withColumns(
        {f"rolling_{n}": _full_mean(col, _w(by).rowsBetween(-n, -1), n) for n in sizes}
    )


def moving_averages(daily: DataFrame, sizes: Sequence[int] = MEAN_SIZES, by: Sequence[str] = (),
                    col: str = "revenue") -> DataFrame:
    """``ma_n``: mean of the current row and the n - 1 rows before it."""
    return daily.withColumns(
        {f"ma_{n}": _full_mean(col, _w(by).rowsBetween(1 - n, 0), n) for n in sizes}
    )


def daily_features(tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The forecaster's table: daily totals, calendar, trend, lags and prior means."""
    return series_features(daily_sales(tx, by), by)


def series_features(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Calendar, trend, lags and prior means of daily totals."""
    feats = add_prior_means(add_lags(add_trend(add_calendar(daily), by), by=by), by=by)
    return feats.select(
        *by, "date", "revenue", "profit", "quantity", "n_orders", "day_of_week", "month",
        "is_weekend", "trend", *[f"lag_{n}" for n in LAGS], *[f"rolling_{n}" for n in MEAN_SIZES],
    )


def complete_rows(df: DataFrame, cols: Sequence[str] = FORECAST_FEATURES) -> DataFrame:
    """Rows with no null among ``cols``."""
    return df.dropna(subset=list(cols))


def daily_kpis(daily: DataFrame) -> DataFrame:
    """Mean revenue per trading day and the number of days."""
    return daily.agg(
        F.avg(F.col("revenue").cast("double")).alias("avg_daily_revenue"),
        F.count(F.lit(1)).alias("days"),
    )


def weekday_seasonality(daily: DataFrame) -> DataFrame:
    """Mean daily revenue per weekday over trading days."""
    return daily.groupBy(F.weekday("date").alias("day_of_week")).agg(
        F.avg(F.col("revenue").cast("double")).alias("avg_revenue"),
        F.count(F.lit(1)).alias("days"),
    ).select("day_of_week", day_name("day_of_week").alias("day_name"), "avg_revenue", "days")


def month_seasonality(daily: DataFrame) -> DataFrame:
    """Mean daily revenue per month of the year over trading days."""
    return daily.groupBy(F.month("date").alias("month")).agg(
        F.avg(F.col("revenue").cast("double")).alias("avg_revenue"),
        F.count(F.lit(1)).alias("days"),
    ).select("month", month_name("month").alias("month_name"), "avg_revenue", "days")


def best_worst_weekday(daily: DataFrame) -> DataFrame:
    """Weekdays with the highest and lowest mean revenue, and the best mean.

    Ties go to the smaller weekday number; with no days: 'N/A', 'N/A', 0.
    """
    means = daily.groupBy(F.weekday("date").alias("d")).agg(
        F.avg(F.col("revenue").cast("double")).alias("m")
    )
    picked = means.agg(
        F.min_by("d", F.struct((-F.col("m")).alias("k"), F.col("d").alias("t"))).alias("best"),
        F.min_by("d", F.struct(F.col("m").alias("k"), F.col("d").alias("t"))).alias("worst"),
        F.max("m").alias("best_mean"),
    )
    return picked.select(
        F.coalesce(day_name("best"), F.lit("N/A")).alias("best_day"),
        F.coalesce(day_name("worst"), F.lit("N/A")).alias("worst_day"),
        F.coalesce(F.col("best_mean"), F.lit(0.0)).alias("best_mean"),
    )


def recent_history(daily: DataFrame, n: int = 90) -> DataFrame:
    """The n latest trading days (all if fewer): date and revenue."""
    return daily.orderBy(F.desc("date")).limit(n).select("date", "revenue")


def forecast_split(features: DataFrame, train: float = 0.85) -> DataFrame:
    """Chronological split of complete rows: first floor(0.85 m) train, rest test."""
    from saffron.operators.ranking import chronological_split

    return chronological_split(complete_rows(features), "date", train)


def future_calendar(daily: DataFrame, horizon: int = 30) -> DataFrame:
    """Calendar features of the ``horizon`` days after the last trading day.

    Steps are calendar days (closed days included); trend continues from
    the day count: trend = n + step - 1.
    """
    last = daily.agg(F.max("date").alias("last"), F.count(F.lit(1)).alias("n"))
    steps = last.where(F.col("last").isNotNull()).select(
        "last", "n", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    )
    d = F.date_add("last", F.col("step"))
    dow = F.weekday(d)
    return steps.select(
        F.col("step").cast("int").alias("step"),
        d.alias("date"),
        dow.alias("day_of_week"),
        day_name(dow).alias("day_name"),
        F.month(d).alias("month"),
        F.when(dow >= 5, 1).otherwise(0).alias("is_weekend"),
        (F.col("n") + F.col("step") - 1).cast("int").alias("trend"),
    )


def forecast_errors(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """MAE and MAPE (over actual + 1) of predictions clipped at 0."""
    y = F.col(actual).cast("double")
    p = clip_at_zero(F.col(predicted).cast("double"))
    return df.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(y - p)).alias("mae"),
        (F.lit(100.0) * F.avg(F.abs((y - p) / (y + 1)))).alias("mape"),
    )


def naive_forecast_errors(features: DataFrame) -> DataFrame:
    """Errors of the same-weekday-last-week baseline (lag_7) on the test days."""
    test = forecast_split(features).where(F.col("split") == "test")
    return forecast_errors(test, "revenue", "lag_7")


def recursive_mean_forecast(daily: DataFrame, horizon: int = 30, window: int = 7) -> DataFrame:
    """Recursive baseline: each future day is the mean of the previous ``window``
    values (all if fewer), earlier forecasts included, at least 0.

    The recursion runs as a native ``aggregate`` over the step sequence on
    the last ``window`` revenues, so no row leaves the JVM.
    """
    tail = (
        daily.select("date", F.col("revenue").cast("double").alias("v"))
        .orderBy(F.desc("date"))
        .limit(window)
        .agg(
            F.max("date").alias("last"),
            F.transform(
                F.array_sort(F.collect_list(F.struct("date", "v"))), lambda s: s["v"]
            ).alias("vals"),
        )
        .where(F.col("last").isNotNull())
    )
    init = F.struct(F.col("vals").alias("vals"), F.array().cast("array<double>").alias("preds"))

    def step(acc, _i):
        recent = F.slice(acc["vals"], -F.least(F.size(acc["vals"]), F.lit(window)), window)
        mean = F.aggregate(recent, F.lit(0.0), lambda a, x: a + x) / F.size(recent)
        pred = F.greatest(mean, F.lit(0.0))
        return F.struct(
            F.concat(acc["vals"], F.array(pred)).alias("vals"),
            F.concat(acc["preds"], F.array(pred)).alias("preds"),
        )

    run = tail.select(
        "last", F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), init, step)["preds"].alias("preds")
    )
    out = run.select("last", F.posexplode("preds").alias("i", "revenue"))
    d = F.date_add("last", F.col("i") + 1)
    return out.select(
        (F.col("i") + 1).cast("int").alias("step"), d.alias("date"),
        day_name(F.weekday(d)).alias("day_name"), "revenue",
    )
