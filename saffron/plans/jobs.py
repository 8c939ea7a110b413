"""Jobs: each reads the tables under ``root`` and returns one report DataFrame.

``root`` is a folder holding ``order_lines.parquet`` and, where needed,
``report_requests.parquet`` and ``sentiment_lexicon.parquet``.  A job only
builds the plan (models are fitted where the report needs one); the caller
decides when to run it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saffron.operators import cleaning, products, rfm, sales, timeseries
from saffron.sources import read_order_lines


def output_dir(spark: SparkSession, root: str) -> str:
    """Where the jobs for the tables under ``root`` write their own tables."""
    from saffron.session import input_key, work_dir

    return work_dir(spark, "tables", input_key(root))


def _stored(spark: SparkSession, df: DataFrame, root: str, name: str,
            partition_by: list[str] | None = None, csv: bool = False) -> DataFrame:
    """Replace table ``name`` in the output folder (optionally with a CSV export) and read it back."""
    from saffron.sources import export_csv, read_table, write_table

    out = output_dir(spark, root)
    write_table(df, out, name, partition_by)
    stored = read_table(spark, out, name, df.schema).select(*df.columns)
    if csv:
        export_csv(stored, f"{out}/exports/{name}_csv")
    return stored


def transactions(spark: SparkSession, root: str) -> DataFrame:
    """Clean transactions of the order lines under ``root``."""
    return cleaning.clean_transactions(read_order_lines(spark, root))


def daily_table(spark: SparkSession, root: str) -> DataFrame:
    """The daily feature series of the order lines under ``root``."""
    return timeseries.daily_features(transactions(spark, root))


def products_table(spark: SparkSession, root: str) -> DataFrame:
    return products.product_summary(transactions(spark, root))


def rfm_orders(spark: SparkSession, root: str) -> DataFrame:
    return rfm.rfm_table(transactions(spark, root))


# -- cleaning and audits -----------------------------------------------------

def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The transactions table, written (replacing any earlier one) partitioned by year."""
    return _stored(spark, transactions(spark, root), root, "transactions", ["year"])


def validate_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines per outcome; rejected lines go to the quarantine table with their outcome."""
    from saffron.sources import write_table

    classified = cleaning.line_outcome(read_order_lines(spark, root))
    write_table(cleaning.rejected_lines(classified), output_dir(spark, root), "order_lines_quarantine")
    return cleaning.outcome_counts(classified)


def remove_resent_lines(spark: SparkSession, root: str) -> DataFrame:
    """How much lines sent more than once inflate each month; the others go to the table transactions_sent_once."""
    from saffron.operators import resent
    from saffron.session import ensure_checkpoint_dir
    from saffron.sources import write_table

    ensure_checkpoint_dir(spark)
    marked = resent.mark_resent(cleaning.sale_lines(read_order_lines(spark, root))).checkpoint(eager=True)
    once = cleaning.to_transactions(marked.where("not resent"))
    write_table(once, output_dir(spark, root), "transactions_sent_once", ["year"])
    return resent.monthly_inflation(marked)


def load_csv_exports(spark: SparkSession, landing: str) -> DataFrame:
    """Every record of the CSV exports under ``landing`` with its outcome.

    Loaded records go to the table csv_order_lines, broken ones with their text
    to csv_quarantine; three loaded rows are printed.
    """
    from saffron.session import ensure_checkpoint_dir
    from saffron.sources import read_table, write_table
    from saffron.sources.exports import RECORD, load_sales_exports

    ensure_checkpoint_dir(spark)
    out = output_dir(spark, landing)
    records = load_sales_exports(spark, landing).checkpoint(eager=True)
    write_table(records.where("outcome = 'loaded'").drop(RECORD), out, "csv_order_lines")
    write_table(records.where("outcome != 'loaded'").select("source_file", "outcome", RECORD), out, "csv_quarantine")
    sales.preview(read_table(spark, out, "csv_order_lines"), 3).show()
    return records.drop(RECORD)


def unify_menu_names(spark: SparkSession, root: str) -> DataFrame:
    """The unified name of every item and category text; transactions with them go to transactions_unified."""
    from saffron.operators import naming
    from saffron.session import ensure_checkpoint_dir
    from saffron.sources import write_table

    ensure_checkpoint_dir(spark)
    tx = transactions(spark, root)
    names = naming.menu_names(tx).checkpoint(eager=True)
    write_table(naming.with_unified_names(tx, names), output_dir(spark, root), "transactions_unified", ["year"])
    return names


def intake_by_file(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.intake_by_file(read_order_lines(spark, root))


def cancellation_rate(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.cancellation_rate(read_order_lines(spark, root))


# -- sales reports -------------------------------------------------------------

def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    return sales.dataset_profile(transactions(spark, root))


def filter_options(spark: SparkSession, root: str) -> DataFrame:
    return sales.filter_options(transactions(spark, root))


def sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_kpis(transactions(spark, root))


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales.daily_sales(transactions(spark, root))


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    return sales.monthly_summary(transactions(spark, root))


def delivery_monthly_summary(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Monthly revenue, profit, margin and orders of delivery sales in a date range."""
    tx = sales.filter_sales(transactions(spark, root), start, end, order_types=["Delivery"])
    return sales.monthly_summary(tx)


def monthly_by_order_type(spark: SparkSession, root: str) -> DataFrame:
    return sales.monthly_by_order_type(transactions(spark, root))


def revenue_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_by_weekday(transactions(spark, root))


def revenue_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_by_hour(transactions(spark, root))


def revenue_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_heatmap(transactions(spark, root))


def daily_sales_by_order_type(spark: SparkSession, root: str) -> DataFrame:
    return sales.daily_sales_by_order_type(transactions(spark, root))


def top_items(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_items(transactions(spark, root), 10)


def items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of menu items that share orders, to plan bundles."""
    from saffron.operators import baskets

    return baskets.items_bought_together(transactions(spark, root))


def explain_revenue_change(spark: SparkSession, root: str) -> DataFrame:
    """Price, volume, mix and range effects in each month's change of revenue."""
    from saffron.operators import changes
    from saffron.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    return changes.revenue_changes(transactions(spark, root))


def price_change_impact(spark: SparkSession, root: str) -> DataFrame:
    """Units and profit per trading day before and after each price change."""
    from saffron.operators import changes
    from saffron.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    return changes.price_changes(transactions(spark, root))


def approx_daily_order_counts(spark: SparkSession, root: str) -> DataFrame:
    return sales.approx_daily_order_counts(transactions(spark, root))


def formatted_monthly_report(spark: SparkSession, root: str) -> DataFrame:
    return sales.formatted_monthly_report(monthly_summary(spark, root))


# -- products ------------------------------------------------------------------

def product_summary(spark: SparkSession, root: str) -> DataFrame:
    """The products table (written)."""
    return _stored(spark, products_table(spark, root), root, "products")


def _category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return products.category_revenue(transactions(spark, root))


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The category_revenue table (written)."""
    return _stored(spark, _category_revenue(spark, root), root, "category_revenue")


def order_type_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ordertype_revenue table (written without the share) and the share."""
    table = products.order_type_revenue(transactions(spark, root))
    stored = _stored(spark, table.drop("share"), root, "ordertype_revenue")
    from saffron.operators.sales import add_share

    return add_share(stored, "revenue")


def category_margins(spark: SparkSession, root: str) -> DataFrame:
    return products.category_margins(_category_revenue(spark, root))


def product_kpis(spark: SparkSession, root: str) -> DataFrame:
    return products.product_kpis(products_table(spark, root))


def category_item_rollup(spark: SparkSession, root: str) -> DataFrame:
    return products.category_item_rollup(products_table(spark, root))


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return products.top_products(products_table(spark, root), "total_revenue", 15)


def top_products_by_quantity(spark: SparkSession, root: str) -> DataFrame:
    return products.top_products(products_table(spark, root), "total_qty", 15)


def top_products_by_profit(spark: SparkSession, root: str) -> DataFrame:
    return products.top_products(products_table(spark, root), "total_profit", 10)


def product_listing(spark: SparkSession, root: str) -> DataFrame:
    return products.product_listing(products_table(spark, root))


def top_category(spark: SparkSession, root: str) -> DataFrame:
    return products.top_category(_category_revenue(spark, root))


def star_items(spark: SparkSession, root: str) -> DataFrame:
    return products.star_items(products_table(spark, root))


# -- daily series ----------------------------------------------------------------

def daily_timeseries(spark: SparkSession, root: str) -> DataFrame:
    """The daily_timeseries table, written and exported as CSV with a header."""
    return _stored(spark, daily_table(spark, root), root, "daily_timeseries", csv=True)


def daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.daily_kpis(daily_table(spark, root))


def weekday_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.weekday_seasonality(daily_table(spark, root))


def month_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.month_seasonality(daily_table(spark, root))


def best_worst_weekday(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.best_worst_weekday(daily_table(spark, root))


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.moving_averages(daily_table(spark, root)).select("date", "revenue", "ma_7", "ma_28")


def recent_history(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.recent_history(daily_table(spark, root), 90)


def forecast_split(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.forecast_split(daily_table(spark, root)).select("date", "trend", "split")


def forecast_calendar(spark: SparkSession, root: str, horizon: int = 30) -> DataFrame:
    return timeseries.future_calendar(daily_table(spark, root), horizon)


def naive_forecast_errors(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.naive_forecast_errors(daily_table(spark, root))


def recursive_mean_forecast(spark: SparkSession, root: str, horizon: int = 30) -> DataFrame:
    return timeseries.recursive_mean_forecast(daily_table(spark, root), horizon)


# -- RFM -------------------------------------------------------------------------

def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return rfm_orders(spark, root)


def rfm_kpis(spark: SparkSession, root: str) -> DataFrame:
    return rfm.rfm_kpis(rfm.rfm_metrics(transactions(spark, root)))


def segment_counts(spark: SparkSession, root: str) -> DataFrame:
    return rfm.segment_counts(rfm_orders(spark, root))


def segment_summary(spark: SparkSession, root: str) -> DataFrame:
    return rfm.segment_summary(rfm_orders(spark, root))


def segment_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return rfm.segment_revenue_share(rfm_orders(spark, root))


def rfm_total_histogram(spark: SparkSession, root: str) -> DataFrame:
    return sales.histogram(rfm_orders(spark, root), "RFM_Total", 13)


def recency_histogram(spark: SparkSession, root: str) -> DataFrame:
    return sales.histogram(rfm.rfm_metrics(transactions(spark, root)), "Recency", 50)


def rfm_sample(spark: SparkSession, root: str) -> DataFrame:
    from saffron.operators.ranking import sample_rows

    return sample_rows(rfm_orders(spark, root), "OrderID", 1000, 42)


def approx_monetary_quintiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quintile edges of order value (``percentile_approx``)."""
    metrics = rfm.rfm_metrics(transactions(spark, root))
    probs = [0.2, 0.4, 0.6, 0.8]
    edges = metrics.agg(
        F.percentile_approx(F.col("Monetary").cast("double"), probs, 10000).alias("v")
    )
    return edges.select(
        F.posexplode("v").alias("i", "value")
    ).select((F.lit(0.2) * (F.col("i") + 1)).cast("double").alias("p"), "value").select(
        F.round("p", 1).alias("p"), "value"
    )


# -- sentiment -------------------------------------------------------------------

def _product_sentiment(spark: SparkSession, root: str) -> DataFrame:
    from saffron.operators import sentiment
    from saffron.sources import read_lexicon

    return sentiment.product_sentiment(transactions(spark, root), read_lexicon(spark, root))


def product_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """The product_sentiment table, written and exported as CSV with a header."""
    return _stored(spark, _product_sentiment(spark, root), root, "product_sentiment", csv=True)


def top_positive_items(spark: SparkSession, root: str) -> DataFrame:
    from saffron.operators import sentiment

    return sentiment.top_positive_items(_product_sentiment(spark, root), 10)


def sentiment_label_counts(spark: SparkSession, root: str) -> DataFrame:
    from saffron.operators import sentiment

    return sentiment.sentiment_label_counts(_product_sentiment(spark, root))


# -- models ------------------------------------------------------------------------

def model_dir(spark: SparkSession, root: str, name: str) -> str:
    """Where the model ``name`` fitted on the tables under ``root`` is kept.

    The key covers the folder and the name, size and time of its order_lines
    files, so changed data gets a new model and reruns reuse the old one.
    """
    from saffron.session import input_key, work_dir
    from saffron.sources import table_version

    return work_dir(spark, "models", f"{input_key(root)}-{table_version(spark, root, 'order_lines')}", name)


def _cancellation(spark: SparkSession, root: str):
    from saffron.ml import cancellation

    return cancellation.build_cancellation_model(
        read_order_lines(spark, root), model_dir(spark, root, "cancellation")
    )


def cancellation_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows; the sorted category list is saved beside the model."""
    from saffron.ml.features import cancellation_features as features
    from saffron.ml.store import save_metadata

    rows, categories = features(read_order_lines(spark, root))
    save_metadata(spark, model_dir(spark, root, "cancellation_categories"), [f"cat_{c}" for c in categories], {},
                  {"categories": "\u0001".join(categories)})
    return rows


def _cancellation_rows(spark: SparkSession, root: str) -> DataFrame:
    from saffron.ml.features import cancellation_features as features

    return features(read_order_lines(spark, root))[0]


def cancellation_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    from saffron.ml import cancellation

    feats = _cancellation_rows(spark, root)
    return cancellation.split_counts(cancellation.holdout_split(feats))


def cancellation_class_weights(spark: SparkSession, root: str) -> DataFrame:
    from saffron.ml import cancellation

    split = cancellation.holdout_split(_cancellation_rows(spark, root))
    return cancellation.class_weights(split.where(F.col("split") == "train"), copies=cancellation.LINES)


def quantity_cancellation_auc(spark: SparkSession, root: str) -> DataFrame:
    from saffron.ml.metrics import roc_auc

    return roc_auc(_cancellation_rows(spark, root), "is_cancelled", "Quantity")


def cancellation_model_evaluation(spark: SparkSession, root: str) -> DataFrame:
    from saffron.ml import cancellation

    cm, split = _cancellation(spark, root)
    return cancellation.evaluation(split, cm)


def cancellation_scores(spark: SparkSession, root: str) -> DataFrame:
    from saffron.ml import cancellation

    cm, split = _cancellation(spark, root)
    return cancellation.score_lines(cm.model, split.where(F.col("split") == "test"), cm.categories)


def cancellation_classification_report(spark: SparkSession, root: str) -> DataFrame:
    from saffron.ml import cancellation
    from saffron.ml.metrics import classification_report

    cm, split = _cancellation(spark, root)
    scored = cancellation.score(cm.model, split.where(F.col("split") == "test"), cm.categories)
    return classification_report(scored, "is_cancelled", "predicted", copies=cancellation.LINES)


def cancellation_feature_importances(spark: SparkSession, root: str) -> DataFrame:
    from saffron.ml.metrics import ranked_importances

    cm, _ = _cancellation(spark, root)
    forest = cm.model.stages[-1]
    return ranked_importances(spark, cm.features, forest.featureImportances.toArray().tolist(), 12)


def _forecaster(spark: SparkSession, root: str):
    """The saved model, the split days, the model's folder and the daily table, for which the lines are read once."""
    from saffron.ml import forecast
    from saffron.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    path, daily = model_dir(spark, root, "forecast"), daily_table(spark, root).checkpoint(eager=True)
    saved, split = forecast.build_forecast_model(daily, path)
    return saved, split, path, daily


def forecast_model_evaluation(spark: SparkSession, root: str) -> DataFrame:
    from saffron.ml import forecast

    saved, split, _, _ = _forecaster(spark, root)
    return forecast.evaluation(saved, split)


def forecast_feature_importances(spark: SparkSession, root: str) -> DataFrame:
    from saffron.ml.metrics import ranked_importances

    saved, _, _, _ = _forecaster(spark, root)
    gbt = saved.model.stages[-1]
    return ranked_importances(spark, saved.features, gbt.featureImportances.toArray().tolist())


def revenue_forecast(spark: SparkSession, root: str, horizon: int = 30) -> DataFrame:
    """Recursive forecast from the saved model (fitted first if there is none)."""
    from saffron.ml import forecast
    from saffron.ml.store import load_model

    saved, _, path, daily = _forecaster(spark, root)
    saved = load_model(spark, path) or saved
    trees = forecast.tree_arrays(spark, path, saved.model)
    return forecast.recursive_forecast(daily, trees, horizon)


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How far off the 30-day forecast would have been at the end of each past quarter, beside a simple baseline."""
    from saffron.ml.backtest import backtest

    return backtest(daily_table(spark, root).checkpoint())


# -- clustering --------------------------------------------------------------------

def rfm_cluster_features(spark: SparkSession, root: str) -> DataFrame:
    """Standardised features; the means and deviations are saved with the clustering model."""
    import json

    from saffron.ml.clustering import FEATURES, cluster_features
    from saffron.ml.store import save_metadata

    features, stats = cluster_features(rfm.rfm_metrics(transactions(spark, root)))
    save_metadata(spark, model_dir(spark, root, "clustering_scaler"), FEATURES, {},
                  {"scaler": json.dumps({k: list(v) for k, v in stats.items()})})
    return features


def _clusters(spark: SparkSession, root: str):
    from saffron.ml import clustering

    rfm_rows = rfm_orders(spark, root).checkpoint(eager=True)
    path = model_dir(spark, root, "clustering")
    result = clustering.load_clustering(spark, path)
    if result is None:
        result, features = clustering.cluster_orders(rfm_rows)
        clustering.save_clustering(spark, result, path)
    else:
        features = clustering.cluster_features(rfm_rows)[0]
    return result, clustering.label_orders(rfm_rows, features, result)


def rfm_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The rfm table with Cluster (written); the clustering model and scaler are saved."""
    return _stored(spark, _clusters(spark, root)[1], root, "rfm")


def cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    return _clusters(spark, root)[1].groupBy("Cluster").agg(F.count(F.lit(1)).alias("orders"))


def cluster_k_selection(spark: SparkSession, root: str) -> DataFrame:
    result, _ = _clusters(spark, root)
    rows = [(k, float(v), k == result.k) for k, v in sorted(result.silhouettes.items())]
    return spark.createDataFrame(rows, "k int, silhouette double, chosen boolean")


def rfm_cluster_quality(spark: SparkSession, root: str) -> DataFrame:
    """How well the clusters of the rfm table separate the orders: their number and mean silhouette."""
    result, orders = _clusters(spark, root)
    return spark.createDataFrame([(result.k, orders.count(), result.silhouette)], "k int, orders long, silhouette double")


def rfm_lloyd_clusters(spark: SparkSession, root: str) -> DataFrame:
    from saffron.ml.clustering import cluster_features, fixed_start_clusters

    features = cluster_features(rfm.rfm_metrics(transactions(spark, root)))[0].checkpoint(eager=True)
    return fixed_start_clusters(features, "OrderID", 4, 100)


# -- per-request reports -------------------------------------------------------------

def _requests(spark: SparkSession, root: str) -> DataFrame:
    from saffron.sources import read_report_requests

    return read_report_requests(spark, root)


def request_sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    from saffron.operators import requests

    return requests.request_sales_kpis(_requests(spark, root), transactions(spark, root))


def request_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    from saffron.operators import requests

    return requests.request_daily_trend(_requests(spark, root), transactions(spark, root))


def request_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    from saffron.operators import requests

    return requests.request_monthly_summary(_requests(spark, root), transactions(spark, root))


def request_delivery_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    from saffron.operators import requests

    return requests.request_delivery_monthly_summary(_requests(spark, root), transactions(spark, root))


def request_monthly_by_order_type(spark: SparkSession, root: str) -> DataFrame:
    from saffron.operators import requests

    return requests.request_monthly_by_order_type(_requests(spark, root), transactions(spark, root))


def request_revenue_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    from saffron.operators import requests

    return requests.request_revenue_by_weekday(_requests(spark, root), transactions(spark, root))


def request_revenue_by_hour(spark: SparkSession, root: str) -> DataFrame:
    from saffron.operators import requests

    return requests.request_revenue_by_hour(_requests(spark, root), transactions(spark, root))


def request_top_items(spark: SparkSession, root: str) -> DataFrame:
    from saffron.operators import requests

    return requests.request_top_items(_requests(spark, root), transactions(spark, root), 10)


def request_heatmap(spark: SparkSession, root: str) -> DataFrame:
    from saffron.operators import requests

    return requests.request_heatmap(_requests(spark, root), transactions(spark, root))


def request_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    from saffron.operators import requests

    return requests.request_category_revenue(_requests(spark, root), transactions(spark, root))


def request_order_type_share(spark: SparkSession, root: str) -> DataFrame:
    from saffron.operators import requests

    return requests.request_order_type_share(_requests(spark, root), transactions(spark, root))


def request_product_kpis(spark: SparkSession, root: str) -> DataFrame:
    from saffron.operators import requests

    return requests.request_product_kpis(_requests(spark, root), transactions(spark, root))


def request_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each request's forecast steps; the recursion runs once, to the longest horizon."""
    from saffron.operators import requests

    reqs = _requests(spark, root)
    longest = requests.normalize_requests(reqs).agg(F.max("horizon")).first()[0] or 30
    return requests.request_forecast(reqs, revenue_forecast(spark, root, int(longest)))


# -- the analytics store --------------------------------------------------------------

def build_analytics_store(spark: SparkSession, root: str) -> DataFrame:
    """Build the store for the tables under ``root`` (skipped when complete)."""
    from saffron.plans.store import build_tables
    from saffron.session import input_key, work_dir
    from saffron.sources import read_lexicon

    store = work_dir(spark, "stores", input_key(root))
    return build_tables(spark, read_order_lines(spark, root), read_lexicon(spark, root), store)


def refresh_analytics_store(spark: SparkSession, root: str, since: str = "2025-02-01 00:00:00") -> DataFrame:
    """Bring the store up to date with the lines received since a time; what that changes in each table.

    A store that does not exist yet is first made from the lines received before.
    """
    from saffron.plans import refresh
    from saffron.session import input_key, work_dir
    from saffron.sources import read_lexicon

    store = work_dir(spark, "refreshed", input_key(root))
    lines, lexicon = read_order_lines(spark, root), read_lexicon(spark, root)
    earlier = F.col("received_at") < F.lit(since).cast("timestamp_ntz")
    if not refresh.versions(spark, store):
        refresh.refresh(lines.where(earlier), lexicon, store)
    after = refresh.refresh(lines, lexicon, store)
    limit = _dt.datetime.fromisoformat(since)
    states = refresh.versions(spark, store)
    before = [v for v in states if v.received is None or v.received < limit] or states[:1]
    return refresh.changes(spark, before[-1], after)


def published_lexicon_item_sentiment(spark: SparkSession, root: str, lexicon_root: str | None = None) -> DataFrame:
    """Product rows scored with the full valence-aware rule set.

    The lexicon is ``sentiment_lexicon`` under ``lexicon_root`` (default:
    ``root``); point it at a folder holding the published lexicon to score
    with that.
    """
    from saffron.operators.sentiment import sentiment_label
    from saffron.operators.valence import score_valence
    from saffron.sources import read_lexicon

    prods = products_table(spark, root).withColumnRenamed("total_qty", "total_sold")
    scores = score_valence(prods, "Description", read_lexicon(spark, lexicon_root or root))
    score = F.coalesce(F.col("SentimentScore"), F.lit(0.0))
    return prods.join(scores, "Description", "left").select(
        "Description", "Category", "total_revenue", "total_sold", "n_orders", "avg_price", "total_profit",
        sentiment_label(score, "Description").alias("Sentiment"), score.alias("SentimentScore"),
    )
