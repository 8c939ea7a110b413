"""saffron: restaurant sales analytics as Spark DataFrame jobs.

From a table of raw point-of-sale order lines the library builds a cleaned
transaction table, sales and product reports, per-order RFM scores with
segments and k-means clusters, a daily revenue series with a boosted-tree
forecaster, a cancellation classifier and lexicon sentiment of item names.

Every operator is a ``DataFrame -> DataFrame`` function (or a ``pyspark.ml``
fit) so Catalyst sees one logical plan per report, pushes filters and column
lists into the Parquet scan, and aggregates partially before each shuffle.

Packages:

* ``saffron.sources``   -- table schemas, readers and writers
* ``saffron.functions`` -- column expressions (parsing, calendar, formats)
* ``saffron.operators`` -- cleaning, reports, ranking, RFM, time series,
  sentiment and per-request dashboard reports
* ``saffron.ml``        -- features, metrics, clustering, forecasting and
  the cancellation classifier
* ``saffron.plans``     -- whole jobs over a folder of tables, and the
  analytics store build
* ``saffron.streaming`` -- incremental transactions and daily revenue
"""

__all__ = ["sources", "functions", "operators", "ml", "plans", "streaming"]
