"""Machine learning on the sales tables with ``pyspark.ml`` and DataFrame jobs."""
