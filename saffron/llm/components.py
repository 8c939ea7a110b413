"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saffron.llm.storage import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang the neighbours of each node on the smallest of them.

    The large star moves neighbours above the node, the small star those below
    it, together with the node itself.
    """
    if large:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(least, "a").withColumn("low", F.least("a", "low"))
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            moved.select("a", F.col("low").alias("b")))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach.

    ``links`` has two columns of one comparable type.  The result has ``node``
    and ``component``, one row for each node except the smallest of each
    component.  Links to null or to the node itself count for nothing.

    Alternating large and small stars halve the depth of the graph in each
    round, so chains of n links take about log n rounds.  Each round is a
    grouping and a join, and is stored before the next one starts.
    """
    a, b = links.columns
    graph = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "links")
    before = None
    while True:
        now = graph.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return graph.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        graph = stored(_star(_star(graph, large=True), large=False), "links")
