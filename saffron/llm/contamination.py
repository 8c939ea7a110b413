"""Test items that stand inside training documents.

An item is contained in a document if the document has at least a given share
of the item's word shingles, however long the document is.  The search keeps of
each item its smallest shingle hashes only.  How many depends on the item's
size: of n shingles, a document that contains the share t misses at most
n - ceil(t n), so that many and one more always leave one in common.  No
containing document is missed, and long documents need no sketch of their own.
Documents found so are then compared shingle by shingle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saffron.llm.storage import stored
from saffron.llm.text import shingle_hashes, shingles

# Tables of up to so many short rows are sent to every executor; larger ones are shuffled.
BROADCAST_ROWS = 200_000


def _side(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def contained_items(docs: DataFrame, items: DataFrame, share: float = 0.8, size: int = 5, key: str = "doc_id",
                    item: str = "item_id", text: str = "text") -> DataFrame:
    """Return key, item and ``containment`` for each document and item it contains.

    Shingles have ``size`` words.  An item with fewer words is found only where
    it is a document's whole text; items and documents without words match
    nothing.  Rows with the same key count as one document, and likewise items.
    """
    docs, items = docs.select(key, text), items.select(item, text)
    hashed = items.select(item, F.explode(shingle_hashes(F.col(text), size)).alias("shingle")).distinct()
    order = Window.partitionBy(item).orderBy("shingle")
    sketches = hashed.select(item, "shingle", F.row_number().over(order).alias("place"),
                             F.count("*").over(Window.partitionBy(item)).alias("n"))
    kept = F.col("n") - F.ceil(F.col("n") * share - 1e-9) + 1
    sketches = stored(sketches.where(F.col("place") <= kept).select(item, "shingle"), "sketches")
    found = stored(docs.select(key, F.explode(shingle_hashes(F.col(text), size)).alias("shingle"))
                   .join(_side(sketches), "shingle").select(key).distinct(), "found")

    whole = stored(items.select(item, F.explode(shingles(F.col(text), size)).alias("shingle")).distinct(), "items")
    sizes = whole.groupBy(item).agg(F.count("*").alias("n"))
    suspects = docs.join(_side(found), key, "left_semi")
    common = suspects.select(key, F.explode(shingles(F.col(text), size)).alias("shingle")).join(_side(whole), "shingle")
    return common.groupBy(key, item).agg(F.count_distinct("shingle").alias("common")).join(sizes, item).select(
        key, item, (F.col("common") / F.col("n")).alias("containment")).where(F.col("containment") >= share - 1e-9)


def without_items(docs: DataFrame, items: DataFrame, key: str = "doc_id") -> DataFrame:
    """Keep the documents that contain no item, with their columns; those without key stay."""
    leaks = stored(contained_items(docs, items, key=key).select(key).distinct(), "leaks")
    return docs.join(_side(leaks), key, "left_anti")
