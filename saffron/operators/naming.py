"""One name for each menu item and category, whatever its spelling.

Tills write the same dish in different case, spacing and Unicode forms, and
append free-text notes to it.  Names are worked out from the distinct texts,
which are few beside the lines, and reports look them up after grouping.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The fields that are unified, with the transactions column of each.
FIELDS = {"item": "Description", "category": "Category"}
NOTE = r"\(ticket note [0-9]+\)$"


def comparable(text: Column) -> Column:
    """The text in composed Unicode form and lower case, trimmed, with single spaces."""

    def plain(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t and " ".join(unicodedata.normalize("NFC", unicodedata.normalize("NFC", t).lower()).split()))

    return F.pandas_udf(plain, "string")(text)


def _base_names(texts: DataFrame) -> DataFrame:
    """``name`` of each noted item text and ``base``, the longest plain item name that it begins with before `` - ``."""
    items = texts.where("field = 'item'").select("name").distinct()
    noted = items.where(F.col("name").rlike(NOTE))
    parts = F.split("name", " - ")
    starts = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, F.lit(1), n), " - "))
    candidates = noted.where(F.size(parts) > 1).select("name", F.explode(starts).alias("base"))
    plain = items.where(~F.col("name").rlike(NOTE)).select(F.col("name").alias("base"))
    return candidates.join(plain, "base").groupBy("name").agg(F.max_by("base", F.length("base")).alias("base"))


def menu_names(sales: DataFrame, lines: str | None = None) -> DataFrame:
    """Per field and text: ``field``, ``spelling``, ``unified`` and ``lines``.

    Texts that are ``comparable`` alike are one name, shown in the spelling with
    the most lines, ties by code point.  An item text that ends in a ticket note
    belongs to the longest item name before the note, if there is one, and never
    gives the spelling.  ``lines`` names a column with the number of lines that a
    row of ``sales`` stands for.  Null texts have no row.
    """
    n = F.col(lines) if lines else F.lit(1)
    counted = sales.groupBy(*FIELDS.values()).agg(F.sum(n).alias("lines"))
    fields = F.array(*(F.struct(F.lit(field).alias("field"), F.col(c).alias("spelling")) for field, c in FIELDS.items()))
    texts = counted.select("lines", F.inline(fields)).where(F.col("spelling").isNotNull()).groupBy("field", "spelling").agg(
        F.sum("lines").alias("lines")).withColumn("name", comparable(F.col("spelling"))).checkpoint(eager=True)
    named = texts.join(_base_names(texts).withColumn("field", F.lit("item")), ["field", "name"], "left")
    own = named.where(F.col("base").isNull()).groupBy("field", F.col("name").alias("base")).agg(
        F.min(F.struct(-F.col("lines"), "spelling")).getField("spelling").alias("unified"))
    return named.withColumn("base", F.coalesce("base", "name")).join(own, ["field", "base"]).select(
        "field", "spelling", "unified", "lines")


def with_unified_names(sales: DataFrame, names: DataFrame, fields: Sequence[str] = tuple(FIELDS)) -> DataFrame:
    """Replace item and category texts by their unified ones; null stays null."""
    columns = sales.columns
    for field in fields:
        found = names.where(F.col("field") == field).select(F.col("spelling").alias(FIELDS[field]), F.col("unified").alias(f"_{field}"))
        sales = sales.join(found, FIELDS[field], "left").withColumn(FIELDS[field], F.col(f"_{field}")).drop(f"_{field}")
    return sales.select(*columns)
