"""Words and word shingles of texts as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once a row, also where nested functions use it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Runs of letters and digits, in lower case; null counts as empty."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingle_hashes(text: Column, size: int = 5) -> Column:
    """One 64-bit hash for each run of ``size`` words; a shorter text is one run, one without words has none."""

    def runs(hashes: Column) -> Column:
        each = F.transform(hashes, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, size))))
        return F.slice(each, 1, F.greatest(F.size(hashes) - (size - 1), F.lit(1)))

    return bound(F.transform(words(text), lambda w: F.xxhash64(w)), runs)


def shingles(text: Column, size: int = 5) -> Column:
    """The distinct runs of ``size`` words as strings, cut as in ``shingle_hashes``."""

    def runs(tokens: Column) -> Column:
        each = F.transform(tokens, lambda _, i: F.concat_ws(" ", F.slice(tokens, i + 1, size)))
        return F.array_distinct(F.slice(each, 1, F.greatest(F.size(tokens) - (size - 1), F.lit(1))))

    return bound(words(text), runs)
