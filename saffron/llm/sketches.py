"""Fingerprints of documents that show how much one holds of another.

A sketch keeps every shingle hash below a fixed fraction of the range, so its
length follows the text and the same shingle is kept in every document that has
it.  Sketches of parts merge into that of the whole, and the share of a short
document found in a very long one is estimated as well as between equals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from saffron.llm.text import bound, shingle_hashes


def _limit(one_in: int) -> int:
    return -(1 << 31) + (1 << 32) // one_in


def sketch(text: Column, one_in: int = 2, size: int = 5) -> Column:
    """Sorted distinct 32-bit shingle hashes in the lowest ``1 / one_in`` of the range; ``one_in`` is 2 at least.

    A text with words but no hash there, which is likely for very short ones
    only, keeps its smallest hash, which its place above the limit gives away;
    a text without words, or null, has an empty sketch.  The functions below
    take the ``one_in`` that the sketches were made with.
    """
    return bound(F.array_sort(F.array_distinct(F.transform(
        shingle_hashes(text, size), lambda h: F.shiftright(h, 32).cast("int")))), lambda hashes: _lowest(hashes, one_in))


def _seen(hashes: Column, one_in: int) -> Column:
    return F.filter(hashes, lambda h: h < _limit(one_in))


def _lowest(hashes: Column, one_in: int) -> Column:
    """The hashes below the limit, or the first of these sorted ones if there are none."""
    return bound(_seen(hashes, one_in), lambda seen: F.when(F.size(seen) > 0, seen).otherwise(F.slice(hashes, 1, 1)))


def merged(a: Column, b: Column, one_in: int = 2) -> Column:
    """Sketch of two texts together."""
    return bound(F.array_sort(F.array_union(a, b)), lambda every: _lowest(every, one_in))


def containment(a: Column, b: Column, one_in: int = 2) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 if the first has none.

    Null, for no estimate, if the first has shingles but none below the limit.
    """
    return bound(_seen(a, one_in), lambda seen: F.when(F.size(a) == 0, 1.0).when(
        F.size(seen) > 0, F.size(F.array_intersect(seen, b)) / F.size(seen)))


def likeness(a: Column, b: Column, one_in: int = 2) -> Column:
    """Estimated share of all shingles of both texts that both have; 1 if neither has any.

    Where neither has a hash below the limit, 1 if their sketches are equal, else 0.
    """
    def share(seen: Column) -> Column:
        common = F.size(F.array_intersect(seen[0], seen[1]))
        every = F.size(seen[0]) + F.size(seen[1]) - common
        return F.when(every > 0, common / every).otherwise((a == b).cast("double"))

    return bound(F.array(_seen(a, one_in), _seen(b, one_in)), share)


def as_text(hashes: Column) -> Column:
    """A sketch as 8 hex digits for each hash."""
    return F.lower(F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), ""))
