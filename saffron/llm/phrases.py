"""Phrases that occur more often than their parts suggest, by Toivonen's method.

A sample of the documents proposes frequent phrases.  One pass over all documents
then counts exactly what may be frequent if the sample is right: the proposed
phrases, and their negative border, which are phrases that were not proposed but
whose parts all were.  Where a phrase of the border turns out frequent, longer ones
around it may be so too; further passes count those until none is left.  The
sample decides how many passes there are, never what they find.

The passes know proposed phrases through a filter of fixed size.  A phrase that it
lets through by mistake is counted for nothing, but exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saffron.llm.storage import stored

# The filter has 2 ** FILTER_BITS bits; PART bytes of text are counted at a time.
FILTER_BITS, PART = 26, 1 << 23
# Share of the documents in the sample, and how often a part of them must hold a phrase to propose it.
SAMPLE, PROPOSED = 0.1, 2
BREAKS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def _is_any(data: np.ndarray, of: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(of)] = True
    return table[data]


def _words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, A-Z in lower case, and for each the number of its piece."""
    data = np.frombuffer(b"\n".join(texts).translate(_LOWER), np.uint8)
    breaks = _is_any(data, BREAKS)
    inside = ~(breaks | _is_any(data, BLANKS))
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    return words, np.cumsum(breaks, dtype=np.int32)[starts]


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes the filter knows."""
    at = hashes >> np.uint64(64 - FILTER_BITS)
    return (bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) > 0


def _longer(hashes: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word."""
    mixed = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + word
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def count_phrases(texts: list[bytes], longest: int, seed: int = 0, now: np.ndarray | None = None, before: np.ndarray | None = None,
                  least: int = 1, named: bool = False) -> Iterator[tuple[int, pa.Array | None, np.ndarray, np.ndarray]]:
    """Yield (words, phrases, hashes, counts) for the phrases of one to ``longest`` words.

    Longer phrases are counted if the filter ``now`` knows all their parts,
    and none is counted that a pass with the filter ``before`` has counted.
    With ``named``, the phrases themselves are told, but only those ``now`` knows.
    """
    words, pieces = _words(texts)
    coded = words.dictionary_encode()
    vocabulary, ids = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    own = pd.util.hash_array(vocabulary.to_numpy(zero_copy_only=False), categorize=False) ^ np.uint64(seed)
    # For each place of a phrase: its number, whether it counts, and whether it was counted before.
    phrases, hashes, code = vocabulary, own, ids
    valid, old = np.ones(len(ids), bool), np.full(len(ids), before is not None)
    for size in range(1, longest + 1):
        counts = np.bincount(code[valid & ~old], minlength=len(hashes))
        known = np.ones(len(hashes), bool) if now is None else _has(now, hashes)
        told = (counts >= least) & (known if named else True)
        if told.any():
            yield size, phrases.filter(pa.array(told)) if named else None, hashes[told], counts[told]
        if size == longest or len(ids) <= size:
            return
        valid &= known[code]
        if before is not None:
            old &= _has(before, hashes)[code]
        valid = valid[:-1] & valid[1:] & (pieces[:-size] == pieces[size:])
        old = old[:-1] & old[1:]
        pairs = pa.array((code[:-1] * len(vocabulary) + ids[size:])[valid]).dictionary_encode()
        if not len(pairs):
            return
        code = np.zeros(len(valid), np.int64)
        code[valid] = pairs.indices.to_numpy()
        start, last = np.divmod(pairs.dictionary.to_numpy(), len(vocabulary))
        if named:
            phrases = pc.binary_join_element_wise(phrases.take(pa.array(start)), vocabulary.take(pa.array(last)), " ")
        hashes = _longer(hashes[start], own[last])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, list[bytes]]]:
    """The texts of each language, about PART bytes at a time, with a number for the language."""
    for batch in batches:
        places = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64) // PART
        cuts = [0, *(np.flatnonzero(np.diff(places)) + 1), len(places)]
        for start, end in pairwise(cuts):
            part = batch.slice(start, end - start)
            for lang in part["lang"].unique():
                texts = part.filter(pc.equal(part["lang"], lang))["text"].cast(pa.binary()).to_pylist()
                yield lang.as_py(), int(pd.util.hash_array(np.array([lang.as_py()], object), categorize=False)[0]), texts


def _hashed(docs: DataFrame, longest: int, least: int = 1, now: np.ndarray | None = None, before: np.ndarray | None = None) -> DataFrame:
    """Phrases as hashes, with the number of words in the last three bits, and counts of ``least`` or more in one part of the texts."""
    now, before = (docs.sparkSession.sparkContext.broadcast(bits) for bits in (now, before))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, seed, texts in _parts(batches):
            for size, _, hashes, counts in count_phrases(texts, longest, seed, now.value, before.value, least):
                marked = (hashes & ~np.uint64(7) | np.uint64(size)).view(np.int64)
                yield from pa.table({"hash": marked, "n": counts.astype(np.int64)}).to_batches(1 << 16)

    return docs.mapInArrow(count, "hash long, n long")


def _named(docs: DataFrame, longest: int, known: np.ndarray) -> DataFrame:
    """Counts of the known phrases; rows of no words have the number of all words of a language."""
    known = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, seed, texts in _parts(batches):
            yield _batch(lang, 0, pa.array([""]), np.array([len(_words(texts)[0])]))
            for size, phrases, _, counts in count_phrases(texts, longest, seed, known.value, named=True):
                for at in range(0, len(phrases), 1 << 16):
                    yield _batch(lang, size, phrases[at : at + (1 << 16)], counts[at : at + (1 << 16)])

    return docs.mapInArrow(count, "lang string, size int, phrase string, n long").groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))


def _batch(lang: str, size: int, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([lang] * len(phrases), pa.string()), pa.array(np.full(len(phrases), size, np.int32)), phrases, pa.array(counts.astype(np.int64))]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "size", "phrase", "n"])


def _filter(hashed: DataFrame) -> np.ndarray:
    """The filter that knows these phrases."""
    at = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(63).cast("int"))
    rows = hashed.groupBy(F.shiftright(at, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return bits.view(np.uint64)


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10, lang: str = "lang", text: str = "text") -> DataFrame:
    """Return ``lang``, ``size`` (words), ``phrase`` and ``n`` of all phrases that occur ``least`` times or more.

    Phrases have up to seven words.  Occurrences may overlap and never cross
    ``.,;:!?`` or a line end.  Each language has its own counts; a null one is
    ``und``.  A row of size 0 has the number of words of its language.  Null
    texts count as empty.

    The passes count hashes, which are short to shuffle; phrases that share one
    can only seem more frequent than they are.  A last pass counts by name what
    they found.
    """
    docs = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    now, before, frequent = _filter(_hashed(docs.sample(SAMPLE, seed=1), longest, PROPOSED)), None, np.uint64(0)
    while True:
        counts = _hashed(docs, longest, now=now, before=before).groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        found = stored(counts.select("hash"), "phrases")
        frequent = frequent | _filter(found)
        grown = now | _filter(found.where(F.col("hash").bitwiseAND(7) < longest))
        if (grown == now).all():
            return _named(docs, longest, frequent).where((F.col("n") >= least) | (F.col("size") == 0))
        before, now = now, grown


def score(a: str, l: str, r: str) -> Column:
    """floor(1000000 a a / (l r)), exact for counts of up to 15 digits."""
    return F.expr(f"CAST({a} AS decimal(15,0)) * CAST({a} AS decimal(15,0)) * 1000000BD div (CAST({l} AS decimal(15,0)) * CAST({r} AS decimal(15,0)))")


def _first(rows: DataFrame, by: str, order: list[Column], most: int) -> DataFrame:
    """The first rows of each group, with their rank; large groups are thinned out in parts before one task ranks them."""
    parts = Window.partitionBy(by, F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    thin = rows.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= most)
    return thin.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order)).cast("long")).where(F.col("rank") <= most)


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, most: int = 2000, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``most`` phrases of each language whose words belong together most.

    A phrase with ``a`` occurrences, cut in two parts with ``l`` and ``r``
    occurrences, scores floor(1000000 a a / (l r)) at the cut where that is lowest
    (the first of equal ones).  Phrases go that stand within a longer one which has at
    least half their occurrences.  ``n`` is the number of words of the
    language.  Ranks go by score, occurrences, then phrase in byte order.
    """
    found = stored(frequent_phrases(docs, longest, least, lang, text), "frequent")
    known = found.where("size > 0").select("lang", "phrase", "n")
    words = F.split("phrase", " ")

    def cut(place: Column) -> Column:
        return F.struct(place.alias("k"), F.array_join(F.slice(words, F.lit(1), place), " ").alias("left"),
                        F.array_join(F.slice(words, place + 1, F.col("size")), " ").alias("right"))

    long = found.where("size > 1").withColumnRenamed("n", "a")
    cuts = long.select("lang", "phrase", "a", F.inline(F.transform(F.sequence(F.lit(1), F.col("size") - 1), cut)))
    sides = cuts.join(known.toDF("lang", "left", "l"), ["lang", "left"]).join(known.toDF("lang", "right", "r"), ["lang", "right"])
    lowest = sides.withColumn("score", score("a", "l", "r")).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    def inner(size: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.col("size") - size + 1), lambda at: F.array_join(F.slice(words, at, size), " "))

    inside = long.where("size > 2").select("lang", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("size") - 1), inner))).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = lowest.join(inside, ["lang", "phrase"], "left").where("longer IS NULL OR 100 * longer < 50 * a").select("lang", "phrase", "a", "cut.*")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    totals = found.where("size = 0").select("lang", "n")
    return _first(own, "lang", order, most).join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
