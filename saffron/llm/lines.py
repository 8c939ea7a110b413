"""Lines that repeat across documents, up to one changed word in twenty.

A line goes if an earlier one, by document key and line number, has the same
words.  A line of five or more words goes too if an earlier one differs by one
word that was added, dropped or replaced, which leaves them at least four
fifths alike.  Lines of forty words or more may differ by one such edit for each
twenty words of the longer line.

Lines one word apart meet through their deletion neighbourhood: every line stands under
the hash of itself and of itself without each of its words, and lines under
the same hash are compared.  One changed word leaves the first or the second
half of a line as it was; only lines that share a half with another line take
part, so the neighbourhood is made for a small part of the corpus.  Each
variant remembers its earliest line only, so that a thousand versions of one
line make a thousand comparisons, not half a million.

Lines of more words meet through runs of words.  An edit changes RUN runs at most,
so two lines within k edits share one of their first RUN * k + 1 runs, in any
order that is the same for all lines.  Runs of the longest words come first, since
few other lines have them.  Each line is held against the earliest under each run,
and against the others only if that finds none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saffron.llm.storage import scratch, stored
from saffron.llm.text import bound

SHORTEST = 5
# Words for each edit, words of the shortest line that can be two edits from another, and words in a run.
PER_EDIT, WIDE, RUN = 20, 38, 2


def _mark(text: str) -> Column:
    """Tells texts under one key apart, above the line number in a position."""
    return F.shiftleft(F.xxhash64(text).bitwiseAND(0xFFFF), 32)


def _words(line: Column) -> Column:
    return F.array_remove(F.split(line, r"\s+"), "")


def _halves(words: Column) -> Column:
    """Hashes of the halves of a line that may be shared with a line one word longer or shorter."""
    def keys(tokens: Column) -> Column:
        sizes = [F.floor(F.size(tokens) / 2).cast("int"), F.floor((F.size(tokens) - 1) / 2).cast("int")]
        return F.array_distinct(F.array(*(
            F.xxhash64(F.lit(side), m, F.slice(tokens, 1 if side else -m, m)) for m in sizes for side in (0, 1))))
    return F.when(F.size(words).between(SHORTEST - 1, WIDE), bound(words, keys)).otherwise(F.array().cast("array<bigint>"))


def _runs(words: Column) -> Column:
    """Hashes of the runs of RUN words, those with the most letters least."""
    def keys(codes: Column) -> Column:
        def key(_: Column, i: Column) -> Column:
            run = [F.get(codes, i + k) for k in range(RUN)]
            letters = sum(code.bitwiseAND(63) for code in run)
            return F.shiftleft(63 * RUN - letters, 55).bitwiseOR(F.shiftrightunsigned(F.xxhash64(*run), 9))
        return F.transform(F.slice(codes, 1, F.size(codes) - (RUN - 1)), key)

    code = F.transform(words, lambda w: F.xxhash64(w).bitwiseAND(-64).bitwiseOR(F.least(F.char_length(w), F.lit(63)).cast("long")))
    return bound(code, keys)


def _wide_keys(words: Column) -> Column:
    """The first runs of a long line, as many as hold one that any near line has among its own; none for a shorter one."""
    needed = F.floor(F.size(words) / (PER_EDIT - 1)).cast("int") * RUN + 1
    return F.when(F.size(words) >= WIDE, F.slice(F.array_distinct(F.array_sort(_runs(words))), F.lit(1), needed)).otherwise(
        F.array().cast("array<bigint>"))


def _letters(words: Column) -> Column:
    """A string with one character for each word; two words share one with a chance of one in a million."""
    def code(word: Column) -> Column:
        return bound(F.pmod(F.xxhash64(word), F.lit(0x110000 - 0x800)), lambda n: F.lpad(F.hex(F.when(n < 0xD800, n).otherwise(n + 0x800)), 8, "0"))
    return F.decode(F.unhex(F.array_join(F.transform(words, code), "")), "UTF-32")


def _within_edits(pairs: DataFrame, wide: DataFrame) -> DataFrame:
    """Positions ``at`` of pairs (at, first) whose word edit distance is small enough for their length."""
    both = pairs.join(wide, "at").join(wide.select(F.col("at").alias("first"), F.col("said").alias("other")), "first")
    edits = F.floor(F.greatest(F.char_length("said"), F.char_length("other")) / PER_EDIT).cast("int")
    return both.where(F.call_function("levenshtein", F.col("said"), F.col("other"), edits) >= 0).select("at").distinct()


def _parities(words: Column) -> list[Column]:
    """128 bits that tell whether the words of each hash are odd in number; an edit changes two of them at most."""
    def bits(side: int) -> Column:
        def flipped(bits: Column, hashed: Column) -> Column:
            bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(hashed, 1).bitwiseAND(63).cast("int"))
            return F.when(hashed.bitwiseAND(1) == side, bits.bitwiseXOR(bit)).otherwise(bits)
        return F.aggregate(F.transform(words, lambda w: F.xxhash64(w)), F.lit(0).cast("long"), flipped)
    return [bits(0).alias("even"), bits(1).alias("odd")]


def _wide_lines(suspects: DataFrame, keys: DataFrame) -> DataFrame:
    """Positions of long lines that have an earlier line within their edits; ``keys`` has the runs they share.

    Lines under one run are paired only if their parities allow so few edits.
    """
    wide = stored(suspects.where(F.size("words") >= WIDE).select(
        "at", F.size("words").alias("size"), _letters(F.col("words")).alias("said"), *_parities(F.col("words"))), "wide")
    keys = stored(keys.select("at", "key").join(wide.drop("said"), "at"), "runs")
    earlier = keys.select("key", *(F.col(c).alias(f"{c}_") for c in ("at", "size", "even", "odd")))
    edits = F.floor(F.greatest("size", "size_") / PER_EDIT)
    changed = F.bit_count(F.col("even").bitwiseXOR(F.col("even_"))) + F.bit_count(F.col("odd").bitwiseXOR(F.col("odd_")))
    near = (F.col("at_") < F.col("at")) & (F.abs(F.col("size") - F.col("size_")) <= edits) & (changed <= 2 * edits)

    def found(lines: DataFrame, others: DataFrame) -> DataFrame:
        pairs = lines.join(others, "key").where(near).select("at", F.col("at_").alias("first")).distinct()
        return stored(_within_edits(pairs, wide.select("at", "said")), "found")

    first = earlier.groupBy("key").agg(F.min(F.struct("at_", "size_", "even_", "odd_")).alias("least")).select("key", "least.*")
    near_first = found(keys, first)
    return near_first.unionByName(found(keys.join(near_first, "at", "left_anti"), earlier))


def _around(words: Column, place: Column) -> tuple[Column, Column]:
    """The words before ``place`` and those after it."""
    return F.slice(words, 1, F.greatest(place, F.lit(0))), F.slice(words, place + 2, F.size(words))


def _without(words: Column, place: Column) -> Column:
    """The words without the one at ``place``; all of them if that is -1."""
    return F.concat(*_around(words, place))


def _near_lines(docs: DataFrame, lines: DataFrame, copies: DataFrame, key: str, text: str) -> DataFrame:
    """Positions of lines, other than the copies, that have an earlier near line."""
    each = lines.select("id.a", "at.doc", "at.line", F.explode("keys").alias("key"))
    shared = each.groupBy("key").agg(F.min("a").alias("a"), F.max("a").alias("b")).where("a != b").select("key")
    keys = each.drop("a").join(shared, "key", "left_semi").select(F.struct("doc", "line").alias("at"), "key")
    keys = stored(keys.join(copies, "at", "left_anti"), "keys")
    mark = F.shiftright("at.line", 32)
    by_doc = keys.select("at").distinct().groupBy(F.col("at.doc").alias(key), mark.alias("_mark")).agg(F.collect_list("at.line").alias("_lines"))
    chosen = docs.select(key, text, F.shiftright(_mark(text), 32).alias("_mark")).join(by_doc.hint("shuffle_hash"), [key, "_mark"]).select(
        F.col(key).alias("doc"), F.explode(bound(F.split(text, "\n"), lambda every: F.transform(
            "_lines", lambda n: F.struct(n.alias("line"), F.get(every, n.bitwiseAND(0x7FFFFFFF).cast("int")).alias("said"))))).alias("one"))
    suspects = stored(chosen.select(F.struct("doc", "one.line").alias("at"), _words(F.coalesce("one.said", F.lit(""))).alias("words")), "suspects")

    hashed = bound(F.transform("words", lambda w: F.xxhash64(w)), lambda hashes: F.transform(
        F.sequence(F.lit(-1), F.size(hashes) - 1), lambda place: F.xxhash64(*_around(hashes, place))))
    variants = stored(suspects.where(F.size("words") <= WIDE).select("at", F.posexplode(hashed).alias("place", "variant")).withColumn("place", F.col("place") - 1), "variants")
    least = variants.groupBy("variant", "place").agg(F.min("at").alias("at")).select("variant", "place", F.struct("at", "place").alias("first"))
    across = least.groupBy("variant").agg(F.min(F.when(F.col("place") < 0, F.col("first"))).alias("whole"),
                                          F.min(F.when(F.col("place") >= 0, F.col("first"))).alias("cut"))
    earliest = least.join(across, "variant").select("variant", "place", F.when(F.col("place") < 0, F.col("cut")).otherwise(
        F.array_min(F.array_compact(F.array("first", "whole")))).alias("first"))
    pairs = variants.join(earliest, ["variant", "place"]).where("first.at < at").select(
        "at", "place", F.col("first.at").alias("first"), F.col("first.place").alias("first_place")).dropDuplicates(["at", "first"])
    both = pairs.join(suspects, "at").join(suspects.select(F.col("at").alias("first"), F.col("words").alias("others")), "first")
    long = F.greatest(F.size("words"), F.size("others")) >= SHORTEST
    same = _without(F.col("words"), F.col("place")) == _without(F.col("others"), F.col("first_place"))
    close = stored(both.where(long & same).select("at").distinct(), "close")
    return close.unionByName(_wide_lines(suspects, keys))


def _repeated_lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The numbers of the lines to take out of each document."""
    said = docs.where(F.col(key).isNotNull()).select(
        F.col(key).alias("doc"), _mark(text).alias("mark"), F.posexplode(F.split(text, "\n")).alias("line", "said"))
    said = said.where(F.col("said").rlike(r"\S")).select(F.struct("doc", (F.col("mark") + F.col("line")).alias("line")).alias("at"), _words(F.col("said")).alias("words"))
    lines = stored(said.select("at", F.struct(F.xxhash64("words").alias("a"), F.xxhash64(F.lit(1), "words").alias("b")).alias("id"),
                               F.concat(_halves(F.col("words")), _wide_keys(F.col("words"))).alias("keys")), "lines")
    firsts = lines.groupBy("id").agg(F.min("at").alias("first"))
    copies = stored(lines.select("at", "id").join(firsts, "id").where("at != first").select("at"), "copies")
    return copies.unionByName(_near_lines(docs, lines, copies, key, text)).groupBy(F.col("at.doc").alias(key), F.shiftright("at.line", 32).alias("_mark")).agg(
        F.collect_set(F.col("at.line").bitwiseAND(0x7FFFFFFF).cast("int")).alias("_gone"))


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Take repeated lines out of ``text`` and add ``removed_lines``, the number of lines taken out.

    All rows stay, also those left without text; blank lines, null texts and
    rows without key are left alone.  Rows with the same key and text count as
    one document.  A column already named ``removed_lines`` is replaced.
    """
    docs = docs.drop("removed_lines")
    with scratch(docs.sparkSession):
        gone = stored(_repeated_lines(docs, key, text), "gone", lasting=True)

    def rest(every: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(every) - 1), F.col("_gone"))
        return F.array_join(F.transform(left, lambda n: every[n]), "\n")

    kept = F.when(F.col("_gone").isNull(), F.col(text)).otherwise(bound(F.split(text, "\n"), rest))
    return docs.withColumn("_mark", F.shiftright(_mark(text), 32)).join(gone.hint("shuffle_hash"), [key, "_mark"], "left").select(
        *(kept.alias(c) if c == text else F.col(c) for c in docs.columns), F.coalesce(F.size("_gone"), F.lit(0)).alias("removed_lines"))
