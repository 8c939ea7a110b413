"""Exact global ranks, quantile scores, samples and splits without a single-task window.

``Window.orderBy`` with no partition sends every row to one task.  Here a
global rank is built from a range partitioning instead: rows are range
partitioned on the full sort key (the tie-break included, so a value held
by a third of the rows is still split across tasks), sorted within each
partition, numbered by position, and shifted by the running total of the
partition sizes -- a table with one row per partition, so its size is
bounded by the partition count, not the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saffron.session import ensure_checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def _default_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


def global_rank(
    df: DataFrame,
    order: Sequence[Column | str],
    alias: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based rank in ``order`` (ascending columns or Column sort orders).

    Rows equal on every key get consecutive ranks in an unspecified order,
    so ``order`` should end with a unique key when ranks must be repeatable.
    The bucketed rows are checkpointed: the partition sizes and the final
    numbering then read the same bucket assignment even when executors are
    lost and stages recompute.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or _default_partitions(df)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    bucketed = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    bucket = F.shiftright(F.col("_rid"), _POSITION_BITS)
    position = F.col("_rid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    sizes = bucketed.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    ranked = bucketed.withColumn("_bucket", bucket).join(F.broadcast(offsets), "_bucket")
    return ranked.withColumn(alias, (F.col("_offset") + position + 1).cast("long")).drop(
        "_rid", "_bucket", "_offset"
    )


def quantile_edges(df: DataFrame, col: str, q: int = 5, places: int = 6) -> list[float]:
    """Exact, linearly interpolated inner quantile edges of ``col``, rounded.

    ``percentile`` keeps a value -> count map, so its memory follows the
    number of distinct values (days, for recency), not the row count.
    """
    probs = [i / q for i in range(1, q)]
    edges = df.agg(F.percentile(F.col(col).cast("double"), probs).alias("e")).first()["e"]
    return [round(e, places) for e in edges] if edges else []


def quantile_score(col: str, edges: Sequence[float], q: int = 5, reverse: bool = False) -> Column:
    """Quantile bucket of a value against inner edges, closed on the right.

    bucket = 1 + number of edges strictly below the value; ``reverse``
    labels the lowest bucket ``q``.  Equal values always score alike.
    """
    x = F.col(col).cast("double")
    below = sum((F.when(x > F.lit(e), 1).otherwise(0) for e in edges), F.lit(0))
    score = (F.lit(q) - below) if reverse else (below + 1)
    return score.cast("int")


def rank_score(rank: Column | str, n: Column | str | int, q: int = 5) -> Column:
    """Quantile of a unique rank r in 1..n: max(1, ceil(q(r-1)/(n-1))), 1 if n = 1.

    Integer arithmetic, so a rank exactly on an edge goes to the lower bucket.
    """
    r = F.col(rank) if isinstance(rank, str) else rank
    total = F.lit(n) if isinstance(n, int) else (F.col(n) if isinstance(n, str) else n)
    num = F.lit(q) * (r - 1)
    den = total - 1
    ceil_div = F.floor((num + den - 1) / den)
    return F.when(total <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), ceil_div)).cast("int")


def rows_at(df: DataFrame, value: str, key: str, ranks: Sequence[int], step: int = 3) -> list[tuple]:
    """The (value, key) pairs at these 1-based ranks, by value, then key as text, found by counting instead of sorting.

    One pass counts rows per value, which tells the value at each rank.  Where
    rows share it, further passes count them by the beginnings of their keys,
    ``step`` characters longer each time, until a whole key is left.
    """
    ends = df.groupBy(F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("n")).withColumn("end", F.sum("n").over(Window.orderBy("v")))
    wanted = F.filter(F.array(*map(F.lit, ranks)), lambda r: (r <= F.col("end")) & (r > F.col("end") - F.col("n")))
    found = {row["rank"]: (row["v"], "", row["rank"] - row["before"])
             for row in ends.select("v", (F.col("end") - F.col("n")).alias("before"), F.explode(wanted).alias("rank")).collect()}
    text, length, open_ranks = F.col(key).cast("string"), 0, set(found)
    while open_ranks:
        length += step
        groups = sorted({found[r][:2] for r in open_ranks})
        group = F.coalesce(*(F.when((F.col(value) == v) & text.startswith(start), i) for i, (v, start) in enumerate(groups)))
        counts: dict[int, list] = {}
        for row in df.groupBy(group.alias("g"), F.substring(text, 1, length).alias("start")).count().where("g IS NOT NULL").collect():
            counts.setdefault(row["g"], []).append((row["start"], row["count"]))
        for r in list(open_ranks):
            v, start, place = found[r]
            for longer, n in sorted(counts[groups.index((v, start))]):
                if place <= n:
                    break
                place -= n
            found[r] = v, longer, place
            if len(longer) < length:
                open_ranks.remove(r)
    return [found[r][:2] for r in ranks]


def ranked_score(df: DataFrame, value: str, key: str, n: int, q: int = 5) -> Column:
    """The score that ``rank_score`` gives each of the ``n`` rows for its rank by value, then key as text."""
    if n < 2:
        return F.lit(1)
    last = [s * (n - 1) // q + 1 for s in range(1, q)]
    above = [(F.col(value) > v) | ((F.col(value) == v) & (F.col(key).cast("string") > k)) for v, k in rows_at(df, value, key, last)]
    return sum((c.cast("int") for c in above), F.lit(1))


def row_hash(cols: Sequence[str], seed: int) -> Column:
    """A repeatable 64-bit hash of a row's values and a seed."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def sample_rows(df: DataFrame, key: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, the same for the same seed.

    Rows are ordered by a seeded hash of the (unique) key and the first n
    kept; the plan is a top-n (``TakeOrderedAndProject``), not a full sort.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    return df.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")


def chronological_split(df: DataFrame, date_col: str, train: float = 0.85) -> DataFrame:
    """Mark the first floor(train * n) rows by date 'train' and the rest 'test'.

    Meant for daily series (one row per trading day), whose size is bounded
    by the calendar.
    """
    w = Window.orderBy(date_col)
    n = F.count(F.lit(1)).over(Window.partitionBy())
    pos = F.row_number().over(w)
    return df.withColumn(
        "split", F.when(pos <= F.floor(n * F.lit(train)), "train").otherwise("test")
    )


def class_quotas(counts: list[tuple[int, int]], fraction: float) -> dict[int, int]:
    """Test rows per class: ceil(fraction * n) shared by largest remainder.

    ``counts`` is (label, rows) per class.  Each class gets the floor of its
    share; leftover rows go to the largest fractions, ties to the smaller label.
    """
    import math

    n = sum(c for _, c in counts)
    total = math.ceil(round(fraction * n, 9))
    shares = {label: total * c / n for label, c in counts} if n else {}
    quota = {label: math.floor(s) for label, s in shares.items()}
    left = total - sum(quota.values())
    order = sorted(shares, key=lambda lbl: (-(shares[lbl] - quota[lbl]), lbl))
    for label in order[:left]:
        quota[label] += 1
    return quota


def values_at(df: DataFrame, value: str, group: str, ranks: dict[int, int], copies: str | None = None) -> dict[int, tuple[int, int, int]]:
    """Per group, the 64-bit ``value`` at a 1-based rank, the rank's place among rows that share it, and their number.

    ``copies`` names a column with the number of rows that each one stands for.

    Each pass counts rows by the next 16 bits of the value, so a group has 65536
    counts at most and no row is sorted.
    """
    found, left = {}, {g: (None, rank) for g, rank in ranks.items()}
    for shift in (48, 32, 16, 0):
        if not left:
            break
        inside = [(F.col(group) == g) & (F.lit(True) if start is None else F.shiftright(value, shift + 16) == start) for g, (start, _) in left.items()]
        wanted = F.coalesce(*(F.when(here, rank) for here, (_, rank) in zip(inside, left.values())))
        bins = df.withColumn("_rank", wanted).where(F.col("_rank").isNotNull()).groupBy(
            F.col(group).alias("g"), "_rank", F.shiftright(value, shift).alias("bin")).agg(
            F.sum(F.col(copies) if copies else F.lit(1)).alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
        before = F.sum("n").over(Window.partitionBy("g").orderBy("bin")) - F.col("n")
        for r in bins.withColumn("before", before).where("_rank > before AND _rank <= before + n").collect():
            left.pop(r["g"])
            if r["low"] == r["high"]:
                found[r["g"]] = r["low"], r["_rank"] - r["before"], r["n"]
            else:
                left[r["g"]] = r["bin"], r["_rank"] - r["before"]
    return found


def stratified_split(
    df: DataFrame, label: str, test: float = 0.2, seed: int = 42, hash_cols: Sequence[str] | None = None
) -> DataFrame:
    """Add ``split`` ('train'/'test') holding out ``test`` of rows per class.

    The rows of a class with the lowest seeded hashes of their values are held
    out.  The hash up to which they go is found by counting; identical rows
    share theirs, and where the class needs only some of them, their row
    numbers decide.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cols = list(hash_cols or [c for c in df.columns if c != label])
    rows = df.withColumns({"_h": row_hash(cols, seed), "_row": F.monotonically_increasing_id()}).checkpoint(eager=True)
    quota = class_quotas([(r[0], r[1]) for r in rows.groupBy(label).count().collect()], test)
    cuts = values_at(rows, "_h", label, {lbl: n for lbl, n in quota.items() if n})
    at_cut = {lbl: (F.col(label) == lbl) & (F.col("_h") == cut) for lbl, (cut, _, _) in cuts.items()}
    some = {lbl: place for lbl, (_, place, n) in cuts.items() if place < n}
    last = values_at(rows.where(reduce(or_, (at_cut[lbl] for lbl in some))), "_row", label, some) if some else {}
    held_out = F.lit(False)
    for lbl, (cut, _, _) in cuts.items():
        tied = at_cut[lbl] & (F.col("_row") <= last[lbl][0]) if lbl in last else at_cut[lbl]
        held_out = held_out | ((F.col(label) == lbl) & (F.col("_h") < cut)) | tied
    return rows.withColumn("split", F.when(held_out, "test").otherwise("train")).drop("_h", "_row")


def split_counted_rows(df: DataFrame, label: str, copies: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Like :func:`stratified_split`, for different rows of which each stands for ``copies`` equal ones.

    A row whose copies are only partly held out comes back twice, once in each
    part.  The copies of all rows add up to those given.
    """
    ensure_checkpoint_dir(df.sparkSession)
    columns = df.columns
    rows = df.withColumn("_h", row_hash([c for c in columns if c not in (label, copies)], seed)).checkpoint(eager=True)
    quota = class_quotas([(r[0], r[1]) for r in rows.groupBy(label).agg(F.sum(copies)).collect()], test)
    cuts = values_at(rows, "_h", label, {lbl: n for lbl, n in quota.items() if n}, copies)
    held_out = F.lit(0).cast("long")
    for lbl, (cut, place, _) in cuts.items():
        held_out = F.when((F.col(label) == lbl) & (F.col("_h") < cut), F.col(copies)).when(
            (F.col(label) == lbl) & (F.col("_h") == cut), F.least(F.col(copies), F.greatest(F.lit(0), place - F.col("_before")))).otherwise(held_out)
    # different rows may share a hash
    alike = Window.partitionBy(label, "_h").orderBy(*(c for c in columns if c not in (label, copies))).rowsBetween(Window.unboundedPreceding, -1)
    marked = rows.withColumn("_before", F.coalesce(F.sum(copies).over(alike), F.lit(0))).withColumn("_test", held_out)
    parts = F.array(F.struct(F.lit("test").alias("split"), F.col("_test").alias("_n")),
                    F.struct(F.lit("train").alias("split"), (F.col(copies) - F.col("_test")).alias("_n")))
    return marked.select(*(c for c in columns if c != copies), F.inline(parts)).where("_n > 0").withColumnRenamed("_n", copies)
