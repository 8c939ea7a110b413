"""Exact global ranks, quantile scores, samples and splits against plain Python."""

from __future__ import annotations

import math
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from saffron.operators import ranking


def test_global_rank_matches_sort_with_a_hot_value(spark):
    # a third of the rows share one value: the tie-break must split them
    data = [(1 if i % 3 == 0 else i % 97, f"id{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(data, "v int, k string")
    ranked = ranking.global_rank(df, ["v", "k"], partitions=7).collect()
    expected = {k: i + 1 for i, (v, k) in enumerate(sorted(data))}
    assert {r.k: r["rank"] for r in ranked} == expected


def _scores_by_rule(n):
    """Rank r of n scores one more for each edge 1 + (n - 1) q / 5 that it lies above, q from 1 to 4."""
    return [1 + sum(5 * (r - 1) > (n - 1) * q for q in range(1, 5)) for r in range(1, n + 1)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=6), min_size=5, max_size=60))
def test_rank_score_matches_quantiles_of_unique_ranks(spark, values):
    n = len(values)
    df = spark.createDataFrame([(float(i + 1),) for i in range(n)], "r double")
    got = [r[0] for r in df.select(ranking.rank_score("r", n)).collect()]
    assert got == _scores_by_rule(n)


def test_rank_score_eight_values_and_single(spark):
    import pyspark.sql.functions as F

    df = spark.range(1, 9).select(F.col("id").alias("r"))
    assert [r[0] for r in df.select(ranking.rank_score("r", 8)).collect()] == [1, 1, 2, 3, 3, 4, 5, 5]
    one = spark.range(1, 2).select(F.col("id").alias("r"))
    assert one.select(ranking.rank_score("r", 1)).first()[0] == 1


def test_quantile_score_closed_right_and_reversed(spark):
    df = spark.createDataFrame([(float(x),) for x in range(1, 7)], "x double")
    edges = ranking.quantile_edges(df, "x")
    got = [r[0] for r in df.orderBy("x").select(ranking.quantile_score("x", edges, reverse=True)).collect()]
    assert got == [5, 5, 4, 3, 2, 1]
    same = spark.createDataFrame([(3.0,)] * 4, "x double")
    e2 = ranking.quantile_edges(same, "x")
    assert {r[0] for r in same.select(ranking.quantile_score("x", e2, reverse=True)).collect()} == {5}


def test_class_quotas_largest_remainder():
    assert ranking.class_quotas([(0, 8), (1, 2)], 0.2) == {0: 2, 1: 0}
    q = ranking.class_quotas([(0, 9), (1, 3), (2, 3)], 0.2)
    assert sum(q.values()) == math.ceil(0.2 * 15)
    assert q == {0: 2, 1: 1, 2: 0}


def test_stratified_split_is_repeatable_and_keeps_shares(spark):
    rows = [(i % 50, 1 if i % 10 == 0 else 0) for i in range(500)]
    df = spark.createDataFrame(rows, "x int, y int")
    a = ranking.stratified_split(df, "y", 0.2, 42)
    b = ranking.stratified_split(df, "y", 0.2, 42)
    counts = {(r.y, r.split): r["count"] for r in a.groupBy("y", "split").count().collect()}
    assert counts == {(0, "test"): 90, (0, "train"): 360, (1, "test"): 10, (1, "train"): 40}
    key = ["x", "y", "split"]
    assert sorted(map(tuple, a.select(key).collect())) == sorted(map(tuple, b.select(key).collect()))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 2)), min_size=1, max_size=60))
def test_split_of_identical_rows_equals_the_lowest_hashes(spark, rows):
    df = spark.createDataFrame(rows, "x int, y int")
    counts = Counter(y for _, y in rows)
    quota = ranking.class_quotas(list(counts.items()), 0.3)
    hashed = sorted((r.h, r.x, r.y) for r in df.withColumn("h", ranking.row_hash(["x"], 7)).collect())
    want = Counter((x, y) for label in counts for _, x, y in [r for r in hashed if r[2] == label][: quota[label]])
    split = ranking.stratified_split(df, "y", 0.3, 7).collect()
    assert Counter((r.x, r.y) for r in split if r.split == "test") == want and Counter((r.x, r.y) for r in split) == Counter(rows)


def test_sample_rows_exact_size_and_repeatable(spark):
    df = spark.range(5000).selectExpr("cast(id as string) as k")
    s1 = {r.k for r in ranking.sample_rows(df, "k", 1000, 42).collect()}
    s2 = {r.k for r in ranking.sample_rows(df, "k", 1000, 42).collect()}
    assert len(s1) == 1000 and s1 == s2
    assert ranking.sample_rows(df.limit(10), "k", 1000, 42).count() == 10


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.text("019aé", max_size=9)), min_size=1, max_size=50, unique_by=lambda r: r[1]))
def test_scores_by_counting_equal_scores_by_rank(spark, rows):
    df, n = spark.createDataFrame(rows, "v int, k string"), len(rows)
    got = {r.k: r.score for r in df.select("k", ranking.ranked_score(df, "v", "k", n).cast("int").alias("score")).collect()}
    assert [got[k] for _, k in sorted(rows)] == (_scores_by_rule(n) if n > 1 else [1])
    ranks = list(range(1, n + 1))
    assert ranking.rows_at(df, "v", "k", ranks) == sorted(rows)
