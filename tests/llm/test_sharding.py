"""Shards: bounded loads, gapless slots, few moves."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from saffron.llm import sharding


def placed(df):
    rows = df.collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return rows, Counter(r.shard for r in rows)


def test_counts_differ_by_one_and_all_rows_stay(spark):
    keys = spark.range(1003).select(F.col("id").alias("doc_id"), F.lit("kept").alias("_slot"), F.lit(-1).alias("shard"))
    rows, counts = placed(sharding.with_shards(keys, 40))
    assert sorted(r.doc_id for r in rows) == list(range(1003)) and {r._slot for r in rows} == {"kept"}
    assert set(counts) == set(range(40)) and max(counts.values()) - min(counts.values()) == 1


def test_repeated_and_null_keys_overflow(spark):
    keys = spark.range(900).select(F.when(F.col("id") % 3 > 0, 7).when(F.col("id") % 2 == 0, F.col("id")).alias("doc_id"))
    rows, counts = placed(sharding.with_shards(keys, 9))
    assert set(counts.values()) == {100}
    assert Counter(r.doc_id for r in rows)[7] == 600


@pytest.mark.parametrize("n", [0, 1, 3])
def test_fewer_rows_than_shards(spark, n):
    rows, counts = placed(sharding.with_shards(spark.range(n).toDF("doc_id"), 5))
    assert len(rows) == n and all(c == 1 for c in counts.values())


def test_one_more_shard_moves_few_rows(spark):
    keys = spark.range(4000).toDF("doc_id")
    before, counts = placed(sharding.with_shards(keys, 10, slack=0.25))
    after = {r.doc_id: r.shard for r in sharding.with_shards(keys, 11, slack=0.25).collect()}
    assert max(counts.values()) <= 501
    assert sum(after[r.doc_id] != r.shard for r in before) < 1000


def test_rows_go_clockwise_to_the_next_shard_with_room():
    nodes = [(1, 0), (3, 1), (6, 2)]
    plan = sorted(sharding.spread([0, 5, 0, 1, 0, 0, 0, 2], nodes, [4, 1, 3]))
    assert plan == [(1, 1, 2, 0), (1, 4, 0, 0), (3, 1, 1, 0), (7, 2, 2, 1)]
