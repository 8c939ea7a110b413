"""Metrics over plain columns and lexicon sentiment, against hand-worked values."""

from __future__ import annotations

import random


def test_valence_aware_rules(spark):
    from saffron.operators.valence import score_valence

    # a test lexicon with invented valences
    lexicon = spark.createDataFrame([("good", 1.9), ("bad", -2.5)], "token string, valence double")
    cases = {
        "good food": 0.4404, "very good food": 0.4927, "not good": -0.3412, "GOOD food": 0.5622,
        "good!!": 0.5399, "good but bad": -0.5859, "least good": -0.3412, "at least good": 0.4404,
        "plain text": 0.0,
    }
    texts = spark.createDataFrame([(t,) for t in cases], "t string")
    got = {r.t: r.SentimentScore for r in score_valence(texts, "t", lexicon).collect()}
    assert got == cases
