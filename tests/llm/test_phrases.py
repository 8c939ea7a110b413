"""Collocations against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from saffron.llm import phrases


def plain(docs, longest, least, most):
    """The same by counting every phrase."""
    counts, totals = {}, Counter()
    for lang, text in docs:
        own = counts.setdefault(lang or "und", Counter())
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[k : k + size]) for size in range(1, longest + 1) for k in range(len(words) - size + 1))
    rows = []
    for lang, own in counts.items():
        found = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        covered = {}
        for p, a in found.items():
            for size in range(2, len(p)):
                for k in range(len(p) - size + 1):
                    covered[p[k : k + size]] = max(a, covered.get(p[k : k + size], 0))
        scored = []
        for p, a in found.items():
            if 100 * covered.get(p, 0) < 50 * a:
                score, k = min((1000000 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1):
            rows.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(rows)


def texts(seed, n):
    """Made-up texts with phrases that come together, null and empty ones, odd spaces and copies."""
    rng = random.Random(seed)
    words = ["New", "york", "city", "hall", "éa", "Über", "x", " ", "a\x1fb", *(f"w{k}" for k in range(60))]
    made = [(None, None), ("en", ""), ("en", " . "), ("en", "one"), (None, "Z z " * 30)]
    for _ in range(n):
        said = " ".join(rng.choice(["new york city", "city hall", rng.choice(words), rng.choice(words)]) + rng.choice(["", "", "", ".", ",\n", "\t"])
                        for _ in range(rng.randrange(40)))
        made += [(rng.choice(["en", "de", None]), said)] * rng.choice([1, 1, 1, 4])
    return made


def test_collocations_equal_plain_counts(spark):
    for seed, longest, least, most in ((1, 3, 10, 2000), (2, 4, 3, 50)):
        docs = texts(seed, 300)
        df = spark.createDataFrame(docs, "lang string, text string").withColumn("phrase", F.lit(1)).repartition(4)
        assert sorted(map(tuple, phrases.collocations(df, longest, least, most).collect())) == plain(docs, longest, least, most)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_scores_of_large_counts_are_exact(spark):
    a, l, r = 9 * 10**11 + 7, 10**12 + 39, 10**12 + 61
    rows = spark.createDataFrame([(a, l, r)], "a long, l long, r long")
    assert rows.select(phrases.score("a", "l", "r")).first()[0] == 1000000 * a * a // (l * r)
