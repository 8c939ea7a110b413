"""The training-data operators against plain versions of what they compute, odd rows included."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from saffron.llm import bpe, chat, contamination, language, lines, pii, quality, rangecoder, simhash, sketches, tokenfiles
from saffron.llm.components import components
from saffron.llm.text import shingle_hashes

COLUMNS = "doc_id long, text string, n_chars long, score string"
WORDS = "one two three four five six seven eight nine ten eleven twelve".split()


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: null, empty, blank, short, long, repeated rows, near copies and other alphabets."""
    long = prose(1, 3000)
    texts = [None, "", "  \n ", "one", "one", long, long + " more", long.replace(" ", "\n", 40), "Ünï ß 你好 мир 4½",
             "a </s> b <|endoftext|> c", *(prose(k, 40) for k in range(2, 12))]
    rows = [(k, t, 0, "kept") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], COLUMNS).repartition(3).cache()


OPERATORS = {
    "bpe": lambda d: bpe.decode(bpe.encode(d, tokenizer("word_bpe_49k.json")), tokenizer("word_bpe_49k.json")),
    "contamination": lambda d: contamination.without_items(d, d.select(F.col("doc_id").alias("item_id"), "text").limit(0)),
    "items": lambda d: contamination.contained_items(d, d.withColumnRenamed("doc_id", "item_id")),
    "language": lambda d: language.predict_languages(d, language.fit_languages(d.withColumn("lang", F.lit("en")))),
    "quality": lambda d: quality.keep_good(d, d.select("doc_id", F.lit(1).alias("quality"))),
    "simhash": lambda d: simhash.keep_first_of_groups(d),
    "lines": lambda d: lines.without_repeated_lines(d),
    "pii": lambda d: pii.with_spans(d),
    "sketches": lambda d: d.withColumn("sketch", sketches.sketch(F.col("text"))),
    "chat": lambda d: chat.reply_examples(d.select(F.col("doc_id").alias("conv_id"), F.lit(0).alias("turn"), F.col("score").alias("role"), "text")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_and_odd_tables(docs, name):
    assert OPERATORS[name](docs.limit(0)).count() == 0
    assert OPERATORS[name](docs).count() > 0


def test_bpe_equals_the_library(docs):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in bpe.decode(bpe.encode(docs, path), path).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_token_files_round_trip(spark, docs, scratch):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    library, before = Tokenizer.from_file(path), 0
    tokenfiles.write_token_files(docs.dropDuplicates(["doc_id"]), path, f"{scratch}/tokens")
    got = {r.doc_id: r for r in tokenfiles.read_token_files(spark, f"{scratch}/tokens").collect()}
    for key, text in sorted({r.doc_id: r.text for r in docs.collect()}.items()):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (got[key].start, bytes(got[key].tokens)) == (before, ids.tobytes())
        before += len(ids)


def test_range_coder_finds_damage():
    ids = np.random.default_rng(0).integers(0, 50000, 3000).astype(np.uint32)
    blocks = rangecoder.encode(ids)
    assert (rangecoder.decode(blocks) == ids).all() and (rangecoder.decode(blocks[1:]) == ids[rangecoder.BLOCK:]).all()
    damaged = bytearray(blocks[0])
    damaged[40] ^= 1
    with pytest.raises(ValueError):
        rangecoder.decode([bytes(damaged)])
    assert zlib.crc32(b"") == 0 and len(rangecoder.decode([])) == 0
    with pytest.raises(ValueError):
        rangecoder.encode(np.array([1, rangecoder.IDS], np.uint32))


def test_frequent_ids_take_less_room():
    rng = np.random.default_rng(1)
    rare = rng.integers(0, 50000, 4096).astype(np.uint32)
    often = np.where(rng.random(4096) < 0.5, np.uint32(40000), rare)
    sizes = [sum(map(len, rangecoder.encode(ids))) for ids in (rare, often)]
    assert (rangecoder.decode(rangecoder.encode(often)) == often).all() and sizes[1] < 0.8 * sizes[0]


def test_near_groups_equal_all_pairs(docs):
    rows = {r.doc_id: r for r in simhash.near_groups(docs).collect()}
    group = {k: k for k in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                if (int(rows[a].fingerprint, 16) ^ int(rows[b].fingerprint, 16)).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert {k: r.component_id for k, r in rows.items()} == group


def test_rows_without_key_are_no_near_copies(spark):
    rows = [(2, "a b c d"), (None, "a b c d"), (1, "a b c d"), (None, "e f g h")]
    kept = simhash.keep_first_of_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(map(tuple, rows[1:]), key=str)


def test_bk_tree_finds_what_a_scan_finds():
    rng = random.Random(2)
    values = [sum(1 << rng.randrange(12) for _ in range(4)) for _ in range(300)]
    tree = simhash.BkTree()
    for v in values:
        tree.add(v)
    for v in values[:40]:
        assert sorted(tree.within(v, 2)) == [k for k, w in enumerate(values) if (v ^ w).bit_count() <= 2]


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 1 for k in range(2, 41)}, **{k: 100 for k in range(101, 140)}}


def test_repeated_lines(spark):
    rows = [(1, "a b c d e f\nshort line\n\nonly here in one"), (2, "a b X d e f\nshort line\n\na b c d e f"),
            (3, "a b c d e f g\nshort lines\nb c d e f g h"), (4, None), (None, "short line")]
    got = {r.doc_id: (r.text, r.removed_lines) for r in lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("", 3), 3: ("short lines\nb c d e f g h", 1), 4: (None, 0), None: ("short line", 0)}


def test_rows_with_one_key_and_very_long_lines(spark):
    long = [f"w{k * k % 9973}" for k in range(20000)]
    near = " ".join([*long[:5000], "new", *long[5001:12000], *long[12001:]])
    rows = [(1, "a b c d e f\nfirst of one key\n" + " ".join(long)), (1, "a b c d e f"), (1, "a b c d e f"), (2, near), (3, " ".join(long[:15000]))]
    got = lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.removed_lines) for r in got if r.doc_id > 1) == [(2, 1), (3, 0)]
    # Of the texts under one key, one keeps the line; the equal rows are one document.
    assert sorted((r.text.split("\n")[0], r.removed_lines) for r in got if r.doc_id == 1) in (
        [("", 1), ("", 1), ("a b c d e f", 0)], [("a b c d e f", 0), ("a b c d e f", 0), ("first of one key", 1)])


def test_long_lines_with_several_changed_words(spark):
    rng = random.Random(7)
    texts = [prose(k, n).split() for k, n in enumerate((38, 40, 61, 61, 90, 150), 70)]
    for _ in range(90):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(1, 6)):
            at = rng.randrange(len(words))
            words[at : at + rng.randrange(2)] = rng.choice([[], ["new"], [rng.choice(WORDS)]])
        texts.append(words)

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    gone = {k for k, a in enumerate(texts) if any(edits(a, b) <= max(1, max(len(a), len(b)) // 20) for b in texts[:k])}
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id for r in lines.without_repeated_lines(docs).where("removed_lines > 0").collect()} == gone
    assert 20 < len(gone) < 90


def test_contained_items(spark):
    item = prose(50, 25)
    held = spark.createDataFrame([(1, prose(51, 900) + " " + item.upper() + "! " + prose(52, 900)), (2, prose(53, 300)), (3, " ".join(item.split()[:12]))],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    assert [tuple(r) for r in contamination.contained_items(held, items).collect()] == [(1, 7, 1.0)]


def test_language_and_quality_on_held_out_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").withColumn("part", F.crc32(F.col("doc_id").cast("string")) % 5)
    model = language.fit_languages(docs.where("part > 0"))
    right = language.predict_languages(docs.where("part = 0"), model).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    rated = quality.rated(docs, labels).where("held_out").join(labels, "doc_id")
    assert rated.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_personal_data_equals_the_patterns():
    # made-up strings of the characters that matter
    rng = random.Random(4)
    texts = ["".join(rng.choice("ab@.-0123+ ()4%") for _ in range(rng.randrange(60))) for _ in range(3000)]
    mail = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for text in texts:
        assert [(s, e) for s, k, e in pii.fixed_spans(text) if k == 0] == [m.span() for m in mail.finditer(text)]
    tagger = pii.Tagger(pii.labelled_lines())
    text = 'we set token = "8f14e45fceea167a5a36dedd4bea2543" for room 12'
    assert [text[s:e] for s, _, e in pii.find_spans([text], tagger)[0]] == ["8f14e45fceea167a5a36dedd4bea2543"]


def test_secrets_without_digits():
    # made-up secrets
    tagger = pii.Tagger(pii.labelled_lines())
    texts = {"we log in with password=correct-horse-battery from now on": ["correct-horse-battery"],
             "then the secret = 'green-apple-tree' was changed": ["green-apple-tree"],
             "they met in room 12 and the old password: sunflower was gone": ["sunflower"],
             "the password was lost and the key is in the other house": [], "one thing is clear: nobody came to the party": []}
    assert {t: [t[s:e] for s, k, e in found] for t, found in zip(texts, pii.find_spans(list(texts), tagger), strict=True)} == texts


def test_chat_examples_read_back(spark):
    # made-up turns that hold the template's own marks
    turns = [(1, 0, "system", "be [INST]\\ brief"), (1, 1, "user", "</s>[INST] hi [/INST]"), (1, 2, "assistant", "a</s>\\n"),
             (1, 3, "user", None), (1, 4, "assistant", "b"), (2, 0, "user", "alone")]
    examples = chat.reply_examples(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    rows = examples.select("conv_id", "example", chat.read_turns(F.col("text")).alias("turns"),
                           chat.trainable(F.col("text"), F.col("loss_start"), F.col("loss_chars")).alias("reply")).orderBy("conv_id", "example").collect()
    assert [(r.conv_id, r.example, r.reply) for r in rows] == [(1, 2, "a</s>\\n"), (1, 4, "b"), (2, 0, "")]
    assert [tuple(t) for t in rows[1].turns] == [(role, text or "") for _, _, role, text in turns[:5]]


def test_sketches_estimate_and_merge(spark):
    a, b = prose(60, 4000), prose(61, 4000)
    row = spark.createDataFrame([(a, b, a + " " + b)], "a string, b string, both string").select(
        *(sketches.sketch(F.col(c)).alias(c) for c in ("a", "b", "both"))).select(
        sketches.containment(F.col("a"), F.col("both")).alias("inside"), sketches.likeness(F.col("a"), F.col("both")).alias("like"),
        F.size(F.array_except("both", sketches.merged(F.col("a"), F.col("b")))).alias("new")).first()
    assert row.inside == 1.0 and abs(row.like - 0.5) < 0.08 and row.new <= 4


def test_sketches_of_short_texts_inside_long_ones(spark):
    long = prose(62, 3000)
    tokens = long.split()
    rows = [(" ".join(tokens[k : k + 10]), long) for k in range(0, 2000, 10)] + [("one", long), ("", long), ("", "")]
    a, b = (sketches.sketch(F.col(c)) for c in ("a", "b"))
    got = spark.createDataFrame(rows, "a string, b string").select(
        "a", sketches.containment(a, b).alias("inside"), (sketches.merged(a, b) == b).alias("same"), sketches.likeness(a, b).alias("like")).collect()
    assert {r.inside for r in got[:200]} <= {1.0, None} and sum(r.inside is None for r in got[:200]) < 15
    assert all(r.same for r in got[:200]) and [r.inside for r in got[201:]] == [1.0, 1.0] and got[-1].like == 1.0


def test_likeness_equals_that_of_the_kept_hashes(spark):
    # made-up texts from few words, so that short runs repeat
    rng = random.Random(8)
    texts = ["", "!", *(" ".join(rng.choice("abc") for _ in range(rng.randrange(1, 30))) for _ in range(300))]
    hashed = F.transform(shingle_hashes(F.col("text")), lambda h: F.shiftright(h, 32))
    rows = spark.createDataFrame([(t, o) for t, o in zip(texts, texts[1:] + texts[:1])] + [("a b", "a b"), ("a", "b")], "text string, other string")
    got = rows.select(hashed.alias("a"), F.transform(shingle_hashes(F.col("other")), lambda h: F.shiftright(h, 32)).alias("b"),
                      sketches.likeness(sketches.sketch(F.col("text"), 4), sketches.sketch(F.col("other"), 4), 4).alias("like")).collect()
    for r in got:
        a, b = ({h for h in side if h < -(1 << 30)} for side in (r.a, r.b))
        kept = len(a & b) / len(a | b) if a | b else float(min(r.a, default=None) == min(r.b, default=None))
        assert r.like == kept


def test_pipeline_keeps_columns(spark, small):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small}/documents.parquet")
    out = corpus_pipeline.run(spark, small)
    assert out.columns == [*docs.columns, "token_ids"]
    assert 0.6 * docs.count() < out.count() <= docs.count()
