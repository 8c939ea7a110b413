"""The operators over the tables of a folder, each with its production settings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saffron.llm import bpe, contamination, language, lines, phrases, pii, quality, sharding, simhash, tokenfiles
from saffron.session import shared_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def encoded_and_decoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with the word-level BPE vocabulary and decode it again, with digests of both."""
    tokenizer = tokenizer_file("word_bpe_49k.json")
    docs = _table(spark, root, "documents").select("doc_id", "text")
    both = bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
    return both.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _digest(F.concat_ws(" ", F.col("token_ids").cast("array<string>"))).alias("ids_sha256"),
        _digest(F.col("decoded")).alias("decoded_sha256"))


def near_copies_by_simhash(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near copies of every document: 3-word shingles, 2 differing bits at most."""
    return simhash.near_groups(_table(spark, root, "documents"), words=3, max_bits=2)


def language_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = _table(spark, root, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"))
    model = language.fit_languages(docs.where(~F.col("held_out")))
    return language.predict_languages(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def quality_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labels of three quarters of them."""
    return quality.rated(_table(spark, root, "documents"), _table(spark, root, "labels"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Each document that holds at least four fifths of a benchmark item, with the item."""
    return contamination.contained_items(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that an earlier document or line already has."""
    return lines.without_repeated_lines(_table(spark, root, "documents").select("doc_id", "text"))


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data and secrets in every document."""
    found = pii.with_spans(_table(spark, root, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda s: s["kind"] != "secret")
    counts = [count(kind) for kind in pii.KINDS]
    return found.select("doc_id", *counts[:4], _digest(listed(fixed)).alias("base_sha256"), listed(F.col("spans")).alias("spans"), counts[4])


def token_files_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the byte-level BPE ids of all documents to compressed files, and read each document's place and ids back."""
    path = f"{shared_dir(spark)}/llm/tokens-{uuid.uuid4().hex}"
    tokenfiles.write_token_files(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return tokenfiles.read_token_files(spark, path).select(
        "doc_id", "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def shards_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents into forty shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.with_shards(docs, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def phrases_of_languages(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of two or three words in each language whose words belong together most."""
    return phrases.collocations(_table(spark, root, "documents"))
