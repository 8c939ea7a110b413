"""From raw documents to token ids, in five stages.

Each stage takes the documents that the one before it kept, as written and read
again, and returns those that it keeps in the same columns.  The last stage adds
the ids.  ``run`` applies all stages to the documents of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saffron.llm import bpe, contamination, lines, quality, simhash
from saffron.llm.queries import tokenizer_file
from saffron.llm.storage import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def fresh_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that an earlier one has; ``n_chars`` follows the text."""
    rest = lines.without_repeated_lines(docs)
    return rest.select(*(F.char_length("text").cast(kind).alias(c) if c == "n_chars" else F.col(c) for c, kind in docs.dtypes))


def no_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    return simhash.keep_first_of_groups(docs, words=3, max_bits=2)


def no_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return contamination.without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their BPE ids, in the column ``token_ids``."""
    return bpe.encode(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", fresh_lines),
    ("near-copy removal", no_near_copies),
    ("benchmark decontamination", no_test_items),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
