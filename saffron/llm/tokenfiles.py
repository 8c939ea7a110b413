"""Token ids of a corpus in compressed files, in the order of the documents.

Documents are dealt into shards by ranges of their key.  Each shard is written
as rows of whole documents, whose ids are coded in independent blocks (see
``rangecoder``).  A row also holds the keys and sizes of its documents and how
many ids of the shard stand before it, so that any row can be read alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saffron.llm import rangecoder
from saffron.llm.bpe import PLAIN

# Ids that are coded side by side, and runs of text that a task remembers.
ROW_IDS = 2_000_000
REMEMBERED = 100_000


class Encoder:
    """Whole texts to ids with the ``tokenizers`` library.

    This kind of vocabulary starts a new word at every single space, so the
    runs between spaces can be encoded apart and remembered.  Texts with other
    alphabets or with runs of white space go to the library whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.known: dict[str, list[int]] = {}

    def encode(self, text: str | None) -> np.ndarray:
        text = text or ""
        if not PLAIN.fullmatch(text) or "  " in text or "\n " in text or " \n" in text or "\t" in text or "\r" in text:
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        runs = text.replace(" ", "\0 ").split("\0")
        new = list({run for run in runs if run not in self.known})
        if len(self.known) > REMEMBERED:
            self.known, new = {}, list(set(runs))
        if new:
            found = self.library.encode_batch_fast(new, add_special_tokens=False)
            self.known.update(zip(new, (f.ids for f in found), strict=True))
        return np.fromiter(chain.from_iterable(map(self.known.__getitem__, runs)), np.uint32)


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end: int = 0, key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of every whole text, each followed by the id ``end``, to a new folder.

    Null texts count as empty.  Rows are in ascending order of the key, an
    integer that is not null; rows with the same key stand side by side.
    """

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, shard, before = Encoder(tokenizer), TaskContext.get().partitionId(), 0
        keys: list[int] = []
        parts: list[np.ndarray] = []
        held = 0

        def row() -> pd.DataFrame:
            return pd.DataFrame({"shard": [shard], "before": [before], "keys": [keys], "sizes": [[len(p) for p in parts]],
                                 "blocks": [rangecoder.encode(np.concatenate(parts))]})

        for batch in batches:
            for own, said in zip(batch[key], batch[text], strict=True):
                ids = np.append(encoder.encode(said), np.uint32(end))
                if parts and held + len(ids) > ROW_IDS:
                    yield row()
                    before, keys, parts, held = before + held, [], [], 0
                keys.append(own)
                parts.append(ids)
                held += len(ids)
        if parts:
            yield row()

    dealt = docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key)
    dealt.mapInPandas(coded, "shard int, before long, keys array<long>, sizes array<int>, blocks array<binary>").write.parquet(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Return key, ``start`` and ``tokens`` of each document: the ids before it, and its own as little-endian 32-bit numbers."""

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ends = np.cumsum(row.sizes)
                ids = rangecoder.decode(list(row.blocks)).astype("<u4")
                tokens = [part.tobytes() for part in np.split(ids, ends[:-1])]
                yield pd.DataFrame({key: row.keys, "start": row.first_id + ends - row.sizes, "tokens": tokens})

    rows = spark.read.parquet(path)
    sizes = rows.groupBy("shard").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    order = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("shard_start"))
    placed = rows.join(starts, "shard").select("sizes", "keys", "blocks", (F.col("before") + F.col("shard_start")).alias("first_id"))
    return placed.mapInPandas(documents, f"`{key}` long, start long, tokens binary")
