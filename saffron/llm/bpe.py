"""Byte-pair encoding of whole texts, and decoding of the ids.

The merges of a word are taken in rank order from a priority queue, over a
doubly linked list of its symbols.  A queue entry whose pair has changed since
it was pushed is stale and skipped, so a word of n symbols costs
O(n log n).

A tokenizer file of the ``tokenizers`` library gives the vocabulary, the merges
and the rules that clean a text and split it into words.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Latin-1 texts are unchanged by Unicode normalisation, and the library and
# Python agree on their white space; each run between white space can then be
# encoded by itself.
PLAIN = re.compile(r"[\t\n\r -~¡-ÿ]*")

# Encoded runs that a task remembers, in each of two generations, and encoded words.
REMEMBERED = 100_000
WORDS = 200_000

# Rows that are encoded or decoded before they are handed back to Spark.
ROWS = 256


class Bpe:
    """Encoder and decoder for one tokenizer file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.size = len(self.vocab)
        self.rank: dict[int, int] = {}
        self.merged: list[int] = []
        for left, right in (m.split(" ") if isinstance(m, str) else m for m in model["merges"]):
            self.rank.setdefault(self.vocab[left] * self.size + self.vocab[right], len(self.merged))
            self.merged.append(self.vocab[left + right])
        library = Tokenizer.from_file(path)
        self.clean, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        names = sorted(map(re.escape, self.special), key=len, reverse=True)
        self.special_pattern = re.compile(f"({'|'.join(names)})") if names else None
        self.encode_word = lru_cache(WORDS)(self.merged_word)
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merges to one word, lowest rank first, leftmost first among equals."""
        n, rank, merged, size = len(symbols), self.rank.get, self.merged, self.size
        if n == 1:
            return symbols
        # The live entry of each place, rank * n + place; any other entry there is stale.
        live = [-1 if (r := rank(a * size + b)) is None else r * n + i for i, (a, b) in enumerate(pairwise(symbols))]
        queue = [entry for entry in live if entry >= 0]
        if not queue:
            return symbols
        heapify(queue)
        live.append(-1)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while queue:
            entry = heappop(queue)
            i = entry % n
            if live[i] != entry:
                continue
            j = after[i]
            k = after[i] = after[j]
            symbols[i] = left = merged[entry // n]
            symbols[j] = live[j] = live[i] = -1
            if k < n:
                before[k] = i
                if (r := rank(left * size + symbols[k])) is not None:
                    live[i] = entry = r * n + i
                    heappush(queue, entry)
            h = before[i]
            if h >= 0:
                if (r := rank(symbols[h] * size + left)) is not None:
                    live[h] = entry = r * n + h
                    heappush(queue, entry)
                else:
                    live[h] = -1
        return [s for s in symbols if s >= 0]

    def merged_word(self, word: str) -> bytes:
        """Ids of one word as the file's rules split it; ids stand as 32-bit numbers side by side, here and below."""
        symbols = [self.vocab[c] for c in word[:-1]]
        symbols.append(self.vocab[word[-1] + self.suffix])
        return array("i", self.merge(symbols)).tobytes()

    def encode_run(self, text: str) -> bytes:
        """Ids of a text without special tokens."""
        return b"".join(self.encode_word(word) for word, _ in self.split(self.clean(text)))

    def encode_marked(self, text: str) -> bytes:
        """Ids of a text in which special tokens may stand."""
        if not self.special_pattern:
            return self.encode_run(text)
        return b"".join(array("i", [self.special[part]]).tobytes() if k % 2 else self.encode_run(part)
                        for k, part in enumerate(self.special_pattern.split(text)) if part)

    def encode_runs(self, runs: list[str]) -> None:
        """Encode new runs of a plain text and remember them; one call cleans and splits them all."""
        words, k, found = self.split(self.clean(" ".join(runs))), 0, self.recent
        start, count = 0, len(words)
        for run in runs:
            end, ids = start + len(run), b""
            while k < count and words[k][1][0] < end:
                ids += self.encode_word(words[k][0])
                k += 1
            found[run] = ids
            start = end + 1

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; null counts as empty."""
        if not text:
            return np.empty(0, np.int32)
        if not PLAIN.fullmatch(text) or self.special_pattern and self.special_pattern.search(text):
            return np.frombuffer(self.encode_marked(text), np.int32)
        parts: list[bytes] = []
        runs = text.split()
        for at in range(0, len(runs), 10_000):
            part = runs[at : at + 10_000]
            if len(self.recent) > REMEMBERED:
                self.recent, self.older = {}, self.recent
            new = set(part).difference(self.recent)
            for run in [run for run in new if run in self.older]:
                self.recent[run] = self.older[run]
                new.remove(run)
            if new:
                self.encode_runs(list(new))
            parts += map(self.recent.__getitem__, part)
        return np.frombuffer(b"".join(parts), np.int32)


def vocabulary(spec: dict) -> dict[int, str]:
    """The string of each id of a parsed tokenizer file."""
    special = {token["id"]: token["content"] for token in spec["added_tokens"]}
    return {i: piece for piece, i in spec["model"]["vocab"].items()} | special


def decoded_text(ids: np.ndarray | None, pieces: dict[int, str]) -> str:
    """The vocabulary strings of the ids, joined by spaces as the file's missing decoder asks."""
    return "" if ids is None else " ".join(map(pieces.__getitem__, ids.tolist()))


def small_parts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The same rows, ROWS at a time, so that little output is held at once."""
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            yield batch.iloc[at : at + ROWS]


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the column ``ids`` (array of int): the BPE ids of each whole text.

    Null and empty texts give an empty array.  Strings of the file's special
    tokens become their ids.  A column already named ``ids`` is replaced; all
    others, and repeated rows, are kept.
    """

    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = Bpe(tokenizer)
        for texts in small_parts(batches):
            yield pd.Series([bpe.encode(t) for t in texts], dtype=object)

    return docs.withColumn(ids, encoded(text))


def decode(docs: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text``: the vocabulary strings of each row's ids; null ids give an empty text."""

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        with open(tokenizer, encoding="utf-8") as file:
            pieces = vocabulary(json.load(file))
        for rows in small_parts(batches):
            yield pd.Series([decoded_text(r, pieces) for r in rows], dtype=object)

    return docs.withColumn(text, decoded(ids))
