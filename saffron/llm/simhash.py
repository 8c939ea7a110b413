"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; documents are linked when theirs differ in a few
bits at most, and documents linked through others form one group.

Distinct fingerprints are dealt into shards that agree in a choice of bit
blocks: with r + 3 blocks, two fingerprints within r bits share three whole
blocks at least, so some shard holds both.  Each shard is searched through a
BK-tree, whose children are keyed by their Hamming distance to the parent, so
that only edges within the radius are followed.  A tree never leaves the task
that holds its shard, and it holds distinct fingerprints only: copies, however
many, are one node.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saffron.llm.components import components
from saffron.llm.storage import stored

# Shingles counted at a time, so that a very long text needs little memory.
COUNTED = 1 << 15


def fingerprint(text: str | None, words: int, seed: int = 42) -> str:
    """16 hex digits: each bit is set if it is set in over half the shingle hashes.

    Shingles are runs of ``words`` words between ASCII white space, with A-Z in
    lower case; repeats count.  A shorter text is one shingle, one without
    words has the fingerprint zero.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return "0" * 16
    words = min(words, len(tokens))
    shingles = map(b" ".join, zip(*(tokens[k:] for k in range(words)), strict=False))
    total = len(tokens) - words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), ">u8", total)
    ones = np.zeros(64, np.int64)
    for at in range(0, total, COUNTED):
        part = hashes[at : at + COUNTED].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(ones * 2 > total).tobytes().hex()


class BkTree:
    """Numbers in a tree whose edges carry the Hamming distance of child and parent."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        node, new = 0, len(self.values)
        self.values.append(value)
        self.children.append({})
        while node != new:
            node = self.children[node].setdefault((self.values[node] ^ value).bit_count(), new)

    def within(self, value: int, radius: int) -> list[int]:
        """Positions, in order of adding, of the values within the radius."""
        found, open_nodes = [], [0] if self.values else []
        while open_nodes:
            node = open_nodes.pop()
            distance = (self.values[node] ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            for edge, child in self.children[node].items():
                if distance - radius <= edge <= distance + radius:
                    open_nodes.append(child)
        return found


def shard_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect the values of one shard: each joins two groups that no earlier one joined."""
    tree, root = BkTree(), list(range(len(values)))

    def top(k: int) -> int:
        while root[k] != k:
            root[k] = k = root[root[k]]
        return k

    for k, value in enumerate(values):
        for near in tree.within(value, radius):
            if (group := top(near)) != top(k):
                root[group] = top(k)
                yield near, k
        tree.add(value)


def _links(distinct: DataFrame, radius: int) -> DataFrame:
    """Pairs (a, b) of nodes whose fingerprints connect within the radius, over all shards."""
    blocks = radius + 3
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum(((1 << edges[k + 1]) - (1 << edges[k])) for k in kept) for kept in combinations(range(blocks), 3)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    dealt = distinct.select("node", "bits", F.posexplode(F.array(*(
        F.col("bits").bitwiseAND(F.lit(m)) for m in signed))).alias("choice", "shared")).repartition("choice", "shared")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"node": [], "bits": [], "choice": [], "shared": []}, dtype="int64"), *batches])
        rows = rows[rows.duplicated(["choice", "shared"], keep=False)].sort_values(["choice", "shared", "node"])
        new = rows[["choice", "shared"]].diff().ne(0).any(axis=1).to_numpy()
        starts = [*np.flatnonzero(new), len(rows)]
        nodes, bits = rows.node.to_numpy(), (rows.bits.to_numpy().astype("uint64")).tolist()
        for start, end in zip(starts, starts[1:], strict=False):
            found = np.array(list(shard_links(bits[start:end], radius)), np.int64).reshape(-1, 2) + start
            if len(found):
                yield pd.DataFrame({"a": nodes[found[:, 0]], "b": nodes[found[:, 1]]})

    return dealt.mapInPandas(search, "a long, b long")


def near_groups(docs: DataFrame, words: int = 3, max_bits: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return key, ``fingerprint`` and ``component_id`` of every document.

    ``component_id`` is the smallest key that a chain of links reaches.  Null
    texts count as empty; texts without words link to each other.  Rows with
    the same key are one node.  Other columns are left out.
    """

    @F.pandas_udf("string")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype=object)

    marked = stored(docs.select(key, fingerprints(text).alias("fingerprint")), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min(key).alias("node")), "distinct")
    signed = F.conv("fingerprint", 16, -10).cast("long")
    groups = components(_links(distinct.select("node", signed.alias("bits")), max_bits))
    placed = distinct.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(placed, "fingerprint").select(key, "fingerprint", "component_id")


def keep_first_of_groups(docs: DataFrame, words: int = 3, max_bits: int = 2, key: str = "doc_id") -> DataFrame:
    """Keep of each group of near copies the document with the smallest key; columns stay as they are.

    Rows without key stay, and no other row goes because of them.
    """
    groups = near_groups(docs.where(F.col(key).isNotNull()), words, max_bits, key)
    copies = groups.where(F.col("component_id") != F.col(key)).select(key).distinct()
    return docs.join(copies, key, "left_anti")
