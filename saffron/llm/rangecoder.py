"""Range coder for blocks of token ids, with a model that learns as it goes.

The two ids before a place, and the one before it, each remember which id came
next the last time; where neither was seen yet, the block's most frequent id is
expected.  How often such a guess was right, seen from orders two,
one and nought, gives three chances that a small mixer weighs into one; that
chance codes whether the guess holds.  Ids that were not guessed are coded by
the learned shares of their lengths in bits.

Every block starts afresh and carries its checksum, so it can be read alone.
Blocks are coded side by side: each step handles one id of every block with
numpy.  All arithmetic is on whole numbers, so that reader and writer agree
on any machine.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 2048
SLOTS = 4096
IDS = 1 << 17
LENGTH = np.array([int(i).bit_length() for i in range(IDS)], np.int64)
STRETCH = np.array([round(256 * np.log((p + 0.5) / (4095.5 - p))) for p in range(4096)], np.int64)
SQUASH = np.array([min(4080, max(16, round(4096 / (1 + np.exp(-x / 256))))) for x in range(-2047, 2048)], np.int64)
NEAR, LOW = np.uint64(1 << 48), np.uint64((1 << 32) - 1)
WORD = np.uint64(16)


class Model:
    """Chances of the next id of each block."""

    def __init__(self, blocks: int):
        self.rows = np.arange(blocks)
        self.one, self.two = (np.zeros((blocks, SLOTS), np.int32) for _ in range(2))
        self.sure = np.zeros((blocks, SLOTS), np.int8)
        self.counts = np.zeros((blocks, SLOTS), np.int16)
        self.common, self.most = np.full(blocks, -1), np.zeros(blocks, np.int16)
        self.rates = np.full((3, blocks, 8), 1024, np.int64)
        self.weights = np.full((3, blocks), 22000, np.int64)
        self.lengths = np.ones((blocks, 18), np.int64)
        self.last = np.zeros((2, blocks), np.int64)

    def guess(self) -> tuple[np.ndarray, np.ndarray]:
        """The id expected next, and the chance of it out of 4096."""
        a, b = self.last
        self.at_one, self.at_two = a * 40503 % 65521 % SLOTS, (a * 40503 + b * 30011) % 65521 % SLOTS
        two, one = self.two[self.rows, self.at_two], self.one[self.rows, self.at_one]
        self.guessed = np.where(two > 0, two - 1, np.where(one > 0, one - 1, self.common)).astype(np.int64)
        seen = self.sure[self.rows, self.at_two].astype(np.int64)
        self.contexts = (seen + 4 * (two > 0), (one - 1 == self.guessed) + 2 * (two > 0) + 4 * (one > 0), 0 * a)
        self.chances = [r[self.rows, c] for r, c in zip(self.rates, self.contexts, strict=True)]
        self.inputs = STRETCH[np.array(self.chances)]
        mixed = (self.weights * self.inputs).sum(axis=0) >> 16
        self.chance = SQUASH[np.clip(mixed, -2047, 2047) + 2047]
        return self.guessed, self.chance

    def learn(self, ids: np.ndarray) -> None:
        hit = ids == self.guessed
        self.weights += self.inputs * ((hit << 12) - self.chance) >> 10
        for rate, context, chance in zip(self.rates, self.contexts, self.chances, strict=True):
            rate[self.rows, context] = chance + (((hit * 4095) - chance) >> 5)
        seen = self.sure[self.rows, self.at_two]
        self.sure[self.rows, self.at_two] = np.where(hit, np.minimum(seen + 1, 3), 0)
        self.one[self.rows, self.at_one] = self.two[self.rows, self.at_two] = ids + 1
        slot = ids % SLOTS
        self.counts[self.rows, slot] += 1
        count = self.counts[self.rows, slot]
        more = count > self.most
        self.common, self.most = np.where(more, ids, self.common), np.where(more, count, self.most)
        self.last[1], self.last[0] = self.last[0], ids


class Coder:
    """Bounds of the coded numbers of some blocks, in words of 16 bits."""

    def __init__(self, blocks: int):
        self.low, self.range = np.zeros(blocks, np.uint64), np.full(blocks, (1 << 64) - 1, np.uint64)

    def narrow(self, rows: np.ndarray, start: np.ndarray, size: np.ndarray, total: np.ndarray) -> None:
        part = self.range[rows] // total.astype(np.uint64)
        self.low[rows] += part * start.astype(np.uint64)
        self.range[rows] = part * size.astype(np.uint64)

    def shift(self) -> np.ndarray:
        """Blocks whose first word is settled; it is shifted out."""
        low, wide = self.low, self.range
        settled = (low ^ (low + wide)) < NEAR
        short = ~settled & (wide <= LOW)
        if short.any():
            wide[short] = (~low[short] + np.uint64(1)) & LOW
            settled |= short
        rows = np.flatnonzero(settled)
        self.out = (low[rows] >> np.uint64(48)).astype(np.uint16)
        low[rows] <<= WORD
        wide[rows] <<= WORD
        return rows


def _literal(model: Model, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shares = model.lengths[rows]
    return shares, np.cumsum(shares, axis=1)


def encode(ids: np.ndarray) -> list[bytes]:
    """Code ids below 2**17 in blocks of BLOCK; each block holds its checksum, its count and its words."""
    if len(ids) and ids.max() >= IDS:
        raise ValueError(f"token ids must be below {IDS}, got {ids.max()}")
    count = -(-len(ids) // BLOCK)
    table = np.zeros((count, BLOCK), np.int64)
    table.reshape(-1)[: len(ids)] = ids
    model, coder, rows = Model(count), Coder(count), np.arange(count)
    words, ends = np.zeros((count, 3 * BLOCK + 8), np.uint16), np.zeros(count, np.int64)

    def flush() -> None:
        while len(moved := coder.shift()):
            words[moved, ends[moved]] = coder.out
            ends[moved] += 1

    full = np.full(count, 4096)
    for i in range(BLOCK if count else 0):
        now = table[:, i]
        guess, chance = model.guess()
        hit = now == guess
        coder.narrow(rows, np.where(hit, 0, chance), np.where(hit, chance, 4096 - chance), full)
        flush()
        missed = np.flatnonzero(~hit)
        if len(missed):
            size = LENGTH[now[missed]]
            shares, sums = _literal(model, missed)
            own = shares[np.arange(len(missed)), size]
            coder.narrow(missed, sums[np.arange(len(missed)), size] - own, own, sums[:, -1])
            flush()
            first = (1 << size) >> 1
            coder.narrow(missed, now[missed] - first, np.ones_like(size), np.maximum(first, 1))
            flush()
            model.lengths[missed, size] += 8
        model.learn(now)
    for k in range(3, -1, -1):
        words[rows, ends] = (coder.low >> np.uint64(16 * k)).astype(np.uint16)
        ends += 1
    out = []
    for row in rows:
        own = ids[row * BLOCK : (row + 1) * BLOCK].astype("<u4")
        out.append(np.array([zlib.crc32(own.tobytes()), len(own)], "<u4").tobytes() + words[row, : ends[row]].astype("<u2").tobytes())
    return out


def decode(blocks: list[bytes]) -> np.ndarray:
    """The ids of some blocks, one after the other; a damaged block raises ValueError."""
    count = len(blocks)
    if not count:
        return np.empty(0, np.uint32)
    words = np.zeros((count, max(map(len, blocks)) // 2 + 4), np.uint64)
    for row, block in enumerate(blocks):
        words[row, : len(block) // 2 - 4] = np.frombuffer(block, "<u2", offset=8)
    model, coder, rows = Model(count), Coder(count), np.arange(count)
    code, at = np.zeros(count, np.uint64), np.full(count, 4)
    for k in range(4):
        code = code << WORD | words[:, k]

    def fill() -> None:
        while len(moved := coder.shift()):
            code[moved] = code[moved] << WORD | words[moved, np.minimum(at[moved], words.shape[1] - 1)]
            at[moved] += 1

    def place(rows: np.ndarray, total: np.ndarray) -> np.ndarray:
        part = coder.range[rows] // total.astype(np.uint64)
        return np.minimum((code[rows] - coder.low[rows]) // part, total.astype(np.uint64) - np.uint64(1)).astype(np.int64)

    table, full = np.zeros((count, BLOCK), np.int64), np.full(count, 4096)
    for i in range(BLOCK):
        guess, chance = model.guess()
        hit = place(rows, full) < chance
        coder.narrow(rows, np.where(hit, 0, chance), np.where(hit, chance, 4096 - chance), full)
        fill()
        now, missed = guess.copy(), np.flatnonzero(~hit)
        if len(missed):
            shares, sums = _literal(model, missed)
            size = (sums <= place(missed, sums[:, -1])[:, None]).sum(axis=1)
            own = shares[np.arange(len(missed)), size]
            coder.narrow(missed, sums[np.arange(len(missed)), size] - own, own, sums[:, -1])
            fill()
            first = (1 << size) >> 1
            rest = place(missed, np.maximum(first, 1))
            coder.narrow(missed, rest, np.ones_like(size), np.maximum(first, 1))
            fill()
            model.lengths[missed, size] += 8
            now[missed] = first + rest
        table[:, i] = np.clip(now, 0, IDS - 1)
        model.learn(table[:, i])
    out = []
    for row, block in enumerate(blocks):
        check, n = np.frombuffer(block, "<u4", 2)
        own = table[row, : int(n)].astype("<u4")
        if zlib.crc32(own.tobytes()) != check:
            raise ValueError("a block of token ids is damaged")
        out.append(own)
    return np.concatenate(out)
