"""Personal data in whole texts: fixed patterns, and a trained tagger for secrets.

Mail addresses, IP addresses, card and phone numbers follow fixed patterns.
Passwords, tokens and keys have no fixed form; a linear-chain conditional random
field over the shapes of words finds them.  It is trained on a small labelled
table and decodes many stretches of text at once with Viterbi's algorithm.

A secret holds a digit, or follows a sign or word that announces it; the tagger
reads the words around each of these.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret")

MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MAIL_HOST = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
# A match of these starts with its run of digits, which the look behind says in a way that is quick to search.
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9](?<![0-9][0-9])(?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
WORD = re.compile(r"\S+")
# What a secret holds or stands near.
MARK = re.compile(r"[0-9=:]")
NAMES = ("passw", "passphrase", "pwd", "secret", "token", "key", "credential")

# Made-up lines with their secrets marked by braces; the tagger learns from these.
LABELLED = """
the file has password={a81f3c9e77d2b04c} in it
set password = {Tr4vel-42-zebra} and go on
my password: {hunter2x9} works again
token = "{9f1c2d7ab35e48806d1c0f9e2b7a4d3c}" and some words
use token={eyJhbGciOi9.k2J3} for the call
TOKEN = "{77AB0C19D2E4F5A6B7C8D9E0F1A2B3C4}" OF THE ENTRY
then api_key={sk4f9a8b7c6d5e4f3a2b1c} was sent
api_key: "{AK9Z8Y7X6W5V4U3T2S1R}" is old
secret = {b7e23ec29af22b0b4e41da31e868d572} end
secret="{q9w8e7r6t5y4u3i2}" here
client secret: {0a1b2c3d4e5f60718293a4b5}
key {4e07408562bedb8b60ce05c1decfe3ad16b72230967de01f640b7e4729b49fce} was found
the meeting is at 10:30 in room 204 today
call +1 (555) 010-2233 or write to the office
chapter 12 begins on page 345 of the book
licensed under the Apache License, Version 2.0.
from 10.20.30.40 came 1024 requests
card 4000 1234 5678 9010 was declined
in 1998 about 3.5 million people lived there
width=100 and height = 200 are the sizes
order 4520943 has 3 items at 12.99 each
the word token has 5 letters and password has 8
number 4000123456789010 is on the card
ann.lee42@mail.example.org wrote 2 letters
version=3 count: 17 total = 20
passwords of 12 letters or more are best
CC BY-NC 4.0. and some more words
words like idiot42 or b2b are no names
the login has password={purple-monkey-dishwasher} in it
set password = {OpenSesameNow} and go on
my password: {letmein} works again
password="{quiet-river-stone}" for the door
PASSWORD={swordfish} was sent
then secret={blue_table_lamp} is old
secret = "{MyDogHasFleas}" here
client secret: {winter-garden-gate} end
token={abcdefghijklmnop} for the call
token = "{QwErTyUiOpAsDf}" and some words
api_key={kjhgfdsaqwertz} of the entry
key: {zxcvbn-asdfgh} was found
the password is required for all users
a secret garden behind the old house
the key to the door is under the mat
she gave him a token of her love
note: this is the last part of the text
he said: we go home now
color=red and size = large are the settings
the answer is: nobody knows
name: value pairs are read from the file
keys and tokens are words like any other
forgot your password? ask the office for help
the main key: work hard and rest well
they walked along 4539578763621486 the river bank.
No one, 8203711946250317 saw them. Then it was late
and so on 1029384756102938 until the end of it.
| name, | 5647382910564738 | place | other |
1234509876123450!! WHAT!! A!! DAY!! THIS!! WAS!!
Words### here$$$ 7316!! and&&& there%%% 77 !!!
call us at +1 (212) 555-0187 every day. Bye
Der Weg ist 6011000990139424 schön und é così
unhappily token = "{5d41402abc4b2a76b9719d911017c592ae3f}" they went
Lastly### token = "{c4ca4238a0b923820dcc509a6f75849b12ef}" and more.
Everywhere it was. token = "{3e7d0291b8476c5fa09d8b1e6c2f7a4530d9e8b1}"
the river. token = "{0fa41c7be29d5836c7e1b40a9d2f8e6357c1a0b9}" It. Thereafter the others
Notwithstanding all of it token = "{b81e07d3f6a92c45e0b7d1f8c3a6954e27f0d8c1}" ended. So
in the house. By 7730194628503917 and on it. The
De 3381940275610842 la casa, el perro y
across the lake. Whole 0518273946501827 at the end of
el camino 6020-555-0199%%% walking%%% the&&& considerations&&& altogether&&&
4400 1827 3645 0912 lichen. Schon. Entwicklungen weiter schön
por la. Entonces. Osó canciones, ra con bob.77@example.org
call 555-0142%%% something%%% the&&& understanding&&& whatever&&&
"""
LABELS = ("other", "begin", "inside")
SIZE = 4096


def names_secret(text: str) -> bool:
    """Whether a word for secrets is in the text."""
    low = text.lower()
    return any(name in low for name in NAMES)


def shape(word: str) -> str:
    """The word with letters as a or A and digits as 9, runs made short."""
    return re.sub(r"(.)\1+", r"\1+", re.sub(r"[0-9]", "9", re.sub(r"[^\W\d_]", lambda m: "A" if m[0].isupper() else "a", word[:80])))


@lru_cache(50_000)
def traits(word: str) -> tuple[str, ...]:
    """What the tagger sees of one word."""
    name = re.match(r"[\"']?([^\W\d_][\w-]*?)[\"']?[=:]", word)
    body = re.split(r"[=:]", word, maxsplit=1)[-1].strip("\"'.,;!#$%&*|")
    digits = sum(map(str.isdigit, body))
    mixed = 0 < digits < len(body) and body.isascii() and body.replace("-", "").replace("_", "").replace(".", "").isalnum()
    hint = re.sub(r"\W", "", (name[1] if name else word).lower())[:20]
    return (
        f"shape {shape(word)[:12]}", f"hint {hint if not DIGIT.search(hint) else '9'}", f"named {bool(name)}",
        f"length {min(len(body), 40) // 6}", f"mixed {mixed} {min(len(body), 40) // 8}", f"equals {word in ('=', ':')}",
        f"names {names_secret(word[:80])} {bool(name)}")


def features(words: list[str]) -> np.ndarray:
    """Hashed traits of each word and its two neighbours on either side: one row of places a word."""
    known = [traits(w) for w in words]
    none = ("edge",) * 7
    padded = [none, none, *known, none, none]
    return np.array([[_place(f"{k} {t}") for k in range(5) for t in padded[i + k]] for i in range(len(words))], np.int32).reshape(-1, 35)


@lru_cache(200_000)
def _place(trait: str) -> int:
    import xxhash

    return xxhash.xxh32_intdigest(trait) % SIZE


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Linear-chain conditional random field."""

    def __init__(self, lines: list[tuple[list[str], list[int]]], steps: int = 150, penalty: float = 0.02):
        self.word, self.move = np.zeros((SIZE, len(LABELS))), np.zeros((len(LABELS), len(LABELS)))
        data = [(features(words), np.array(labels)) for words, labels in lines]
        for _ in range(steps):
            word, move = -penalty * self.word, -penalty * self.move
            for x, y in data:
                one, two = self._expected(self.word[x].sum(axis=1))
                np.add.at(word, x, (np.eye(len(LABELS))[y] - one)[:, None, :])
                move -= two
                np.add.at(move, (y[:-1], y[1:]), 1)
            self.word += 0.05 * word
            self.move += 0.05 * move

    def _expected(self, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chances of each label at each word, and summed chances of each move."""
        ahead, back = score.copy(), np.zeros_like(score)
        for i in range(1, len(score)):
            ahead[i] += _logsum(ahead[i - 1][:, None] + self.move, 0)
        for i in range(len(score) - 2, -1, -1):
            back[i] = _logsum(self.move + score[i + 1] + back[i + 1], 1)
        total = _logsum(ahead[-1], 0)
        pairs = ahead[:-1, :, None] + self.move + (score[1:] + back[1:])[:, None, :] - total
        return np.exp(ahead + back - total), np.exp(pairs).sum(axis=0)

    def decode(self, stretches: list[list[str]]) -> list[np.ndarray]:
        """Best labels of each stretch; stretches of like length run side by side."""
        out: list[np.ndarray] = [np.empty(0, int)] * len(stretches)
        order = sorted(range(len(stretches)), key=lambda k: len(stretches[k]))
        for at in range(0, len(order), 256):
            part = order[at : at + 256]
            size = np.array([len(stretches[k]) for k in part])
            score = np.zeros((len(part), size.max(), len(LABELS)))
            for row, k in enumerate(part):
                score[row, : size[row]] = self.word[features(stretches[k])].sum(axis=1)
            best, came = score[:, 0], np.zeros(score.shape, np.int8)
            for i in range(1, size.max()):
                ways = best[:, :, None] + self.move
                live = (i < size)[:, None]
                came[:, i] = np.where(live, ways.argmax(axis=1), np.arange(len(LABELS)))
                best = np.where(live, ways.max(axis=1) + score[:, i], best)
            path = np.zeros(score.shape[:2], int)
            path[:, -1] = best.argmax(axis=1)
            for i in range(size.max() - 1, 0, -1):
                path[:, i - 1] = came[np.arange(len(part)), i, path[:, i]]
            for row, k in enumerate(part):
                out[k] = path[row, : size[row]]
        return out


def labelled_lines(table: str = LABELLED) -> list[tuple[list[str], list[int]]]:
    """Words and labels of lines whose secrets stand in braces."""
    lines = []
    for line in table.strip().splitlines():
        words = line.split()
        lines.append(([re.sub(r"[{}]", "", w) for w in words], [int("{" in w) + 2 * int("{" not in w and "}" in w) for w in words]))
    return lines


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, place of the kind in KINDS, and end of each match of the fixed patterns."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in MAIL_NAME:
            start -= 1
        host = MAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            last = host.end()
            found.append((start, 0, last))
        at = text.find("@", max(at + 1, last))
    if not DIGIT.search(text):
        return found
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() > 11:
            digits = re.sub("[ -]", "", m[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return found


def stretches(text: str, around: int = 4) -> list[list[re.Match]]:
    """Words that hold a sign of a secret, as runs that reach ``around`` words to both sides."""
    named = names_secret(text)
    if not named and not MARK.search(text):
        return []
    words = list(WORD.finditer(text))
    runs: list[list[re.Match]] = []
    until = 0
    for at in (k for k, m in enumerate(words) if MARK.search(m[0]) or named and names_secret(m[0])):
        if not runs or at - around > until:
            until = max(at - around, 0)
            runs.append([])
        runs[-1] += words[until : at + around + 1]
        until = min(at + around + 1, len(words))
    return runs


def find_spans(texts: list[str | None], tagger: Tagger) -> list[list[tuple[int, int, int]]]:
    """Spans of all kinds in each text, by start and kind."""
    found = [fixed_spans(t or "") for t in texts]
    near = [(k, run) for k, t in enumerate(texts) for run in stretches(t or "")]
    for (k, run), labels in zip(near, tagger.decode([[m[0] for m in run] for _, run in near]), strict=True):
        taken = {(s, e) for s, _, e in found[k]}
        for m, label in zip(run, labels, strict=True):
            value = re.search(r"[^=:\"'\s][^=:\"'\s]*[0-9A-Za-z]", m[0][(max(m[0].find("="), m[0].find(":")) + 1):]) if label else None
            if value:
                start = m.end() - len(m[0][(max(m[0].find("="), m[0].find(":")) + 1):]) + value.start()
                span = (start, start + len(value[0]))
                if not any(s < span[1] and span[0] < e for s, e in taken):
                    found[k].append((span[0], 4, span[1]))
    return [sorted(f) for f in found]


def with_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans``: an array of ``start``, ``kind`` and ``end`` for each find, by start and then kind as in KINDS.

    Places count code points, the end is exclusive.  Null texts count as empty.
    A column already named ``spans`` is replaced.
    """
    tagger = Tagger(labelled_lines())

    @F.pandas_udf("array<struct<start:int,kind:string,end:int>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": s, "kind": KINDS[k], "end": e} for s, k, e in spans]
                          for spans in find_spans(list(texts), tagger)], dtype=object)

    return docs.withColumn("spans", found(text))
