"""Language of whole texts: the family first, then the language within it.

Texts become normalised counts of letter trigrams.  Linear support vector
machines tell the language families apart, one for each pair of families; a
second set, one for each pair of languages of one family, then separates the
close relatives.  Both are fitted on a bounded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Branches of widespread languages, by ISO 639-1 code; others stand alone.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "pl", "cs", "uk", "bg", "sk", "sr", "hr"),
}
UNKNOWN = "und"
BINS = 4096
SLICE = 1 << 20

# Bytes of UTF-8 as trigrams see them: letters, and one mark for all else in ASCII.
LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.int64)


def trigrams(text: str) -> np.ndarray:
    """Square roots of hashed trigram counts, scaled to length one."""
    codes = np.frombuffer(f" {text} ".lower().encode(), np.uint8)
    counts = np.zeros(BINS)
    for at in range(0, len(codes) - 2, SLICE):
        part = LETTERS[codes[at : at + SLICE + 2]]
        hashed = part[:-2] * 961 + part[1:-1] * 31 + part[2:] * 1543
        counts += np.bincount((hashed ^ hashed >> 7)[(part[:-2] != 32) | (part[1:-1] != 32)] % BINS, minlength=BINS)
    return np.sqrt(counts / max(counts.sum(), 1)).astype(np.float32)


def support_vectors(x: np.ndarray, sign: np.ndarray, cost: float = 10.0, steps: int = 300) -> np.ndarray:
    """Weights, the last one for the constant, of a linear machine with squared hinge loss.

    Accelerated gradient steps; the classes weigh the same whatever their sizes.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    weight = cost / np.where(sign > 0, max((sign > 0).sum(), 1), max((sign < 0).sum(), 1))
    weight, sign = weight.astype(x.dtype), sign.astype(x.dtype)
    step = x.dtype.type(1 / (1 + 2 * (weight * (x * x).sum(axis=1)).sum()))
    w = ahead = np.zeros(x.shape[1], x.dtype)
    for k in range(steps):
        short = np.maximum(0, 1 - sign * (x @ ahead))
        new = ahead - step * (ahead * x.dtype.type(1e-3) - 2 * (weight * sign * short) @ x)
        w, ahead = new, new + x.dtype.type(k / (k + 3)) * (new - w)
    return w


@dataclass
class Machines:
    """One-versus-one machines of some classes."""

    classes: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, names: np.ndarray) -> Machines:
        classes = sorted(set(names))
        pairs = list(combinations(range(len(classes)), 2))
        weights = np.zeros((len(pairs), x.shape[1] + 1))
        for row, (a, b) in enumerate(pairs):
            own = np.isin(names, [classes[a], classes[b]])
            weights[row] = support_vectors(x[own], np.where(names[own] == classes[a], 1.0, -1.0))
        return cls(classes, pairs, weights)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of the best class of each row, and how likely it beats its closest rival."""
        margins = x @ self.weights[:, :-1].T + self.weights[:, -1]
        wins = np.ones((len(x), len(self.classes), len(self.classes)))
        for row, (a, b) in enumerate(self.pairs):
            wins[:, a, b] = 1 / (1 + np.exp(-np.clip(4 * margins[:, row], -50, 50)))
            wins[:, b, a] = 1 - wins[:, a, b]
        best = wins.sum(axis=2).argmax(axis=1)
        return best, wins[np.arange(len(x)), best].min(axis=1)


@dataclass
class LanguageModel:
    """The family machines, and those of the languages of each family."""

    families: Machines
    languages: dict[str, Machines]

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        x = np.array([trigrams(t) for t in texts], np.float32).reshape(-1, BINS)
        family, score = self.families.predict(x)
        names = np.full(len(texts), UNKNOWN, object)
        for k in set(family):
            machines, rows = self.languages[self.families.classes[k]], np.flatnonzero(family == k)
            best, sure = machines.predict(x[rows])
            names[rows] = np.array(machines.classes, object)[best]
            score[rows] *= sure
        return list(names), score


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def fit_languages(docs: DataFrame, sample: int = 300, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """Fit on about ``sample`` texts of each language, chosen by a hash of the key.

    Rows without language or without a letter are left out; None if no row is
    left.
    """
    docs = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {row[lang]: row["count"] for row in docs.groupBy(lang).count().collect()}
    if not counts:
        return None
    share = F.create_map(*(F.lit(v) for k, n in counts.items() for v in (k, min(1.0, sample / n))))
    chosen = docs.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 20)) < share[F.col(lang)] * (1 << 20))

    @F.pandas_udf("binary")
    def profile(texts: pd.Series) -> pd.Series:
        return pd.Series([trigrams(t).tobytes() if has_letter(t) else None for t in texts], dtype=object)

    rows = [r for r in chosen.select(lang, profile(text).alias("profile")).collect() if r.profile is not None]
    if not rows:
        return None
    x = np.array([np.frombuffer(r.profile, np.float32) for r in rows])
    names = np.array([r[lang] for r in rows], object)
    family_of = {code: family for family, codes in FAMILIES.items() for code in codes}
    families = np.array([family_of.get(n, n) for n in names], object)
    return LanguageModel(Machines.fit(x, families), {f: Machines.fit(x[families == f], names[families == f]) for f in set(families)})


def predict_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row.

    Null texts and texts without a letter get ``und`` and score 0, as do all
    texts if there is no model.  Columns already named so are replaced.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=texts.index)
        known = [k for k, t in enumerate(texts) if model and has_letter(t)]
        for at in range(0, len(known), 512):
            rows = known[at : at + 512]
            names, scores = model.predict([texts.iloc[k] for k in rows])
            out.iloc[rows, 0], out.iloc[rows, 1] = names, scores
        return out

    kept = [F.col(c) for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, predicted(text).alias("_predicted")).select(*kept, "_predicted.lang_pred", "_predicted.score")
