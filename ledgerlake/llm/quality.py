"""A quality classifier: gradient-boosted trees over statistics of a text.

Features are put into histogram bins once; each tree then needs only sums per
bin.  Trees are full binary trees, stored as arrays, so that a batch of
documents walks down all of them with a few numpy operations per level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.labelled import training_sample

FEATURES = ["characters", "words", "word_length", "distinct_words", "repeated_words", "upper", "digits", "symbols",
            "sentence_ends", "bars", "blanks", "lines", "line_length", "distinct_lines", "short_lines", "beyond_ascii"]


def _class(characters: str) -> np.ndarray:
    marks = np.zeros(256)
    marks[list(characters.encode())] = 1
    return marks


ASCII = bytes(range(33, 127)).decode()
# Shares of bytes by kind, in the order of SHARES below.
SHARES = np.stack([
    _class("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _class("0123456789"),
    _class("".join(c for c in ASCII if not c.isalnum() and c not in ".,;:'\"-()")),
    _class(".!?"), _class("|"), _class(" \t\n\r"), np.repeat([0.0, 1.0], 128)], axis=1)


def features(text: str | None) -> list[float]:
    """The statistics named in FEATURES; zeros for a null or empty text."""
    text = text or ""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    if not len(data):
        return [0.0] * len(FEATURES)
    upper, digits, symbols, ends, bars, blanks, high = np.bincount(data, minlength=256) @ SHARES / len(data)
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    return [np.log1p(len(text)), np.log1p(len(words)), (len(text) - len(words)) / n, len(set(words)) / n,
            sum(map(eq, words, words[1:])) / n, upper, digits, symbols, ends, bars, blanks, np.log1p(len(lines)),
            len(text) / len(lines), len(set(lines)) / len(lines),
            sum(len(x) < 20 for x in lines) / len(lines), high]


@dataclass
class BoostedTrees:
    """Full binary trees as arrays: row t holds tree t, with the children of node i at 2i+1 and 2i+2."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of features."""
        inner = self.feature.shape[1]
        trees, rows = np.arange(len(self.feature)), np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(trees)), dtype=np.int64)
        for _ in range((inner + 1).bit_length() - 1):
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.threshold[trees, node])
        total = self.base + self.leaf[trees, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15,
              smoothing: float = 5.0) -> BoostedTrees:
    """Fit boosted trees to 0/1 labels; with no rows, every prediction is a half."""
    rows, width = x.shape
    mean = (y.sum() + 0.5) / (rows + 1)
    base = float(np.log(mean / (1 - mean)))
    inner = 2 ** depth - 1
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if not rows:
        return BoostedTrees(base, feature, threshold, leaf)
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(cut, c) for cut, c in zip(cuts, x.T)], axis=1)
    places = binned + np.arange(width) * bins
    total = np.full(rows, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(rows, dtype=np.int64)
        for level in range(depth):
            nodes, first = 2 ** level, 2 ** level - 1
            at = ((node - first)[:, None] * (width * bins) + places).ravel()
            sums = [np.bincount(at, np.repeat(w, width), nodes * width * bins).reshape(nodes, width, bins)
                    for w in (slope, bend)]
            left = [s.cumsum(axis=2) for s in sums]
            whole = [s[:, :, -1:] for s in left]
            value = lambda g, h: g ** 2 / (h + smoothing)
            gain = value(*left) + value(*(w - s for w, s in zip(whole, left))) - value(*whole)
            best = gain.reshape(nodes, -1).argmax(axis=1)
            for k, (f, b) in enumerate(zip(best // bins, best % bins)):
                if gain[k, f, b] > 1e-6 and b < len(cuts[f]):
                    feature[t, first + k], threshold[t, first + k] = f, cuts[f][b]
            node = 2 * node + 1 + (x[np.arange(rows), feature[t, node]] > threshold[t, node])
        node -= inner
        leaf[t] = rate * np.bincount(node, slope, inner + 1) / (np.bincount(node, bend, inner + 1) + smoothing)
        total += leaf[t, node]
    return BoostedTrees(base, feature, threshold, leaf)


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> BoostedTrees:
    """Fit trees to at most ``max_rows`` documents with a ``quality`` label.

    Spark computes the features; only those numbers reach the driver.
    """
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts])

    rows = training_sample(docs, labels, "quality", max_rows).select(of("text").alias("x"), "label").collect()
    x = np.array([r["x"] for r in rows], dtype=float).reshape(-1, len(FEATURES))
    return fit_trees(x, np.array([r["label"] for r in rows], dtype=float))


def score_quality(docs: DataFrame, model: BoostedTrees, column: str = "quality_score") -> DataFrame:
    """``docs`` with a score from 0 to 1 in ``column``; a null text scores like an empty one."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.array([features(t) for t in texts], dtype=float).reshape(-1, len(FEATURES))
            yield pd.Series(np.concatenate([model.predict(x[i:i + 1000]) for i in range(0, len(x), 1000)] or [[]]))

    return docs.withColumn(column, score(docs["text"].cast("string")))
