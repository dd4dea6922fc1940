"""Quality classifier: a generalised additive model with pairwise interactions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.llm.batches import limit_batches
from casebook.llm.quality_rules import STOP_WORDS

#: Labelled documents that a model is fitted on at most.
TRAINING_ROWS = 20_000
_STOP_WORDS = frozenset(word.encode() for word in STOP_WORDS)
_ASCII = {
    name: np.isin(np.arange(256), np.frombuffer(chars, np.uint8))
    for name, chars in {
        "symbols": b"#*$%&|<>@^~_{}[]\\=+",
        "digits": b"0123456789",
        "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "punctuation": b".,;:!?",
    }.items()
}
FEATURES = (
    "words", "word_length", "symbols", "digits", "capitals", "punctuation",
    "distinct_words", "distinct_windows", "distinct_lines", "words_per_line", "stop_words",
)


def text_features(text: str | None) -> list[float]:
    """Length, character shares and repetition of one text, in the order of ``FEATURES``; null is empty."""
    raw = (text or "").encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n, chars = max(1, len(words)), max(1, len(raw))
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    windows = max(1, len(words) - 2)
    return [
        float(np.log1p(len(words))),
        sum(map(len, words)) / n,
        *(counts[marked].sum() / chars for marked in _ASCII.values()),
        len(set(words)) / n,
        len(set(zip(words, words[1:], words[2:]))) / windows,
        len(set(lines)) / max(1, len(lines)),
        len(words) / max(1, len(lines)),
        sum(map(_STOP_WORDS.__contains__, words)) / n,
    ]


@dataclass
class AdditiveModel:
    """Lookup tables: one value per bin of each feature, and one per pair of coarse bins of chosen pairs."""

    edges: list[np.ndarray]
    intercept: float
    tables: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``features``."""
        return 1 / (1 + np.exp(-self.margin(self.bins(features))))

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, features[:, k], side="right") for k, e in enumerate(self.edges)])

    def margin(self, bins: np.ndarray) -> np.ndarray:
        total = self.intercept + self.tables[np.arange(len(bins))[:, None], bins].sum(axis=0)
        for (i, j), table in self.pairs.items():
            total = total + table[bins[i] // COARSE, bins[j] // COARSE]
        return total


BINS = 32
#: Neighbouring bins that a pair's table treats as one.
COARSE = 4


def fit_additive(
    features: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.1, n_pairs: int = 4
) -> AdditiveModel:
    """Boost shallow trees, one feature after another in turn, then the pairs that explain most of the rest.

    Without rows the model scores 0.5; with one label only it keeps to that label.
    """
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in features.T] if len(labels) else []
    edges = edges or [np.empty(0)] * features.shape[1]
    prior = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    model = AdditiveModel(edges, float(prior), np.zeros((features.shape[1], BINS)))
    if not len(labels):
        return model
    bins = model.bins(features)
    margin = model.margin(bins)
    for _ in range(rounds):
        for k, own in enumerate(bins):
            step = rate * _tree(*_sums(own, BINS, margin, labels), depth=2)
            model.tables[k] += step
            margin += step[own]
    cells = {(i, j): bins[i] // COARSE * (BINS // COARSE) + bins[j] // COARSE for i, j in combinations(range(len(bins)), 2)}
    gain = {pair: _gain(*_sums(cell, (BINS // COARSE) ** 2, margin, labels)).sum() for pair, cell in cells.items()}
    chosen = sorted(gain, key=gain.get, reverse=True)[:n_pairs]
    model.pairs = {pair: np.zeros((BINS // COARSE,) * 2) for pair in chosen}
    for _ in range(rounds):
        for pair in chosen:
            sums = (s.reshape(BINS // COARSE, -1) for s in _sums(cells[pair], (BINS // COARSE) ** 2, margin, labels))
            step = rate * _pair_tree(*sums)
            model.pairs[pair] += step
            margin += step.ravel()[cells[pair]]
    return model


def _sums(cell: np.ndarray, n: int, margin: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    chance = 1 / (1 + np.exp(-margin))
    return np.bincount(cell, labels - chance, n), np.bincount(cell, chance * (1 - chance), n)


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient**2 / (weight + 1)


def _cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """The gain of the best cut of ordered bins, and the number of bins left of it."""
    g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    gains = _gain(g, w) + _gain(gradient.sum() - g, weight.sum() - w)
    return (float(gains.max()), int(gains.argmax()) + 1) if len(gains) else (0.0, 0)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """The values of a tree that cuts ordered bins up to ``depth`` times in a row."""
    _, at = _cut(gradient, weight)
    if not depth or not at:
        return np.full(len(gradient), gradient.sum() / (weight.sum() + 1))
    return np.concatenate([_tree(gradient[:at], weight[:at], depth - 1), _tree(gradient[at:], weight[at:], depth - 1)])


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Cut one feature of a pair, then the other one in each half."""
    if _cut(gradient.sum(axis=0), weight.sum(axis=0)) > _cut(gradient.sum(axis=1), weight.sum(axis=1)):
        return _pair_tree_by_row(gradient.T, weight.T).T
    return _pair_tree_by_row(gradient, weight)


def _pair_tree_by_row(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    _, at = _cut(gradient.sum(axis=1), weight.sum(axis=1))
    halves = [(gradient[:at], weight[:at]), (gradient[at:], weight[at:])]
    return np.concatenate(
        [np.broadcast_to(_tree(g.sum(axis=0), w.sum(axis=0), depth=1), g.shape) for g, w in halves]
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    training_rows: int = TRAINING_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> AdditiveModel:
    """Fit the model on at most ``training_rows`` labelled documents, taken by the hash of their id.

    ``labels`` holds the ids that may be learned from.  Null ids and labels are
    left out; of repeated ones the smallest label and features count.
    """
    limit_batches(docs.sparkSession)
    chosen = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(id_col)
        .agg(F.min(label_col).cast("double").alias("label"))
        .orderBy(F.xxhash64(id_col), id_col)
        .limit(training_rows)
    )

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts], dtype=object)

    rows = (
        docs.select(F.col(id_col), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen), id_col)
        .select(id_col, "label", measured("text").alias("features"))
        .groupBy(id_col)
        .agg(F.min("label").alias("label"), F.min("features").alias("features"))
        .orderBy(id_col)
        .select("label", "features")
        .collect()
    )
    features = np.array([r["features"] for r in rows]).reshape(len(rows), len(FEATURES))
    return fit_additive(features, np.array([r["label"] for r in rows]))


def quality_score(model: AdditiveModel, text: Column) -> Column:
    """The model's probability that a text is good; a null text scores as an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        features: Sequence[list[float]] = [text_features(t) for t in texts]
        return pd.Series(model.score(np.array(features).reshape(len(features), len(FEATURES))))

    return score(text)
