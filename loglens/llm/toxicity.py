"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term the machine learns a short vector for each, whose products
score pairs of terms: an insult beside a mention of a group can count for more than both
alone. Terms are a text's words and their beginnings, which catch inflected and compound
forms; they are hashed, so no vocabulary is kept, and count once a text.

The machine is fitted on a bounded sample of labelled rows (`training_rows` whole texts)
and travels with the scoring tasks, which read every text once and shuffle nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_ROWS = 8_000
#: Hashed terms that the machine keeps: those most strongly tied to the label, either way.
KEPT_TERMS = 1024
MIN_TERM_ROWS = 3
#: Least distance of a kept term's toxic rows from their expected number, in standard deviations.
MIN_STRENGTH = 3.0
#: Lengths of the word beginnings that are terms too.
STEMS = (4, 5, 6)
FACTORS = 4
EPOCHS = 150
#: L2 penalty and step size for a term's weight and, smaller, for its vector.
PENALTY = np.array([3e-4, *[1e-3] * FACTORS])
LEARNING_RATE = np.array([0.1, *[0.01] * FACTORS])
THRESHOLD = 0.3
#: Words whose hashes are remembered at once, to bound memory.
REMEMBERED_WORDS = 100_000

_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Bias, hashes of the kept terms in ascending order, and their weights and vectors."""

    bias: float
    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray


def training_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """(text, toxic) of at most `rows` labelled documents, those with the smallest hash of their id.

    A document labelled more than once is toxic if any of its labels says so; null labels count nowhere.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = docs.select("doc_id").join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def fit(sample: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of (text, toxic) rows. With one class or no rows the score is that class's smoothed share."""
    terms, label, hashes = [], [], _Hashes()
    for text, toxic in sample.toLocalIterator():
        terms.append(np.unique(np.fromiter(chain.from_iterable(map(hashes.__getitem__, set(_words(text)))), np.uint32)))
        label.append(float(toxic > 0))
    y = np.array(label)
    prior = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 4.5)))
    if not 0 < y.sum() < len(y):
        return ToxicityModel(prior, np.empty(0, np.uint32), np.empty(0), np.empty((0, FACTORS)))
    kept = _informative(terms, y)
    row = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    flat = np.concatenate(terms)
    at = np.searchsorted(kept, flat).clip(0, max(len(kept) - 1, 0))
    held = kept[at] == flat if len(kept) else np.zeros(len(flat), bool)
    return ToxicityModel(*_descend(row[held], at[held], y, prior, kept))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Score from 0 to 1 of a text column, higher for likelier toxic; a null or empty text gets the score of no terms."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        places = _Places(model.terms)
        for texts in batches:
            yield pd.Series([_score(model, places, text) for text in texts], dtype="float64")

    return score(text)


def _words(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


class _Hashes(dict):
    """Hashes of a word's terms, remembered up to a bound."""

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        stems = [f"{word[:n]}-" for n in STEMS if len(word) > n]
        found = self[word] = tuple(crc32(term.encode("utf-8", "replace")) for term in (word, *stems))
        return found


def _informative(terms: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    """Hashes of the terms whose rows differ most from the average in how many are toxic."""
    names, place, rows = np.unique(np.concatenate(terms), return_inverse=True, return_counts=True)
    toxic = np.bincount(place, np.repeat(y, [len(t) for t in terms]), len(names))
    rate = y.mean()
    strength = np.abs(toxic - rows * rate) / np.sqrt(rows * rate * (1 - rate))
    strength[rows < MIN_TERM_ROWS] = -1
    best = np.argsort(-strength, kind="stable")[:KEPT_TERMS]
    return np.sort(names[best[strength[best] >= MIN_STRENGTH]])


def _descend(row: np.ndarray, term: np.ndarray, y: np.ndarray, prior: float, kept: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Full-batch Adam on the logistic loss with an L2 penalty; columns of `theta` are the weight and the vector."""
    n, m = len(y), len(kept)
    theta = np.hstack([np.zeros((m, 1)), np.random.default_rng(7).normal(0, 0.01, (m, FACTORS))])
    bias, first, second = prior, np.zeros((m + 1, FACTORS + 1)), np.zeros((m + 1, FACTORS + 1))
    sums = lambda where, values, size: np.bincount(where, values, size)
    for step in range(1, EPOCHS + 1):
        own = theta[term]
        total = np.stack([sums(row, own[:, k], n) for k in range(FACTORS + 1)], axis=1)
        squares = sums(row, (own[:, 1:] ** 2).sum(axis=1), n)
        z = bias + total[:, 0] + 0.5 * ((total[:, 1:] ** 2).sum(axis=1) - squares)
        error = (1 / (1 + np.exp(-z.clip(-30, 30))) - y) / n
        slope = np.empty((m + 1, FACTORS + 1))
        slope[:m, 0] = sums(term, error[row], m)
        for k in range(1, FACTORS + 1):
            slope[:m, k] = sums(term, error[row] * (total[row, k] - own[:, k]), m)
        slope[:m] += PENALTY * theta
        slope[m] = error.sum()
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        move = LEARNING_RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
        theta -= move[:m]
        bias -= move[m, 0]
    return float(bias), kept, theta[:, 0], theta[:, 1:]


class _Places(_Hashes):
    """Places of a word's terms among the kept ones."""

    def __init__(self, terms: np.ndarray):
        super().__init__()
        self.known = {int(h): i for i, h in enumerate(terms)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = self[word] = tuple(self.known[h] for h in super().__missing__(word) if h in self.known)
        return found


def _score(model: ToxicityModel, places: _Places, text: str | None) -> float:
    at = np.array(sorted(set(chain.from_iterable(map(places.__getitem__, _words(text))))), np.int64)
    vectors = model.vectors[at]
    z = model.bias + model.weights[at].sum() + 0.5 * float((vectors.sum(axis=0) ** 2 - (vectors**2).sum(axis=0)).sum())
    return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))
