"""Language identification by word-first backoff.

A word that training text holds in some language is scored by its log frequency in each
language. Any other word falls back to its character n-grams, the longest length of which
at least one is known, down to single characters.

The model is fitted on a bounded sample of labelled rows (`rows_per_language` whole texts
a language, the ones with the smallest hash of their id), so it is small enough to travel
with the scoring tasks; scoring is one map over the documents without a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Label of a text without any letter.
UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 500
LONGEST_GRAM = 4
#: Words seen less often than this in the sample are left to the n-grams.
MIN_WORD_COUNT = 2
#: A task forgets the words it has looked up beyond this many, to bound its memory.
REMEMBERED_WORDS = 500_000

_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and for each known word or n-gram a row of log frequencies by language."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    log_frequency: np.ndarray


def training_sample(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> DataFrame:
    """(lang, text) of at most `rows_per_language` documents a language; rows without either are left out."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang")
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.withColumn("rank", F.row_number().over(by_hash)).where(F.col("rank") <= rows_per_language)
    # The chosen ids are few by construction, so they go to the texts and not the other way round.
    return docs.select("doc_id", "lang", "text").join(F.broadcast(chosen.select("doc_id", "lang")), ["doc_id", "lang"]).select("lang", "text")


def fit(sample: DataFrame) -> LanguageModel:
    """Fit on a bounded sample of (lang, text) rows; without rows the model knows no language."""
    words = sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, word, n in words.groupBy("lang", "word").count().toLocalIterator():
        counts[lang][word] = n
    languages = sorted(counts)
    tables = [_by_name([counts[lang] for lang in languages], MIN_WORD_COUNT)]
    for length in range(1, LONGEST_GRAM + 1):
        tables.append(_by_name([_gram_counts(counts[lang], length) for lang in languages], 1))
    words, *grams = (names for names, _ in tables)
    return LanguageModel(
        languages,
        {name: i for i, name in enumerate(words)},
        {name: len(words) + i for i, name in enumerate(chain.from_iterable(grams))},
        np.vstack([_log_frequencies(table) for _, table in tables]),
    )


def predicted_language(model: LanguageModel, text: Column) -> Column:
    """Struct (lang_pred, score) of a text column.

    score is the posterior of the predicted language under equal priors. A null text, an
    empty one and one without letters are `und` with score 0, as is everything if the
    model knows no language. Equal scores go to the first language in sorted order.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        rows = _Rows(model)
        for texts in batches:
            yield pd.DataFrame([_predict(model, rows, text) for text in texts], columns=["lang_pred", "score"])

    return predict(text)


def _gram_counts(words: Counter, length: int) -> Counter:
    """Occurrences of each n-gram of one length in words padded by a space on both sides."""
    found: Counter = Counter()
    for word, n in words.items():
        padded = f" {word} "
        for i in range(len(padded) - length + 1):
            found[padded[i : i + length]] += n
    return found


def _by_name(counts: list[dict[str, int]], least: int) -> tuple[list[str], np.ndarray]:
    """Names counted at least `least` times over all languages, and their counts with a column for each language."""
    total = sum(map(Counter, counts), Counter())
    names = [name for name, n in total.items() if n >= least]
    return names, np.array([[c.get(name, 0) for c in counts] for name in names], float).reshape(len(names), len(counts))


def _log_frequencies(counts: np.ndarray) -> np.ndarray:
    """Log of each name's share of its language, with half a count added so that none is zero."""
    return np.log((counts + 0.5) / (counts + 0.5).sum(axis=0)) if len(counts) else counts


class _Rows(dict):
    """Table rows that score a word: its own, or those of its longest known n-grams."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> tuple[int, ...]:
        if (own := self.model.words.get(word)) is not None:
            found: tuple[int, ...] = (own,)
        else:
            padded, grams, found = f" {word} ", self.model.grams, ()
            for n in range(LONGEST_GRAM, 0, -1):
                if found := tuple(grams[g] for i in range(len(padded) - n + 1) if (g := padded[i : i + n]) in grams):
                    break
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found
        return found


def _predict(model: LanguageModel, rows: _Rows, text: str | None) -> tuple[str, float]:
    words = _WORD.findall(text.lower()) if text else []
    if not model.languages or not any(c.isalpha() for word in words for c in word):
        return UNDETERMINED, 0.0
    used = np.fromiter(chain.from_iterable(map(rows.__getitem__, words)), np.int64)
    total = model.log_frequency[used].sum(axis=0)
    share = np.exp(total - total.max())
    best = int(total.argmax())
    return model.languages[best], float(share[best] / share.sum())
