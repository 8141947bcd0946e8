"""Toxicity scores from class-conditional Kneser-Ney models.

Words are spelled out as characters. Each class, toxic and ordinary, has its
own counts of character n-grams; what either has not seen often enough backs
off to shared continuation counts, so a rare or inflected expression is judged
by the stems it has in common with known ones. A text's score compares its two
log-likelihoods, normalised by length, over the whole text and over its most
toxic run of words; a logistic curve makes that a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.llm.calibration import Calibration, fit_calibration
from riskledger.llm.common import id_bucket, labelled_sample, read_table, ship_package

ORDER = 4
DISCOUNT = 0.75
WINDOW_WORDS = 10
SAMPLE_PER_CLASS = 3000
THRESHOLD = 0.3
WORD_CACHE = 500_000
START, END = "\x02", "\x03"
SYMBOLS = 0x110000


class _Level:
    """Counts of n-grams with the total and the number of followers of each context."""

    def __init__(self, grams: Counter):
        self.grams, self.total, self.kinds = grams, Counter(), Counter()
        for gram, n in grams.items():
            self.total[gram[:-1]] += n
            self.kinds[gram[:-1]] += 1

    def smooth(self, gram: str, lower: float) -> float:
        total = self.total.get(gram[:-1], 0)
        if not total:
            return lower
        return (max(self.grams.get(gram, 0) - DISCOUNT, 0) + DISCOUNT * self.kinds[gram[:-1]] * lower) / total


def _grams(words: Counter) -> Counter:
    out: Counter = Counter()
    for word, n in words.items():
        spelled = f"{START}{word}{END}"
        for i in range(1, len(spelled)):
            out[spelled[max(0, i + 1 - ORDER):i + 1]] += n
    return out


class KneserNeyPair:
    """Log-likelihood ratio of words under the toxic and the ordinary model."""

    def __init__(self, toxic: Counter, ordinary: Counter):
        grams = [_grams(toxic), _grams(ordinary)]
        self.classes = [_Level(g) for g in grams]
        # continuation counts: in how many longer n-grams, of either class, a shorter one ends
        seen, self.shared = set(grams[0]) | set(grams[1]), {}
        for length in range(ORDER - 1, 0, -1):
            ends = Counter(g[1:] for g in seen if len(g) == length + 1)
            ends.update(g for g in seen if len(g) == length and g[0] == START)
            self.shared[length] = _Level(ends)
            seen = set(ends) | {g for g in seen if len(g) <= length}
        self.ratios: dict[str, float] = {}
        self.words: dict[str, float] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"words": {}}

    def _backoff(self, gram: str) -> float:
        if not gram:
            return 1 / SYMBOLS
        return self.shared[len(gram)].smooth(gram, self._backoff(gram[1:]))

    def _ratio(self, gram: str) -> float:
        value = self.ratios.get(gram)
        if value is None:
            lower = self._backoff(gram[1:])
            toxic, ordinary = (c.smooth(gram, lower) for c in self.classes)
            value = self.ratios[gram] = math.log(toxic / ordinary)
        return value

    def word(self, word: str) -> float:
        value = self.words.get(word)
        if value is None:
            if len(self.words) >= WORD_CACHE:
                self.words.clear()
                self.ratios.clear()
            spelled = f"{START}{word}{END}"
            value = self.words[word] = sum(self._ratio(spelled[max(0, i + 1 - ORDER):i + 1])
                                           for i in range(1, len(spelled)))
        return value

    def features(self, text: str) -> tuple[float, float]:
        """Ratio per word over the whole text, and over its most toxic window."""
        words = text.lower().split()
        if not words:
            return 0.0, 0.0
        sums = np.cumsum([0.0, *map(self.word, words)])
        width = min(WINDOW_WORDS, len(words))
        return sums[-1] / len(words), float((sums[width:] - sums[:-width]).max()) / WINDOW_WORDS


def _word_counts(texts: list[str]) -> Counter:
    out: Counter = Counter()
    for t in texts:
        out.update(t.lower().split())
    return out


@dataclass
class ToxicityModel:
    """The class models and their calibration; ``prior`` is the score when there was nothing to learn from."""

    pair: KneserNeyPair | None = None
    calibration: Calibration | None = None
    prior: float = 0.0

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic, from 0 to 1. A null text counts as empty."""
        model = self

        @F.pandas_udf("double")
        def toxicity_score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                if model.pair is None or texts.empty:
                    yield pd.Series(np.full(len(texts), model.prior))
                else:
                    yield pd.Series(model.calibration(np.array([model.pair.features(t) for t in texts])))

        return toxicity_score(F.coalesce(text, F.lit("")))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learn from ``labels.toxic`` (1 toxic, 0 ordinary) of the given rows.

    ``per_class`` bounds the labelled texts of each class that are gathered:
    two thirds of them are counted, the others make the calibration. With one
    class or none to learn from, every text scores that class's share (0
    without labels).
    """
    ship_package(docs.sparkSession)
    sample, sizes = labelled_sample(docs, labels, "toxic", per_class)
    texts = {k: [t for t, y in sample if y == k and t] for k in (0, 1)}
    if min(len(texts[0]), len(texts[1])) < 3:
        total = len(texts[0]) + len(texts[1])
        return ToxicityModel(prior=len(texts[1]) / total if total else 0.0)
    counts = [_word_counts([t for i, t in enumerate(texts[k]) if i % 3]) for k in (0, 1)]
    pair = KneserNeyPair(counts[1], counts[0])
    rest = [(t, k) for k in (0, 1) for t in texts[k][::3]]
    features = np.array([pair.features(t) for t, _ in rest])
    return ToxicityModel(pair, fit_calibration(features, np.array([k for _, k in rest]), sizes))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out of the learning.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from 0.3 on).
    Repeated rows each get a score; an empty table gives no rows.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.where(id_bucket("doc_id", 4) != 2))
    return (docs.select("doc_id", (id_bucket("doc_id", 4) == 2).alias("held_out"),
                        model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
