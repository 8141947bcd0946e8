"""Quality scores from compression against dictionaries of good and bad text.

Two zstandard dictionaries are trained, one on texts labelled good and one on
texts labelled bad. A text is cut into blocks, every block is compressed with
either dictionary, and the normalised difference of the two sizes says which
kind of text it resembles. A logistic curve over that difference, and over how
well the text compresses at all, turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.llm.calibration import Calibration, fit_calibration
from riskledger.llm.common import id_bucket, labelled_sample, read_table, ship_package

BLOCK_BYTES = 1024
DICTIONARY_BYTES = 32768
LEVEL = 3
SAMPLE_PER_CLASS = 2000


def _blocks(text: bytes) -> list[bytes]:
    return [text[i:i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]


def _dictionary(texts: list[str]) -> bytes:
    """A trained dictionary; where the texts are too few to train on, the texts themselves."""
    blocks = [b for t in texts for b in _blocks(t.encode())]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(blocks)[-DICTIONARY_BYTES:]


class _Sizes:
    """Measures a text with both dictionaries and with none."""

    def __init__(self, good: bytes, bad: bytes):
        def packer(data: bytes) -> zstandard.ZstdCompressor:
            extra = {"dict_data": zstandard.ZstdCompressionDict(data)} if len(data) >= 8 else {}
            return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, write_dict_id=False, **extra)

        self.good, self.bad, self.plain = packer(good), packer(bad), packer(b"")

    def features(self, text: str) -> tuple[float, float, float]:
        data = text.encode()
        if not data:
            return 0.0, 1.0, 1.0
        blocks = _blocks(data)
        good = sum(len(self.good.compress(b)) for b in blocks)
        bad = sum(len(self.bad.compress(b)) for b in blocks)
        return (bad - good) / (bad + good), good / len(data), len(self.plain.compress(data)) / len(data)


def _curve(features: list[tuple[float, float, float]]) -> np.ndarray:
    x = np.array(features, float).reshape(-1, 3)
    return np.c_[x, x ** 2]


@dataclass
class QualityModel:
    """Both dictionaries and the calibration; ``prior`` is the score when there was nothing to learn from."""

    good: bytes = b""
    bad: bytes = b""
    calibration: Calibration | None = None
    prior: float = 0.5

    def score(self, text: Column) -> Column:
        """Probability that a text is good, from 0 to 1. A null text counts as empty."""
        model = self

        @F.pandas_udf("double")
        def quality_score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            sizes = _Sizes(model.good, model.bad)
            for texts in batches:
                if model.calibration is None or texts.empty:
                    yield pd.Series(np.full(len(texts), model.prior))
                else:
                    yield pd.Series(model.calibration(_curve([sizes.features(t) for t in texts])))

        return quality_score(F.coalesce(text, F.lit("")))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Learn from ``labels.quality`` (1 good, 0 bad) of the given rows.

    ``per_class`` bounds the labelled texts of each class that are gathered:
    half of them make the dictionaries, the other half the calibration. With
    one class or none to learn from, every text scores that class's share
    (0.5 without labels).
    """
    ship_package(docs.sparkSession)
    sample, sizes = labelled_sample(docs, labels, "quality", per_class)
    texts = {k: [t for t, y in sample if y == k and t] for k in (0, 1)}
    if min(len(texts[0]), len(texts[1])) < 2:
        total = len(texts[0]) + len(texts[1])
        return QualityModel(prior=len(texts[1]) / total if total else 0.5)
    good, bad = _dictionary(texts[1][::2]), _dictionary(texts[0][::2])
    measure = _Sizes(good, bad)
    rest = [(t, k) for k in (0, 1) for t in texts[k][1::2]]
    curve = _curve([measure.features(t) for t, _ in rest])
    return QualityModel(good, bad, fit_calibration(curve, np.array([k for _, k in rest]), sizes))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a third of the ids is held out of the learning.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on).
    Repeated rows each get a score; an empty table gives no rows.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels")
    model = fit_quality(docs, labels.where(id_bucket("doc_id", 3) != 1))
    return (docs.select("doc_id", (id_bucket("doc_id", 3) == 1).alias("held_out"),
                        model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
