"""Quality and toxicity classifiers on held-out texts made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from riskledger.llm.quality import fit_quality
from riskledger.llm.toxicity import fit_toxicity
from tests.llm.helpers import LABELS, ODD_TEXTS, documents, prose


def corpus(rng, n):
    """Ordinary prose, junk with symbols after each word, and prose with a few insults made up for the test."""
    texts, labels = [], []
    for i in range(n):
        words = prose(rng, rng.randrange(30, 200)).split()
        quality, toxic = int(i % 4 != 0), int(i % 5 == 0)
        if not quality:
            words = [w.upper() + rng.choice(["###", "$$$", "%%%"]) for w in words]
        if toxic:
            for _ in range(4):
                words[rng.randrange(len(words))] = "grobnik" + rng.choice(["", "s", "est", "ful", "ish", "ova"])
        texts.append(" ".join(words))
        labels.append((i, quality, toxic))
    return texts, labels


@pytest.mark.parametrize("fit, column, limit", [(fit_quality, 1, 0.5), (fit_toxicity, 2, 0.3)])
def test_held_out_accuracy(spark, fit, column, limit):
    texts, labels = corpus(random.Random(2), 600)
    docs, table = documents(spark, texts), spark.createDataFrame(labels, LABELS)
    model = fit(docs, table.where("doc_id < 400"))
    rows = docs.where("doc_id >= 400").select("doc_id", model.score(F.col("text")).alias("score")).collect()
    right = sum((r["score"] >= limit) == bool(labels[r["doc_id"]][column]) for r in rows)
    assert right / len(rows) > 0.97


@pytest.mark.parametrize("fit, empty", [(fit_quality, 0.5), (fit_toxicity, 0.0)])
def test_odd_texts_and_missing_labels(spark, fit, empty):
    odd = documents(spark, ODD_TEXTS).withColumn("score", F.lit("x"))
    none = spark.createDataFrame([(0, None, None), (1, 7, 7)], LABELS)
    assert {r[0] for r in odd.select(fit(odd, none).score(F.col("text"))).collect()} == {empty}
    one = spark.createDataFrame([(i, 1, 1) for i in range(8)] * 2, LABELS)
    assert {r[0] for r in odd.select(fit(odd, one).score(F.col("text"))).collect()} == {1.0}
    texts, labels = corpus(random.Random(4), 80)
    model = fit(documents(spark, texts), spark.createDataFrame(labels, LABELS))
    scores = [r[0] for r in odd.select(model.score(F.col("text"))).collect()]
    assert len(scores) == len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores)
    assert odd.limit(0).select(model.score(F.col("text"))).count() == 0
