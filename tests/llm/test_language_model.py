"""The language model: proper probabilities, exact base scores, better than frequencies on held-out text."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

import riskledger.llm.language_model as lm
from tests.llm.helpers import ODD_TEXTS, documents


def test_predictive_is_a_distribution_and_follows_counts():
    rng = np.random.default_rng(1)
    counts = rng.poisson(0.3, (30, 30)) * rng.integers(1, 400, (30, 30))
    counts[3] = 0
    p = lm.sample_predictive(counts, 0)
    assert np.allclose(p.sum(1), 1) and (p > 0).all()
    u, w = np.unravel_index(counts.argmax(), counts.shape)
    assert abs(p[u, w] - counts[u, w] / counts[u].sum()) < 0.02


def test_tables_follow_the_seating_weights():
    """Two customers share a table with weight 1 - d, or sit apart with the weight of a new table."""
    rng, fresh = np.random.default_rng(2), 0.5
    tables = lm._seat(np.full(40_000, 2), np.full(40_000, fresh), lm._log_arrangements(), rng)
    assert abs((tables == 2).mean() - fresh / (fresh + 1 - lm.DISCOUNT)) < 0.01


def test_the_order_of_rare_words_counts(spark, monkeypatch):
    """Each of 3,000 equally frequent words has one successor; texts made up for the test follow that order or reverse it."""
    def text(start, step):
        return " ".join(f"w{(start + step * i) % 3000}" for i in range(30))

    texts = [text(s, 1) for s in range(0, 3000, 10)] + [text(5, 1), text(34, -1)]
    docs = documents(spark, texts)

    def scores():
        return {r["doc_id"]: r["score"] for r in lm.score_texts(docs, docs.where("doc_id < 300")).collect()}

    found = scores()
    assert found[300] > found[301] + 30
    monkeypatch.setattr(lm, "LOCAL_WORDS", 100)
    monkeypatch.setattr(lm, "LOCAL_PAIRS", 100)
    assert all(abs(s - found[i]) < 1e-6 for i, s in scores().items())  # looked up or at hand, it's the same


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(lm, "LOCAL_WORDS", 1500)  # so that some words have to be looked up
    rng = random.Random(6)

    def text(side):
        return " ".join(f"{side}{int(rng.paretovariate(0.7)) % 3000}" for _ in range(rng.randrange(20, 120)))

    texts = [text(rng.choice("ab")) for _ in range(400)] + list(ODD_TEXTS)
    docs = documents(spark, texts)
    rows = {r["doc_id"]: r for r in lm.score_texts(docs, docs.where("doc_id < 300")).collect()}
    tokens = [[*(t or "").encode().lower().split(), b"\n"] for t in texts]
    counts = Counter(w for t in tokens[:300] for w in t)
    n, v = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for i, t in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in t)
        assert rows[i]["n_tokens"] == len(t) and rows[i]["train_tokens"] == n
        assert rows[i]["n_known"] == sum(w in counts for w in t)
        assert abs(rows[i]["base_score"] - base) < 1e-6 * max(1, -base)
        assert rows[i]["score"] < 0
    held_out = [rows[i] for i in range(300, 400)]
    assert sum(r["score"] - r["base_score"] for r in held_out) / sum(r["n_tokens"] for r in held_out) > 0.1
    nothing = lm.score_texts(docs.limit(3), docs.limit(0)).collect()
    assert len(nothing) == 3 and all(r["n_known"] == 0 and r["train_tokens"] == 0 for r in nothing)
    assert lm.score_texts(docs.limit(0), docs.limit(5)).count() == 0
