"""Small tables for the operator tests. All texts are made up."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
ODD_TEXTS = [None, "", " \t\n", "a", "A a  a", "été 你好 \U0001f600", "x" * 70_000, "word " * 20_000]


def documents(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "en", "s", None if t is None else len(t))
                                  for i, t in enumerate(texts)], DOCUMENTS)


def prose(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))
