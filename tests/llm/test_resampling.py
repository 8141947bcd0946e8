"""Importance resampling against a direct calculation on texts made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskledger.llm.resampling import benchmark_like_documents, crossing_features, line_features, resample
from tests.llm.helpers import ODD_TEXTS, documents, prose


def plain_features(text, longest):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def plain_draw(rows, targets, longest=1):
    """rows: (doc_id, text); gives {doc_id: (n_features, weight, score, rank)}."""
    found = {i: plain_features(t, longest) for i, t in rows}
    ours, theirs = Counter(), Counter()
    for _, f in found.values():
        ours.update(f)
    for t in targets:
        theirs.update(plain_features(t, longest)[1])
    s, t = sum(ours.values()), sum(theirs.values())
    gain = [math.floor(1000 * math.log((theirs[b] + 1) * (s + 10000) / ((ours[b] + 1) * (t + 10000))))
            for b in range(10000)]
    out = {}
    for i, (_, f) in found.items():
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out[i] = (len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((i for i in out if found[i][0] >= 20), key=lambda i: (-out[i][2], i))
    rank = {i: r + 1 for r, i in enumerate(able[:10 * len(able) // 100])}
    return {i: (*v, rank.get(i)) for i, v in out.items()}


def texts_with_repeated_lines(n, seed=4):
    rng = random.Random(seed)
    shared = [prose(rng, 12) for _ in range(4)] + ["", "a", "Überall ist's schön"]
    return ODD_TEXTS + ["\n".join(rng.choice([rng.choice(shared), prose(rng, rng.randrange(30))])
                                  for _ in range(rng.randrange(1, 9))) for _ in range(n)]


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_a_direct_calculation(spark, longest):
    texts, targets = texts_with_repeated_lines(150), [prose(random.Random(8), 60, 40), None, "w1\nw2 w3"]
    docs = documents(spark, texts).repartition(6).withColumn("row", F.lit("x")).withColumn("weight", F.lit(0))
    target = spark.createDataFrame([(i, t) for i, t in enumerate(targets)], "item_id long, text string")
    rows = resample(docs, target, longest=longest).collect()
    want = plain_draw(list(enumerate(texts)), targets, longest)
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == want
    assert len(rows) == len(texts) and sum(r["rank"] is not None for r in rows) > 5


def test_runs_of_words_lie_in_a_line_or_cross_one():
    text = "a b\n\nC\nd e f"
    lines = [f for line in text.split("\n") for f in line_features(line, 3)]
    assert sorted(crossing_features(text, 3)) == [b"a b c", b"b c", b"b c d", b"c d", b"c d e"]
    assert len(lines) + 5 == 6 + 5 + 4


def test_repeated_rows_and_empty_tables(spark, tmp_path):
    text = "\n".join(["the same words again"] * 10)
    docs = documents(spark, [text] * 30).unionByName(documents(spark, [text], first=3))
    target = spark.createDataFrame([], "item_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    target.write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = benchmark_like_documents(spark, str(tmp_path)).collect()
    assert len(rows) == 31 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3]
    assert resample(docs.limit(0), target).count() == 0
    nobody = resample(docs.withColumn("doc_id", F.lit(None).cast("long")), target).collect()
    assert len(nobody) == 31 and {r["rank"] for r in nobody} == {None}
