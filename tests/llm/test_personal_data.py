"""Personal data against the plain patterns. All addresses and numbers are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from riskledger.llm import personal_data as P
from riskledger.llm.personal_data import document_spans, documents_personal_data, personal_spans
from tests.llm.helpers import ODD_TEXTS, documents, prose

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return [s for _, _, s in sorted(found)]


def card(rng):
    start = "4" + "".join(rng.choice("0123456789") for _ in range(14))
    return next(start + d for d in "0123456789" if luhn(start + d))


def check(row, text):
    want = plain_spans(text)
    assert row["base_sha256"] == hashlib.sha256(",".join(want).encode()).hexdigest(), text[:200]
    assert [row[f"n_{k}"] for k in PATTERNS] == [sum(s.startswith(k) for s in want) for k in PATTERNS]
    assert set(want) <= set(row["spans"].split(",")) | {""}


def test_strict_spans_equal_the_plain_patterns(spark, tmp_path):
    rng = random.Random(6)
    signs = ["@", ".", "+", "-", " ", "(", ")", "a", "b1", "_", "é", "\U0001f600", "\n", *"0123456789"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(80))) for _ in range(500)]
    texts += ODD_TEXTS + ["1 " * 30_000, "1." * 30_000, "a@b.c_d@e.f", "256.1.1.1 0255.001.1.1.9.9.9.9", "+1" * 20_000,
                          "x" * 70_000 + "@", card(rng), "é" + card(rng) + "\U0001f600 +1 (437) 555-0189"]
    documents(spark, texts).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    rows = documents_personal_data(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for r in rows:
        check(r, texts[r["doc_id"]])


def test_trees_add_what_the_rules_run_together(spark):
    """Two cards with a space between are one long number to the rules; numbers that are no cards stay."""
    rng = random.Random(7)
    texts = []
    for i in range(400):
        other = str(rng.randrange(10 ** 15, 10 ** 16))
        number = card(rng) if i % 2 else next(n for n in (str(int(other) + k) for k in range(10)) if not luhn(n))
        texts.append(f"{prose(rng, 8)} paid by {number} {prose(rng, 5)}")
    first, second = card(rng), card(rng)
    texts += [f"both {first} {second} here", "nothing at all"]
    rows = {r["doc_id"]: r for r in document_spans(personal_spans(documents(spark, texts))).collect()}
    for i, r in rows.items():
        check(r, texts[i])
    assert rows[400]["n_card"] == 0 and rows[400]["spans"] == "card:5:21,card:22:38"
    assert all((rows[i]["spans"] != "") == bool(i % 2) for i in range(400)) and rows[401]["spans"] == ""


def test_repeated_rows_and_empty_table(spark):
    docs = documents(spark, ["write to a.b@example.org now"] * 3 + [None])
    twice = docs.unionByName(docs).withColumnRenamed("source", "kind").withColumnRenamed("lang", "row")
    rows = document_spans(personal_spans(twice)).collect()
    assert sorted((r["doc_id"], r["spans"]) for r in rows) == sorted(
        [(i, "email:9:24") for i in (0, 1, 2)] * 2 + [(3, "")] * 2)
    assert document_spans(personal_spans(docs.limit(0))).count() == 0


def test_the_trees_learn_from_all_proposals(spark, monkeypatch):
    """Numbers made up for the test, more than any one batch of them."""
    seen = []

    class Counted(P.GBTClassifier):
        def fit(self, rows):
            seen.append(rows.count())
            return super().fit(rows)

    monkeypatch.setattr(P, "GBTClassifier", Counted)
    monkeypatch.setattr(P, "TREES", 1)
    right = F.col("row") % 2
    proposals = spark.range(0, 90_000, 1, 4).select(
        F.col("id").alias("row"), F.lit("phone").alias("kind"), F.lit(0).alias("start"), right.cast("int").alias("right"),
        F.when(right == 1, "+1 555 010 0000").otherwise("555 0100").alias("value"), F.lit("").alias("before"), F.lit("").alias("after"))
    judge = P.fit_judge(proposals)
    assert seen == [proposals.where("pmod(xxhash64(row), 2) = 0").count()]
    assert judge.score(proposals).where(judge.taken()).agg(F.count("*"), F.min("right")).first() == (45_000, 1)
