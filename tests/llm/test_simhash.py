"""SimHash groups against a direct calculation over all pairs."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from riskledger.llm.components import connected_components
from riskledger.llm.simhash import drop_near_duplicates, fingerprint_links, near_duplicate_groups, simhash
from tests.llm.helpers import DOCUMENTS, ODD_TEXTS, documents, prose


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def smallest_reachable(prints: dict[int, int]) -> dict[int, int]:
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(prints)
    for i in ids:
        for j in ids:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= 2:
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        base = prose(rng, rng.choice([3, 40, 300])).split()
        for _ in range(rng.choice([1, 5, 12])):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    want = smallest_reachable(prints)
    rows = near_duplicate_groups(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["fp"] % 2 ** 64 for r in rows} == prints
    assert {r["doc_id"]: r["component_id"] for r in rows} == want
    kept = drop_near_duplicates(documents(spark, texts))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want.values()))


def test_links_join_exactly_the_close_fingerprints(spark):
    rng = random.Random(9)
    prints = {0, -1, 1 << 62, -(1 << 63)}
    for _ in range(20):
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= 1 << rng.randrange(64)
            if rng.random() < 0.5:
                value ^= 1 << rng.randrange(64)
            prints.add(value - 2 ** 64 if value >= 2 ** 63 else value)
    table = spark.createDataFrame([(p,) for p in prints], "fp long")
    parts = connected_components(fingerprint_links(table)).collect()
    found: dict[int, set[int]] = {}
    for r in parts:
        found.setdefault(r["component"], set()).add(r["node"])
    want: dict[int, set[int]] = {}
    for p, root in smallest_reachable({p: p % 2 ** 64 for p in prints}).items():
        want.setdefault(root, set()).add(p)
    assert {frozenset(s) for s in found.values()} == {frozenset(s) for s in want.values() if len(s) > 1}


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    rows = connected_components(chain.union(spark.createDataFrame([(900, 901), (5, 5)], "a long, b long"))).collect()
    assert len({r["component"] for r in rows if r["node"] <= 300}) == 1
    assert {r["node"] for r in rows} == {*range(301), 900, 901}


def test_repeated_rows_extra_columns_and_empty_table(spark):
    rows = [(1, "a b c d", "en", "s", 7), (1, "a b c d", "en", "s", 7), (2, "a b c d", None, None, None),
            (None, "a b c d", "en", "s", 7), (None, "entirely different words here", "en", "s", 7)]
    docs = spark.createDataFrame(rows, DOCUMENTS).withColumn("fp", F.lit("x")).withColumn("component_id", F.lit(0))
    assert near_duplicate_groups(docs).count() == 5
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1]
    assert drop_near_duplicates(docs.limit(0)).count() == 0
    assert docs.select(simhash(F.lit(None).cast("string"))).first()[0] == 0
