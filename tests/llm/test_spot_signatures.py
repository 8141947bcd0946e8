"""Fingerprints of equal, edited, unrelated and odd texts, all made up."""

from __future__ import annotations

import random
from itertools import combinations

from riskledger.llm.spot_signatures import compare_texts, similar_documents

from .helpers import ODD_TEXTS, documents

TEXT = "The river bank was flooded early. A boat is moored near the bridge. The keeper was asleep."


def test_likeness(spark):
    pairs = [(TEXT, TEXT), (TEXT, TEXT + " The lamp burned low tonight."), (TEXT, "Der Hund ist heute sehr laut."),
             ("", None), ("", TEXT), ("...", "..."), ("of the", "of the"), ("...", "!!!")]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "n int, text string, other string")
    rows = compare_texts(table, "text", {"other": "other"}).orderBy("n").collect()
    near = [r["near_other"] for r in rows]
    # the chains that ran to the old end of the text go on into the added sentence
    assert near[0] == 1 and 0.3 < near[1] < 1, near
    assert near[2:] == [0, 1, 0, 1, 1, 0], near
    assert all((r["fingerprint"] == r["other_fingerprint"]) == (r["near_other"] == 1) for r in rows)
    assert compare_texts(table.limit(0), "text", {"other": "other"}).count() == 0


def test_all_of_a_text_without_anchors_counts(spark):
    """Long lists that merely begin alike are unlike; one changed item changes little."""
    items = [f"item{i}" for i in range(60)]
    other, edited = items[:5] + [f"thing{i}" for i in range(55)], [*items[:30], "new", *items[31:]]
    rows = [(" ".join(["The", *items]), " ".join(["The", *x])) for x in (other, edited)] + [(" ".join(items), " ".join(other))]
    table = compare_texts(spark.createDataFrame(rows, "text string, other string"), "text", {"other": "other"})
    near = [r["near_other"] for r in table.collect()]
    assert near[0] < 0.1 and 0.8 < near[1] < 1 and near[2] < 0.1, near


def test_chains_pass_over_common_words_and_anchors(spark):
    text = "Ann is in the town hall. Bob was of a good mind. Carl is to the left."
    rows = [(text, text.replace("is in the town", "is the town")), (text, text.replace("is in the town", "the town"))]
    table = compare_texts(spark.createDataFrame(rows, "text string, other string"), "text", {"other": "other"})
    got = [(len(r["fingerprint"]) // 8, r["near_other"]) for r in table.collect()]
    assert got == [(6, 1.0), (6, 5 / 6)], got


def test_similar_documents_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    texts = [*ODD_TEXTS, "", TEXT, TEXT]
    for _ in range(12):
        base = [f"The {rng.randrange(999)} w{rng.randrange(999)} end." for _ in range(rng.choice([5, 10, 40, 90]))]
        for edits in (0, 0, 1, 2, 4, 9):
            own = list(base)
            for _ in range(edits):
                own[rng.randrange(len(own))] = f"The {rng.randrange(999)} new."
            texts.append(" ".join(own + own[:edits // 2]))
    docs = documents(spark, texts)
    prints = compare_texts(docs, "text", {}).select("doc_id", "fingerprint").collect()
    first = {}
    for r in sorted(prints):
        first.setdefault(r["fingerprint"], r["doc_id"])
    sets = {i: {f[k:k + 8] for k in range(0, len(f), 8)} for f, i in first.items() if f}
    want = {}
    for a, b in combinations(sorted(sets), 2):
        near = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if near >= 0.8:
            want[a, b] = near
    members, links = similar_documents(docs)
    assert {r["doc_id"]: r["class_id"] for r in members.collect()} == {r["doc_id"]: first[r["fingerprint"]] for r in prints}
    assert {(r["a"], r["b"]): r["likeness"] for r in links.collect()} == want and len(want) > 10
    assert [t.count() for t in similar_documents(docs.limit(0))] == [0, 0]
