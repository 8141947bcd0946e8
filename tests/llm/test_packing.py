"""Packing: the pieces give back the documents, and the sequences are full."""

from __future__ import annotations

import os
import random
import zlib

import pytest
from tokenizers import Tokenizer

from riskledger.llm.packing import pack, pack_documents, plan_packing, tokenized_pieces
from tests.llm.helpers import DOCUMENTS, ODD_TEXTS, documents, prose


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_pieces_are_the_tokenizers_ids(spark, tokenizer_file):
    rng = random.Random(3)
    texts = ["End. END, end., 3. é. a.b. ., . x<|ENDOFTEXT|> THE.", "THE End., don't. DON'T, I'M. n\u0303. İ. SS."]
    texts += [*ODD_TEXTS, "It's THE end.\x0bA b <|endoftext|> x", "é ́a  b\x1cc ΣΣ 1234"]
    texts += [prose(rng, rng.randrange(1, 900)) for _ in range(40)]
    rows = pack(tokenized_pieces(documents(spark, texts), tokenizer_file, capacity=512), capacity=512).collect()
    plain = Tokenizer.from_file(tokenizer_file)
    want = {}
    for i, t in enumerate(texts):
        ids = [*plain.encode(t or "", add_special_tokens=False).ids, 1]
        for p in range(0, len(ids), 512):
            part = b"".join(x.to_bytes(4, "little") for x in ids[p:p + 512])
            want[i, p // 512] = (p, len(part) // 4, zlib.crc32(part))
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in rows} == want
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    total = sum(n for _, n, _ in want.values())
    assert len(sequences) <= -(-total // 512) + 1


def test_plan_is_as_good_as_the_best_for_small_cases():
    def fewest(items, capacity):
        best = [len(items)]

        def place(i, bins):
            if len(bins) >= best[0]:
                return
            if i == len(items):
                best[0] = len(bins)
                return
            for b in range(len(bins)):
                if bins[b] + items[i] <= capacity:
                    bins[b] += items[i]
                    place(i + 1, bins)
                    bins[b] -= items[i]
            place(i + 1, [*bins, items[i]])

        place(0, [])
        return best[0]

    rng = random.Random(1)
    more = 0
    for _ in range(60):
        items = sorted((rng.randrange(1, 21) for _ in range(8)), reverse=True)
        plan = plan_packing({x: items.count(x) for x in items}, 20)
        assert sorted((k for t, f in plan for k, n in f.items() for _ in range(n * t)), reverse=True) == items
        assert all(sum(k * n for k, n in f.items()) <= 20 for _, f in plan)
        more += sum(t for t, _ in plan) - fewest(items, 20)
    assert more <= 3


def test_repeated_rows_nulls_and_empty_table(spark, tokenizer_file):
    docs = spark.createDataFrame([(1, "a b", None, None, None)] * 5 + [(None, None, None, None, None)], DOCUMENTS)
    rows = pack_documents(docs, os.path.dirname(tokenizer_file)).collect()
    assert sorted(r["length"] for r in rows) == [1, 3, 3, 3, 3, 3]
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == 6 and {r["sequence_id"] for r in rows} == {0}
    assert pack_documents(docs.limit(0), os.path.dirname(tokenizer_file)).count() == 0
