"""Encoding in chunks equals the model's own encoding of the whole text, and decodes to it."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from riskledger.llm import subword
from riskledger.llm.subword import decode, encode
from tests.llm.helpers import documents, prose


@pytest.fixture(scope="module")
def model() -> bytes:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_chunks_equal_the_whole(spark, model, monkeypatch):
    monkeypatch.setattr(subword, "SPAN", 3)
    monkeypatch.setattr(subword, "CHARS_AT_ONCE", 500)
    rng = random.Random(12)
    letters = "abcdeinorst" * 3 + "AZ09.,-\n\té你\U0001f600  "
    texts = [None, "", " ", "   two  spaces ", "a" * 700, " " * 333, "\n" * 200, "你好" * 150, "word"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 900))) for _ in range(60)]
    texts += [prose(rng, 300), "international understanding " * 40, "https://example.com/" + "x1y2" * 200,
              "".join(rng.choice("theraionsd") for _ in range(900))]
    rows = decode(encode(documents(spark, texts), model, chunk_chars=97), model).orderBy("doc_id", "chunk").collect()
    plain = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids: dict[int, list[int]] = {}
    decoded: dict[int, str] = {}
    for r in rows:
        ids.setdefault(r["doc_id"], []).extend(r["ids"])
        decoded[r["doc_id"]] = decoded.get(r["doc_id"], "") + r["text"]
    for i, t in enumerate(texts):
        assert ids[i] == plain.encode(t or ""), repr(t)[:80]
        assert decoded[i] == (t or "")
    assert encode(documents(spark, ["x"]).limit(0), model).count() == 0
