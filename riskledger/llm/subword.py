"""SentencePiece encoding and decoding, with giant documents shared among tasks.

A merge-based encoding is the one chain of pieces in which no two neighbours,
encoded together, would come out otherwise. That makes it a best path: a chain
weighs 0 if all its neighbours fit, and minus infinity if any do not. A giant document
is cut into chunks anywhere. For each chunk, a transfer matrix tells which piece
across its left edge leads to which piece across its right edge. Matrices multiply in
(max, +) and it doesn't matter which neighbours come first: spans of chunks are
multiplied side by side, then their products. That fixes the pieces at the spans'
edges, then at the chunks' edges, and every chunk finds its own pieces independently.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.llm.common import keep, read_table, ship_package

CHUNK_CHARS = 32_768
PIECE_CHARS = 16
CACHE = 200_000
#: Neighbouring chunks whose matrices are multiplied first, each such span in a task of its own.
SPAN = 32
#: Characters whose ids a task holds before it passes them on.
CHARS_AT_ONCE = 1 << 20
ROWS_AT_ONCE = 500
SPACE = "▁"
Edge = tuple[int, int]  # start and end of a piece, relative to the edge that it reaches or crosses


class PieceEncoder:
    """Encodes strings as they are, with no space put before them."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.known: dict[str, tuple[int, ...]] = {}
        self.fitting: dict[tuple[str, str], bool] = {}
        self.lead = len(self.model.encode("\n"))

    def ids(self, text: str) -> list[int]:
        # nothing merges with a line end, so what follows it is encoded on its own
        return self.model.encode("\n" + text)[self.lead:]

    def piece(self, text: str) -> tuple[int, ...] | None:
        """The ids of a string that is one piece, or one character (which may take several ids); else None."""
        if text not in self.known:
            if len(self.known) > CACHE:
                self.known.clear()
            ids = tuple(self.ids(text))
            self.known[text] = ids if len(text) == 1 or len(ids) == 1 else ()
        return self.known[text] or None

    def fits(self, left: str, right: str) -> bool:
        pair = left, right
        if pair not in self.fitting:
            if len(self.fitting) > CACHE:
                self.fitting.clear()
            self.fitting[pair] = tuple(self.ids(left + right)) == self.piece(left) + self.piece(right)
        return self.fitting[pair]


def _starts_word(text: str, at: int) -> bool:
    """No piece holds a space after another character, so a space there begins one."""
    return text[at] == SPACE != text[at - 1]


def edges(encoder: PieceEncoder, text: str, cut: int) -> list[Edge]:
    """All pieces that begin before ``cut`` and end at or after it."""
    return [(a - cut, b - cut) for a in range(max(0, cut - PIECE_CHARS), cut)
            for b in range(cut, min(len(text), a + PIECE_CHARS) + 1) if encoder.piece(text[a:b])]


def _chains(encoder: PieceEncoder, text: str, first: tuple[int, int] | None, begin: int, stop: int
            ) -> dict[tuple[int, int], tuple[int, int] | None]:
    """Pieces that fitting chains reach from ``begin``, after piece ``first``, each with the piece before it.

    A chain ends with the piece that reaches or crosses ``stop``.
    """
    before: dict[tuple[int, int], tuple[int, int] | None] = {}
    open_ends: dict[int, list[tuple[int, int] | None]] = {begin: [first]}
    for at in range(begin, stop):
        for last in open_ends.pop(at, []):
            for end in range(at + 1, min(len(text), at + PIECE_CHARS) + 1):
                new = at, end
                if new not in before and encoder.piece(text[at:end]) and (
                        last is None or encoder.fits(text[last[0]:last[1]], text[at:end])):
                    before[new] = last
                    open_ends.setdefault(end, []).append(new)
    return before


class Chunk:
    """A part of a document with enough text on either side to hold the pieces across its edges."""

    def __init__(self, encoder: PieceEncoder, text: str, begin: int, end: int):
        self.encoder, self.text, self.begin, self.end = encoder, text, begin, end
        words = (i for i in range(max(begin, 1), end) if _starts_word(text, i))
        self.first = next(words, None)
        self.last = next((i for i in range(end - 1, max(begin, 1) - 1, -1) if _starts_word(text, i)), None)

    def _ways(self, edge: Edge | None) -> tuple[dict, int]:
        """Chains from the piece across the left edge to the first word's start, or else to the right edge."""
        first = None if edge is None else (self.begin + edge[0], self.begin + edge[1])
        start = self.begin if first is None else first[1]
        stop = self.end if self.first is None else self.first
        if start >= stop:
            return {}, start
        return _chains(self.encoder, self.text, first, start, stop), start

    def transfers(self, left: list[Edge | None]) -> list[tuple[Edge | None, Edge]]:
        """The entries of the transfer matrix that are 0: pairs of pieces across the left and the right edge."""
        if self.first is None:
            out = []
            for edge in left:
                ways, start = self._ways(edge)
                if start >= self.end:  # the piece spans the whole chunk
                    out.append((edge, (self.begin + edge[0] - self.end, self.begin + edge[1] - self.end)))
                out += [(edge, (a - self.end, b - self.end)) for a, b in ways if b >= self.end]
            return out
        right = _chains(self.encoder, self.text, None, self.last, self.end)
        ends = [(a - self.end, b - self.end) for a, b in right if b >= self.end]
        return [(edge, e) for edge in left if self._leads_to_word(edge) for e in ends]

    def _leads_to_word(self, edge: Edge | None) -> bool:
        ways, start = self._ways(edge)
        return start == self.first or any(b == self.first for _, b in ways)

    def ids(self, left: Edge | None, right: Edge) -> list[int]:
        """Ids of the pieces that begin in this chunk, given those across its edges."""
        goal = self.end + right[0], self.end + right[1]
        if self.first is None:
            return self._trace(self._ways(left)[0], goal)
        ways, start = self._ways(left)
        head = [] if start == self.first else self._trace(ways, next(w for w in ways if w[1] == self.first))
        tail = self._trace(_chains(self.encoder, self.text, None, self.last, self.end), goal)
        return head + self.encoder.ids(self.text[self.first:self.last]) + tail

    def _trace(self, before: dict, piece: tuple[int, int] | None) -> list[int]:
        pieces = []
        while piece in before:
            pieces.append(self.encoder.piece(self.text[piece[0]:piece[1]]))
            piece = before[piece]
        return [i for p in reversed(pieces) for i in p]


Matrix = list[tuple[Edge | None, Edge]]


def multiply(matrices: list[Matrix]) -> Matrix:
    """The product of neighbouring matrices: which piece across the first left edge leads to which across the last right."""
    return [(left, right) for left in dict.fromkeys(a for a, _ in matrices[0]) for right in _reached(matrices, left)[-1]]


def _reached(matrices: list[Matrix], left: Edge | None) -> list[dict[Edge | None, None]]:
    """The pieces that can be reached at each edge from ``left``."""
    out = [{left: None}]
    for matrix in matrices:
        out.append({right: None for a, right in matrix if a in out[-1]})
    return out


def combine(matrices: list[Matrix], left: Edge | None = None, right: Edge | None = None) -> Matrix:
    """The pieces across both edges of each part, given those across the outer edges.

    Without ``right`` the last part ends with the document, where a piece ends too.
    """
    reached = _reached(matrices, left)
    right = right or next(e for e in reached[-1] if e[1] == 0)
    path = []
    for matrix, open_left in zip(reversed(matrices), reversed(reached[:-1])):
        left = next(a for a, b in matrix if b == right and a in open_left)
        path.append((left, right))
        right = left
    return path[::-1]


def _flat(matrix: Matrix) -> list[list[int]]:
    return [[*(a or (0, 0)), *b] for a, b in matrix]


def _matrix(flat, first: bool) -> Matrix:
    """A stored matrix; nothing lies across the left edge of a document's first part."""
    return [(None if first else tuple(m[:2].tolist()), tuple(m[2:].tolist())) for m in flat]


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Let tasks exchange few rows at a time with Python, as both sides hold a batch outside the heap."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(ROWS_AT_ONCE))
    try:
        yield
    finally:
        spark.conf.set(name, before)


CHUNKS = "row long, doc_id long, chunk int, begin int, end int, text string"


def encode(docs: DataFrame, model: bytes, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Ids of every document as the model encodes its whole text: doc_id, chunk, ids.

    A document of up to ``chunk_chars`` characters has one chunk, a longer one
    several, whose ids in the order of ``chunk`` are the document's. A null text
    counts as empty and has no ids; repeated rows are encoded each.
    """
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Short documents are encoded at once; of giant ones come the chunks, with the text around their edges."""
        encoder = PieceEncoder(model)
        names = ["row", "doc_id", "chunk", "begin", "end", "text", "ids"]
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.string(), pa.list_(pa.int32())]
        for batch in batches:
            rows, held = [], 0
            for row, doc_id, text in zip(*batch.columns):
                row, doc_id, text = row.as_py(), doc_id.as_py(), text.as_py()
                if len(text) < chunk_chars:
                    rows.append((row, doc_id, 0, None, None, None, np.array(encoder.model.encode(text), np.int32)))
                else:
                    text = SPACE + text.replace(" ", SPACE)
                    for n, at in enumerate(range(0, len(text), chunk_chars)):
                        start, end = max(0, at - PIECE_CHARS), min(len(text), at + chunk_chars)
                        rows.append((row, doc_id, n, at - start, end - start, text[start:end + PIECE_CHARS], None))
                held += len(text)
                if held > CHARS_AT_ONCE:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                    rows, held = [], 0
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def transfers(self, left: list[Edge | None]) -> list[tuple[Edge | None, Edge]]:
        """The entries of the transfer matrix that are 0: pairs of pieces across the left and the right edge."""
        if self.first is None:
            out = []
            for edge in left:
                ways, start = self._ways(edge)
                if start >= self.end:  # the piece spans the whole chunk
                    out.append((edge, (self.begin + edge[0] - self.end, self.begin + edge[1] - self.end)))
                out += [(edge, (a - self.end, b - self.end)) for a, b in ways if b >= self.end]
            return out
        right = _chains(self.encoder, self.text, None, self.last, self.end)
        ends = [(a - self.end, b - self.end) for a, b in right if b >= self.end]
        return [(edge, e) for edge in left if self._leads_to_word(edge) for e in ends]

    def _leads_to_word(self, edge: Edge | None) -> bool:
        ways, start = self._ways(edge)
        return start == self.first or any(b == self.first for _, b in ways)

    def ids(self, left: Edge | None, right: Edge) -> list[int]:
        """Ids of the pieces that begin in this chunk, given those across its edges."""
        goal = self.end + right[0], self.end + right[1]
        if self.first is None:
            return self._trace(self._ways(left)[0], goal)
        ways, start = self._ways(left)
        head = [] if start == self.first else self._trace(ways, next(w for w in ways if w[1] == self.first))
        tail = self._trace(_chains(self.encoder, self.text, None, self.last, self.end), goal)
        return head + self.encoder.ids(self.text[self.first:self.last]) + tail

    def _trace(self, before: dict, piece: tuple[int, int] | None) -> list[int]:
        pieces = []
        while piece in before:
            pieces.append(self.encoder.piece(self.text[piece[0]:piece[1]]))
            piece = before[piece]
        return [i for p in reversed(pieces) for i in p]


Matrix = list[tuple[Edge | None, Edge]]


def multiply(matrices: list[Matrix]) -> Matrix:
    """The product of neighbouring matrices: which piece across the first left edge leads to which across the last right."""
    return [(left, right) for left in dict.fromkeys(a for a, _ in matrices[0]) for right in _reached(matrices, left)[-1]]


def _reached(matrices: list[Matrix], left: Edge | None) -> list[dict[Edge | None, None]]:
    """The pieces that can be reached at each edge from ``left``."""
    out = [{left: None}]
    for matrix in matrices:
        out.append({right: None for a, right in matrix if a in out[-1]})
    return out


def combine(matrices: list[Matrix], left: Edge | None = None, right: Edge | None = None) -> Matrix:
    """The pieces across both edges of each part, given those across the outer edges.

    Without ``right`` the last part ends with the document, where a piece ends too.
    """
    reached = _reached(matrices, left)
    right = right or next(e for e in reached[-1] if e[1] == 0)
    path = []
    for matrix, open_left in zip(reversed(matrices), reversed(reached[:-1])):
        left = next(a for a, b in matrix if b == right and a in open_left)
        path.append((left, right))
        right = left
    return path[::-1]


def _flat(matrix: Matrix) -> list[list[int]]:
    return [[*(a or (0, 0)), *b] for a, b in matrix]


def _matrix(flat, first: bool) -> Matrix:
    """A stored matrix; nothing lies across the left edge of a document's first part."""
    return [(None if first else tuple(m[:2].tolist()), tuple(m[2:].tolist())) for m in flat]


CHUNKS = "row long, doc_id long, chunk int, begin int, end int, text string"


def encode(docs: DataFrame, model: bytes, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Ids of every document as the model encodes its whole text: doc_id, chunk, ids.

    A document of up to ``chunk_chars`` characters has one chunk, a longer one
    several, whose ids in the order of ``chunk`` are the document's. A null text
    counts as empty and has no ids; repeated rows are encoded each.
    """
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Short documents are encoded at once; of giant ones come the chunks, with the text around their edges."""
        encoder = PieceEncoder(model)
        names = ["row", "doc_id", "chunk", "begin", "end", "text", "ids"]
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.string(), pa.list_(pa.int32())]
        for batch in batches:
            rows = []
            for row, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                if len(text) < chunk_chars:
                    rows.append((row, doc_id, 0, None, None, None, encoder.model.encode(text)))
                    continue
                text = SPACE + text.replace(" ", SPACE)
                for n, at in enumerate(range(0, len(text), chunk_chars)):
                    start, end = max(0, at - PIECE_CHARS), min(len(text), at + chunk_chars)
                    rows.append((row, doc_id, n, at - start, end - start, text[start:end + PIECE_CHARS], None))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def transfers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in batches:
            for row, n, begin, end, text in zip(*(c.to_pylist() for c in batch.columns)):
                left = edges(encoder, text, begin) if n else [None]
                found = Chunk(encoder, text, begin, end).transfers(left)
                yield pa.record_batch([pa.array([row], pa.int64()), pa.array([n], pa.int32()),
                                       pa.array([_flat(found)], pa.list_(pa.list_(pa.int32())))], names=["row", "chunk", "matrix"])

    def join_parts(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        """One matrix for all chunks of a span."""
        group = group.sort_values("chunk")
        product = multiply([_matrix(m, n == 0) for n, m in zip(group["chunk"], group["matrix"])])
        return pd.DataFrame({"row": [key[0]], "span": [key[1]], "matrix": [_flat(product)]})

    def settle_spans(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("span")
        path = combine([_matrix(m, n == 0) for n, m in zip(group["span"], group["matrix"])])
        return pd.DataFrame({"row": group["row"].to_numpy(), "span": group["span"].to_numpy(), "outer": _flat(path)})

    def settle_chunks(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("chunk")
        outer, first = group["outer"].iloc[0], group["chunk"].iloc[0] == 0
        (left, right), = _matrix([outer], first)
        path = combine([_matrix(m, n == 0) for n, m in zip(group["chunk"], group["matrix"])], left, right)
        return pd.DataFrame({"row": group["row"].to_numpy(), "chunk": group["chunk"].to_numpy(), "edges": _flat(path)})

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in batches:
            for doc_id, n, begin, end, text, e in zip(*(c.to_pylist() for c in batch.columns)):
                ids = Chunk(encoder, text, begin, end).ids(tuple(e[:2]) if n else None, tuple(e[2:]))
                yield pa.record_batch([pa.array([doc_id], pa.int64()), pa.array([n], pa.int32()),
                                       pa.array([ids], pa.list_(pa.int32()))], names=["doc_id", "chunk", "ids"])

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                           F.coalesce("text", F.lit("")).alias("text"))
    with _small_batches(docs.sparkSession):
        parts = keep(numbered.mapInArrow(cut, f"{CHUNKS}, ids array<int>"), "text-chunks")
    giant = parts.where(F.col("text").isNotNull()).drop("ids")
    matrices = keep(giant.select("row", "chunk", "begin", "end", "text").repartition("row", "chunk")
                    .mapInArrow(transfers, "row long, chunk int, matrix array<array<int>>")
                    .withColumn("span", F.floor(F.col("chunk") / SPAN).cast("int")), "transfers")
    outer = (matrices.groupBy("row", "span").applyInPandas(join_parts, "row long, span int, matrix array<array<int>>")
             .groupBy("row").applyInPandas(settle_spans, "row long, span int, outer array<int>"))
    settled = (matrices.join(outer, ["row", "span"]).groupBy("row", "span")
               .applyInPandas(settle_chunks, "row long, chunk int, edges array<int>"))
    traced = (giant.join(settled, ["row", "chunk"]).select("doc_id", "chunk", "begin", "end", "text", "edges")
              .mapInArrow(trace, "doc_id long, chunk int, ids array<int>"))
    return parts.where(F.col("text").isNull()).select("doc_id", "chunk", "ids").unionByName(traced)


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``text`` to rows of ``encode``: what their ids stand for.

    The texts of a document's chunks, joined in order, are its text; a character
    whose bytes lie in one chunk only is never split, as chunks hold whole pieces.
    """
    ship_package(encoded.sparkSession)

    @F.pandas_udf("string")
    def text_of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        lead = processor.encode("\n")
        for chunks, ids in batches:
            # a later chunk keeps its first space, which decoding would take for the one put before a text
            yield pd.Series([processor.decode([*lead, *i.tolist()])[1:] if n else processor.decode(i.tolist())
                             for n, i in zip(chunks, ids)], dtype=object)

    return encoded.withColumn("text", text_of("chunk", "ids"))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's ids, chunk by chunk, and the number of characters that they decode to.

    ``tokenizer_dir`` holds piece_bpe_32k.model and defaults to TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as f:
        model = f.read()
    encoded = encode(read_table(spark, data_dir, "documents"), model)
    return decode(encoded, model).select("doc_id", "chunk", "ids", F.length("text").alias("n_chars"))
