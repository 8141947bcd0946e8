"""Packing of tokenised documents into training sequences by minimum bin slack.

Documents are tokenised, closed with an end token and, where longer than a
sequence, cut into pieces. Pieces of equal length are interchangeable, so the
packing is planned on the number of pieces of each length, a summary that has
as many rows as a sequence has tokens at most. For every sequence the plan takes
the longest piece left and finds, by subset sums over the lengths still
available, the fullest way to complete it. Each piece then looks up its place by
its rank among the pieces of its length.
"""

from __future__ import annotations

import bisect
import functools
import os
import string
import zlib
from collections.abc import Iterator
from unicodedata import is_normalized

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from riskledger.llm.common import keep, read_table, ship_package

CAPACITY = 4096
END_TOKEN = 1
WORD_CACHE = 1_000_000
PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids_crc32", pa.int64()), ("block", pa.int64()), ("place", pa.int64())])


#: How the vocabulary writes the 256 bytes: printable ones as themselves, the others from code point 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = iter(range(256, 512))
BYTE_SIGNS = [chr(b if b in _PRINTABLE else next(_OTHERS)) for b in range(256)]
SIGNS = string.punctuation.encode()


class WordEncoder(dict):
    """Token ids of words as little-endian unsigned 32-bit integers, each found out when first asked for.

    The vocabulary never joins characters across white space, nor letters with
    other signs, so a text's ids are those of its words one after another.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.pieces = self.tokenizer.model

    def encode(self, text: str) -> bytes:
        data = text.encode()
        # the vocabulary has no upper case; only its special tokens, like <|endoftext|>, are matched as written
        return b"".join(map(self.__getitem__, (data if b"<|" in data else data.lower()).split()))

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= WORD_CACHE:
            self.clear()
        text, head = word.decode(), word.rstrip(SIGNS)
        if b"<|" in word or text != text.lower() or not is_normalized("NFC", text):
            ids = self._whole(text)
        elif len(head) < len(word) and head.decode()[-1:].isalnum():
            ids = self[head] + self[word[len(head):]]  # signs after a letter or digit are a run of their own
        elif text.isalpha():
            # one run of letters, as the vocabulary writes it
            signs = text if text.isascii() else "".join(map(BYTE_SIGNS.__getitem__, word))
            ids = b"".join([t.id.to_bytes(4, "little") for t in self.pieces.tokenize(signs)])
        else:
            ids = self._whole(text)
        self[word] = ids
        return ids

    def _whole(self, text: str) -> bytes:
        return b"".join([i.to_bytes(4, "little") for i in self.tokenizer.encode(text, add_special_tokens=False).ids])


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> WordEncoder:
    """The worker process's encoder: later tasks find the words that earlier ones met."""
    return WordEncoder(tokenizer_file)


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                     end_token: int = END_TOKEN) -> DataFrame:
    """Pieces of every document: doc_id, piece, start, length, ids_crc32, block, place.

    ``block`` is the task that made the piece and ``place`` the number of
    earlier pieces of the same length in it. A null text counts as empty and
    gives one piece, the end token.
    """
    end = end_token.to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, places, block = _encoder(tokenizer_file), [0] * (capacity + 1), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = encoder.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), block, places[length]))
                    places[length] += 1
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), PIECES.types)], schema=PIECES)

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(pieces, from_arrow_schema(PIECES))


def _fullest(counts: dict[int, int], space: int) -> dict[int, int]:
    """The lengths, each with its number of uses, whose sum comes closest to ``space`` from below."""
    reached, steps = 1, []
    mask = (1 << (space + 1)) - 1
    for length in sorted((x for x in counts if x <= space and counts[x]), reverse=True):
        left, uses = min(counts[length], space // length), 1
        while left:
            uses = min(uses, left)
            steps.append((reached, length, uses))
            reached |= (reached << (length * uses)) & mask
            left -= uses
            uses *= 2
        if reached >> space:
            break
    best, found = reached.bit_length() - 1, {}
    for before, length, uses in reversed(steps):
        if not before >> best & 1:
            found[length] = found.get(length, 0) + uses
            best -= length * uses
    return found


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """Minimum bin slack over the number of pieces of each length.

    Returns fillings in order, each with the number of sequences filled that
    way. A filling is repeated while the lengths that it uses last.
    """
    left, plan = {k: n for k, n in counts.items() if n}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        filling = _fullest(left, capacity - longest)
        left[longest] += 1
        filling[longest] = filling.get(longest, 0) + 1
        times = min(left[k] // n for k, n in filling.items())
        for k, n in filling.items():
            left[k] -= n * times
            if not left[k]:
                del left[k]
        plan.append((times, filling))
    return plan


def _slots(plan: list[tuple[int, dict[int, int]]]) -> dict[int, list[tuple[int, int, int, int]]]:
    """For each length, in order of rank: first rank, first sequence, pieces a sequence, offset of the first."""
    slots: dict[int, list[tuple[int, int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for times, filling in plan:
        offset = 0
        for length in sorted(filling, reverse=True):
            n = filling[length]
            slots.setdefault(length, []).append((used.get(length, 0), sequence, n, offset))
            used[length] = used.get(length, 0) + n * times
            offset += n * length
        sequence += times
    return slots


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece its sequence_id and its offset there; the sequences have no gaps.

    ``pieces`` has the columns of ``tokenized_pieces``. An empty table gives no rows.
    """
    pieces = keep(pieces, "pieces")
    in_block = pieces.groupBy("block", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = in_block.select("block", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    # one row for each length from 1 to capacity at most
    counts = {r["length"]: r["n"] for r in in_block.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = _slots(plan_packing(counts, capacity))
    starts = {length: [s[0] for s in found] for length, found in slots.items()}

    @F.pandas_udf("sequence_id long, offset long")
    def seat(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = []
        for size, r in zip(length.tolist(), rank.tolist()):
            start, sequence, n, offset = slots[size][bisect.bisect_right(starts[size], r) - 1]
            turn, slot = divmod(r - start, n)
            out.append((sequence + turn, offset + slot * size))
        return pd.DataFrame(out, columns=["sequence_id", "offset"], dtype="int64")

    return (pieces.join(first, ["block", "length"])
            .withColumn("seat", seat(F.col("length"), F.col("place") + F.col("first")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "seat.sequence_id", "seat.offset"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its place in the training sequences.

    ``tokenizer_dir`` holds word_bpe_49k.json and defaults to TOKENIZER_DIR.
    """
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise and pack the documents of a table with columns doc_id and text."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(tokenized_pieces(docs, os.path.join(folder, "word_bpe_49k.json")))
