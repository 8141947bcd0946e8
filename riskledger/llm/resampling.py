"""Choose documents that resemble a target collection, by importance resampling.

Words and runs of words are hashed into buckets. A bucket's gain is the log
ratio of its share in the target to its share in the corpus; a document's weight
is the mean gain of its features, and random noise that depends only on its id
turns the weights into a draw without replacement.

Texts repeat themselves in lines: menus, notices, whole copies. No feature of one
line holds a line break, so texts are cut into lines, and the features of every
distinct line are computed once, kept, and counted as often as the line occurs.
Runs of words that cross a line break belong to no line; they are taken from the
distinct whole texts and added separately.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.llm.common import keep, read_table, ship_package
from riskledger.operators.ordering import with_positions

BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
#: A segment that makes up more than one in so many is joined by broadcast; there are fewer of these than this number.
RARE = 10_000
# in UTF-8: digits, a-z and every character beyond ASCII
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def _words(text: str) -> list[bytes]:
    return _WORD.findall(text.encode().lower())


def line_features(text: str, longest: int) -> list[bytes]:
    """All runs of 1 to ``longest`` words of a line, joined by one space."""
    words = _words(text)
    return words + [b" ".join(words[i:i + k]) for k in range(2, longest + 1) for i in range(len(words) - k + 1)]


def crossing_features(text: str, longest: int) -> list[bytes]:
    """The runs of 2 to ``longest`` words of a text that don't lie in one line."""
    words, line = [], []
    for number, part in enumerate(text.split("\n")):
        found = _words(part)
        words += found
        line += [number] * len(found)
    return [b" ".join(words[i:i + k]) for k in range(2, longest + 1)
            for i in range(len(words) - k + 1) if line[i] != line[i + k - 1]]


def segments(texts: DataFrame, longest: int) -> DataFrame:
    """One row for every line of every text and, for runs of words, one for the whole text: crossing, segment.

    Further columns are kept. A null text counts as empty, which is one empty line.
    """
    text = F.coalesce("text", F.lit(""))
    parts = F.transform(F.split(text, "\n"), lambda s: F.struct(F.lit(False).alias("crossing"), s.alias("segment")))
    if longest > 1:
        parts = F.concat(parts, F.array(F.struct(F.lit(True).alias("crossing"), text.alias("segment"))))
    others = [c for c in texts.columns if c != "text"]
    return texts.select(*others, F.inline(parts))


def _key() -> Column:
    return F.unhex(F.md5(F.concat(F.col("crossing").cast("string"), "segment").cast("binary")))


def segment_features(texts: DataFrame, buckets: int, longest: int) -> DataFrame:
    """A written table of the distinct segments: key, times (how often each occurs), n_words, features.

    ``features`` holds the buckets of all features, four bytes each.
    """
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n_words, features = [], []
            for crossing, text in zip(batch["crossing"], batch["segment"]):
                found = crossing_features(text, longest) if crossing else line_features(text, longest)
                n_words.append(0 if crossing else len(_words(text)) if longest > 1 else len(found))
                features.append((np.fromiter(map(zlib.crc32, found), "<u4", len(found)) % buckets).astype("<u4").tobytes())
            yield pd.DataFrame({"key": batch["key"], "times": batch["times"], "n_words": n_words, "features": features})

    distinct = segments(texts, longest).groupBy("crossing", "segment").agg(F.count(F.lit(1)).alias("times"))
    return keep(distinct.withColumn("key", _key()).mapInPandas(
        hashed, "key binary, times long, n_words long, features binary"), "segments")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts, from the distinct segments."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            sizes = batch["features"].map(len).to_numpy() // 4
            np.add.at(total, np.frombuffer(b"".join(batch["features"]), "<u4"), np.repeat(batch["times"].to_numpy(), sizes))
        some = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": some, "n": total[some]})

    out = np.zeros(buckets, np.int64)
    rows = features.select("times", "features").mapInPandas(count, "bucket int, n long")
    for r in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row a bucket at most
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log ratio of its smoothed shares in target and corpus, floored."""
    ours, theirs, m = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (ours + m) / ((s + 1) * (theirs + m))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def segment_gains(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """A written table of what each distinct segment adds to a text: key, times, n_words, n_features, gain."""
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n = batch["features"].map(len).to_numpy(np.int64) // 4
            running = np.r_[0, gains[np.frombuffer(b"".join(batch["features"]), "<u4")].cumsum()]
            ends = n.cumsum()
            yield batch[["key", "times", "n_words"]].assign(n_features=n, gain=running[ends] - running[ends - n])

    return keep(features.mapInPandas(add_up, "key binary, times long, n_words long, n_features long, gain long"),
                "segment-gains")


def importance_weights(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS,
                       longest: int = LONGEST_RUN) -> DataFrame:
    """Weight of every row of ``docs`` towards the texts of ``target``: row, doc_id, n_words, n_features, weight.

    ``row`` numbers the rows. ``weight`` is the floored mean gain of a text's
    features, 0 where it has none. Repeated rows each get a weight; with an
    empty target only the smoothing speaks.
    """
    ship_package(docs.sparkSession)
    # numbered once and written, so that a row keeps its number
    links = keep(segments(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), longest)
                 .select("row", "doc_id", _key().alias("key")), "document-segments")
    ours = segment_features(docs.select("text"), buckets, longest)
    theirs = segment_features(target.select("text"), buckets, longest)
    gained = segment_gains(ours, bucket_gains(bucket_counts(ours, buckets), bucket_counts(theirs, buckets)))
    # a segment that makes up a good part of all rows would land in one task: there are few of these
    common = F.broadcast(gained.where(F.col("times") * RARE > links.count()).drop("times"))
    joined = links.join(common, "key").unionByName(
        links.join(common.select("key"), "key", "left_anti").join(gained.drop("times"), "key"))
    summed = joined.groupBy("row", "doc_id").agg(*[F.sum(c).alias(c) for c in ("n_words", "n_features", "gain")])
    mean = F.when(F.col("n_features") == 0, 0).otherwise(F.expr("(gain - pmod(gain, n_features)) div n_features"))
    return summed.select("row", "doc_id", "n_words", "n_features", mean.cast("long").alias("weight"))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
             seed: int = SEED, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` or more, likelier the more they resemble the target.

    Returns every row's doc_id, n_features, weight, score and rank (from 1 in
    the order of the draw, null where not drawn). ``score`` is the weight plus
    noise from a hash of seed and id, so the highest scores are a draw without
    replacement by weight. Ties go to the smaller doc_id. A null doc_id has no
    noise, so neither score nor rank.
    """
    weights = importance_weights(docs, target, buckets, longest)
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.ln(-F.ln((h.cast("double") + 0.5) / 4294967296)))
    scored = keep(weights.withColumn("score", F.col("weight") + noise.cast("long")), "weights")
    able = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    drawn = scored.where(able).count() * percent // 100
    placed = with_positions(scored.where(able), [F.desc("score"), F.asc("doc_id"), F.asc("row")], "rank")
    everyone = placed.unionByName(scored.where(~able).withColumn("rank", F.lit(None).cast("long")))
    return everyone.select("doc_id", "n_features", "weight", "score",
                           F.when(F.col("rank") <= drawn, F.col("rank")).cast("long").alias("rank"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents table, drawn by likeness to the benchmark texts; every document gets a row."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
