"""Allow and block lists for URLs as cascades of Bloom filters.

A Bloom filter finds every listed key but also lets some others pass. Since all
keys that the corpus can ask for are known, the ones that pass wrongly are
encoded in a second filter, the listed ones that this catches by mistake in a
third, and so on until no mistake is left. The filters then answer exactly for
every key of the corpus, without a join: they travel with the plan as constants.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.llm.common import keep

MAX_FILTER_BITS = 1 << 27
LATER_BITS_PER_KEY = 1.44
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _positions(key: Column, level: int, hashes: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(hashes)]


@dataclass
class BloomFilter:
    """One level: its bits as 64-bit words, written as text so that the plan holds one constant."""

    level: int
    hashes: int
    bits: int
    words: str

    def contains(self, key: Column) -> Column:
        words = F.split(F.lit(self.words), ",").cast("array<bigint>")
        found = F.lit(True)
        for at in _positions(key, self.level, self.hashes, self.bits):
            word = F.get(words, F.floor(at / 64).cast("int"))
            found = found & (F.call_function("shiftrightunsigned", word, (at % 64).cast("int")).bitwiseAND(1) == 1)
        return found


def _build_filter(keys: DataFrame, level: int, count: int, bits_per_key: float) -> BloomFilter:
    bits = 64 * max(1, math.ceil(count * bits_per_key / 64))
    if bits > MAX_FILTER_BITS:
        raise ValueError(f"a filter of {bits} bits is larger than the {MAX_FILTER_BITS} that every task may hold")
    hashes = max(1, round(bits_per_key * math.log(2)))
    at = keys.select(F.explode(F.array(*_positions(F.col("key"), level, hashes, bits))).alias("at"))
    rows = (at.groupBy(F.floor(F.col("at") / 64).alias("word"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("at") % 64).cast("int"))).alias("bits")).collect())
    words = [0] * (bits // 64)
    for r in rows:
        words[r["word"]] = r["bits"]
    return BloomFilter(level, hashes, bits, ",".join(map(str, words)))


@dataclass
class FilterCascade:
    """Exact membership for all keys of the universe that it was built over."""

    levels: list[BloomFilter]

    def contains(self, key: Column) -> Column:
        """True for listed keys, false for the other keys of the universe and for null."""
        answer = F.lit(False)
        for i, level in reversed(list(enumerate(self.levels))):
            # a key that passes an odd number of levels is listed
            answer = level.contains(key) & ~answer if i < len(self.levels) - 1 else level.contains(key)
        return F.coalesce(answer & key.isNotNull(), F.lit(False))


def build_cascade(listed: DataFrame, universe: DataFrame) -> FilterCascade:
    """Cascade for the keys of ``listed`` among those of ``universe``.

    Both have a column ``key``; repeats and nulls do not matter, and listed
    keys outside the universe are allowed. The first filter is sized so that
    it lets about as many wrong keys pass as there are listed ones. All filters
    together take a few bits a listed key; beyond ``MAX_FILTER_BITS`` for one of
    them an error is raised, since every task holds them.
    """
    inside = keep(listed.where(F.col("key").isNotNull()).select("key").distinct(), "listed-keys")
    size = inside.count()
    if not size:
        return FilterCascade([])
    total = universe.agg(F.approx_count_distinct("key")).first()[0]
    levels = [_build_filter(inside, 0, size, max(2.0, LATER_BITS_PER_KEY * math.log2(max(2.0, total / size))))]
    wrong = universe.select("key").where(levels[0].contains(F.col("key"))).distinct()
    others, own = keep(wrong.join(inside, "key", "left_anti"), "wrong-keys"), inside
    while (count := others.count()):
        levels.append(_build_filter(others, len(levels), count, LATER_BITS_PER_KEY))
        own, others = others, keep(own.where(levels[-1].contains(F.col("key"))), "wrong-keys")
    return FilterCascade(levels)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER), F.regexp_extract(url, pattern, 2)


def apply_url_rules(pages: DataFrame, block: list[str], allow: list[str], default: str = "allow") -> DataFrame:
    """Judge every URL: page_id, host, path, rule, verdict.

    A rule is a host and the start of a path, like ``example.com/de/``. It
    fits the host and its subdomains, where the path starts as the rule's
    does. Of several the longest decides, of equally long ones that with the
    longer host, and block where both lists have it. A URL that no rule fits
    gets ``default``. Rules are parameters of the plan; a URL gives one key
    for each number of host labels and each path length that rules have.
    """
    spark = pages.sparkSession
    host, path = split_url(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    rules = [r for r in {*block, *allow} if r.partition("/")[0]]
    labels = sorted({r.partition("/")[0].count(".") + 1 for r in rules})
    lengths = sorted({len(r) - r.index("/") if "/" in r else 0 for r in rules})

    # a host or path that is shorter than asked for gives a key that another combination gives too
    keys = F.array(*[F.struct(F.length(suffix).alias("host_size"), F.concat(suffix, F.substring("path", 1, k)).alias("key"))
                     for suffix in (F.substring_index("host", ".", -n) for n in labels) for k in lengths])
    if not rules:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    universe = judged.select(F.explode(keys).alias("k")).select("k.key")
    cascades = {name: build_cascade(spark.range(1).select(F.explode(F.array(*map(F.lit, rows)).cast("array<string>"))
                                                          .alias("key")), universe)
                for name, rows in (("block", block), ("allow", allow))}

    def judge(k: Column) -> Column:
        verdict = (F.when(cascades["block"].contains(k["key"]), F.lit("block"))
                   .when(cascades["allow"].contains(k["key"]), F.lit("allow")))
        return F.struct(F.length(k["key"]).alias("size"), k["host_size"].alias("host_size"), k["key"].alias("rule"),
                        verdict.alias("verdict"))

    best = judged.withColumn("best", F.array_max(F.filter(F.transform(keys, judge), lambda x: x["verdict"].isNotNull())))
    return best.select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                       F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
