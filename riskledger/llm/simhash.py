"""Near-duplicates by SimHash fingerprints that differ in few bits.

Every text gets a 64-bit fingerprint of its word shingles. Fingerprints are
embedded as vectors of bit counts, one per 4-bit segment: changing a bit moves
one count by one, so the Manhattan distance of two vectors never exceeds the
number of differing bits. A range join on the grid of these vectors finds the
fingerprints that have any other within reach; only those are then verified
exactly, bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.llm.common import keep, read_table, ship_package
from riskledger.llm.components import connected_components

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2
SEGMENTS = 16
#: Two ways to cut 64 bits into segments of four: neighbouring bits, and bits that are 16 apart.
GRIDS = [[0xF << (4 * s) for s in range(SEGMENTS)], [0x0001000100010001 << s for s in range(SEGMENTS)]]


def _fingerprint(text: str, width: int) -> int:
    """Signed 64-bit SimHash of a text's shingles (words between ASCII white space, A-Z lower-cased)."""
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) <= width:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.array(list(map(xxhash.xxh64_intdigest, shingles, repeat(SEED))), "<u8")
    bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        part = hashes[i:i + 65536].view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(bits * 2 > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """64-bit fingerprint of a text: each bit is the majority over the hashes of its shingles.

    A text shorter than a shingle counts as one; a text without words, or
    null, has fingerprint 0.
    """
    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprint(F.coalesce(text, F.lit("")))


def _grid_cell(fingerprint: Column, masks: list[int]) -> Column:
    """The fingerprint's cell in the grid: its bit count in every segment, three bits a count."""
    cell = F.lit(0).cast("long")
    for s, mask in enumerate(masks):
        signed = mask - (1 << 64) if mask >> 63 else mask
        count = F.bit_count(fingerprint.bitwiseAND(F.lit(signed).cast("long")))
        cell = cell + F.shiftleft((count + 1).cast("long"), 3 * s)  # 1 to 5, so one step either way fits
    return cell


def _cells_in_reach(cell: Column) -> Column:
    """The cell and all that are one step away.

    Two vectors at Manhattan distance 2 or less have one of these in common:
    the cell of one of them, or one half-way.
    """
    steps = [1 << (3 * s) for s in range(SEGMENTS)]
    return F.array(cell, *[cell + x for x in steps], *[cell - x for x in steps])


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links that connect distinct fingerprints at 2 or fewer differing bits: columns a and b.

    ``fingerprints`` has one column ``fp`` without repeats. The links are not
    all such pairs, but they join exactly the same fingerprints: two that
    differ in 2 bits or fewer are both within one bit of some value, and all
    that are within one bit of a value (65 at most) are linked to one of them.
    """
    near = fingerprints
    for masks in GRIDS:  # a link keeps both of its ends in either grid; the second one sorts out chance meetings
        cells = (near.select("fp", _grid_cell(F.col("fp"), masks).alias("cell"))
                 .select("fp", F.explode(_cells_in_reach(F.col("cell"))).alias("cell")))
        crowded = cells.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1").select("cell")
        near = keep(cells.join(crowded, "cell", "left_semi").select("fp").distinct(), "near-fingerprints")
    flips = F.array(F.lit(0).cast("long"), *[F.shiftleft(F.lit(1).cast("long"), i) for i in range(64)])
    around = near.select("fp", F.explode(F.transform(flips, lambda bit: F.col("fp").bitwiseXOR(bit))).alias("value"))
    hubs = around.groupBy("value").agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1)
    return (hubs.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).where("a <> b").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint and group of every row: doc_id, fp, component_id.

    Rows are linked when their fingerprints differ in 2 bits or fewer;
    ``component_id`` is the smallest doc_id that links lead to, a row's own
    included. Rows with equal fingerprints are compared once, however many
    they are. Repeated rows are kept; a null doc_id counts only where its
    group has no other, and then the group's id is null.
    """
    ship_package(docs.sparkSession)
    marked = keep(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    distinct = keep(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    parts = connected_components(fingerprint_links(distinct.select("fp")))
    linked = distinct.join(parts, distinct["fp"] == parts["node"])
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    regrouped = linked.join(smallest, "component").select(F.col("fp").alias("node"), "component_id")
    groups = keep(distinct.join(regrouped, distinct["fp"] == regrouped["node"], "left")
                  .select("fp", F.coalesce("component_id", "first_id").alias("component_id")), "groups")
    return marked.join(groups, "fp")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id, with all its columns.

    Of rows that repeat a kept doc_id one stays. Rows without a doc_id stay
    only where no other row of their group has one.
    """
    groups = near_duplicate_groups(docs, shingle_words)
    stays = F.col("doc_id").eqNullSafe(F.col("component_id"))
    ids = keep(groups.groupBy("doc_id").agg(F.count_if(stays).alias("copies")), "document-ids")
    # fewer documents go than stay: where the list of those is small enough to broadcast, no text is shuffled
    gone = keep(ids.where("copies = 0").select(F.col("doc_id").alias("gone_id")), "dropped-documents")
    left = docs.join(gone, F.col("doc_id").eqNullSafe(F.col("gone_id")), "left_anti")
    return left.dropDuplicates(["doc_id"]) if ids.where("copies > 1").head(1) else left


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document.

    Returns doc_id, fingerprint and component_id; repeated rows each get a
    row, an empty table gives none.
    """
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
