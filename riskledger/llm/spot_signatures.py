"""Document fingerprints from spot signatures.

Very common words mark spots in running text. Each spot's signature is the
common word with the chain of the next content words, so navigation,
lists and other parts without such words hardly count. A text with too few spots
to stand for it has the chains from all its content words as signatures instead.
A document's fingerprint is the set of its signatures, and two documents are
compared by the Jaccard likeness of their sets, which the sizes of the sets bound
from above. To find
all alike documents, sets are partitioned by size and meet only in their own
partition and the next, through their rarest signatures.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.llm.common import keep

#: Spots are marked by these: frequent articles and verbs of English, German, French and Spanish.
ANCHORS = ["a", "the", "is", "was", "der", "die", "das", "ist", "le", "la", "les", "est", "el", "los", "es", "un"]
#: Words that no chain holds, besides the anchors.
COMMON = ["and", "of", "to", "in", "that", "it", "for", "on", "be", "with", "as", "by", "this", "are", "an", "at", "from",
          "or", "not", "und", "den", "von", "zu", "mit", "sich", "des", "auf", "für", "im", "dem", "nicht", "ein", "eine",
          "de", "et", "en", "que", "une", "pour", "dans", "qui", "par", "sur", "au", "y", "las", "del", "se", "por", "con",
          "para", "una", "su", "no"]
CHAIN_WORDS = 3
#: A text with fewer different spots than this, or less than one spot for so many content words, has too few.
LEAST_SPOTS = 3
WORDS_PER_SPOT = 20
#: From this Jaccard likeness on, documents are near-duplicates.
LEAST_LIKENESS = 0.8


def _add_signatures(table: DataFrame, text: str, name: str) -> DataFrame:
    """Add the sorted distinct 32-bit signatures of a text column.

    The steps are separate columns so that each is calculated once a row.
    """
    words, marked = f"_{name}_words", f"_{name}_marked"
    raw = F.coalesce(F.col(text), F.lit(""))
    table = table.withColumn(words, F.split(F.lower(raw), r"[^\p{L}\p{N}]+"))

    kept = F.transform(F.filter(words, lambda w: ~w.isin(["", *COMMON])),
                       lambda w: F.when(w.isin(ANCHORS), F.concat(w, F.lit("+"))).otherwise(w))
    # all anchors since the last content word are put before the next one: "is+the+town"
    joined = F.regexp_replace(F.array_join(kept, " "), r"\+ ", "+")
    table = table.withColumn(marked, F.filter(F.split(joined, " "), lambda w: (w != "") & ~F.endswith(w, F.lit("+"))))

    def chain(word: Column, i: Column) -> Column:
        return F.xxhash64(word, *[F.substring_index(F.get(marked, i + k), "+", -1) for k in range(1, CHAIN_WORDS)])

    def chains(word: Column, i: Column) -> Column:
        parts = F.split(word, r"\+")
        anchors = F.slice(parts, F.lit(1), F.size(parts) - 1)
        return F.transform(anchors, lambda a: chain(F.concat(a, F.lit(" "), F.element_at(parts, -1)), i))

    anywhere = F.transform(marked, lambda word, i: chain(F.substring_index(word, "+", -1), i))
    table = table.withColumn(name, F.flatten(F.transform(marked, chains)))
    few = (F.size(F.array_distinct(name)) < LEAST_SPOTS) | (F.size(name) < F.size(marked) / WORDS_PER_SPOT)
    table = table.withColumn(name, F.when(few, anywhere).otherwise(F.col(name)))
    table = table.withColumn(name, F.sort_array(F.array_distinct(F.transform(name, lambda x: x.bitwiseAND(0xFFFFFFFF)))))
    whole = F.when(raw == "", F.array().cast("array<bigint>")).otherwise(F.array(F.xxhash64(raw).bitwiseAND(0xFFFFFFFF)))
    return table.withColumn(name, F.when(F.size(name) > 0, F.col(name)).otherwise(whole)).drop(words, marked)


def fingerprint_text(signatures: Column) -> Column:
    """A set of signatures as text: eight hex digits for each, in ascending order."""
    return F.array_join(F.transform(signatures, lambda s: F.lpad(F.lower(F.hex(s)), 8, "0")), "")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard likeness of two sets of signatures; two empty sets are alike.

    The smaller size over the larger bounds the likeness. Where that is under
    ``least`` the sets aren't compared and the result is 0.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return (F.when(large == 0, 1.0).when((small == 0) | (small / large < least), 0.0)
            .otherwise(common / (F.size(a) + F.size(b) - common)))


def compare_texts(table: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Fingerprint a text and other texts of the same row, and tell how alike they are.

    ``others`` gives a name to each other text column. Added are
    ``fingerprint``, and for each name ``<name>_fingerprint`` and
    ``near_<name>``, the likeness from 0 to 1. Equal texts have equal
    fingerprints. A text without content words has one signature, its own hash;
    an empty or null text has none and is like other empty texts only.
    """
    table = _add_signatures(table, text, "_own")
    for name, column in others.items():
        table = _add_signatures(table, column, f"_{name}")
    added = {"fingerprint": fingerprint_text(F.col("_own"))}
    for name in others:
        added[f"{name}_fingerprint"] = fingerprint_text(F.col(f"_{name}"))
        added[f"near_{name}"] = likeness(F.col("_own"), F.col(f"_{name}"))
    return table.withColumns(added).drop("_own", *[f"_{name}" for name in others])


def similar_documents(docs: DataFrame, least: float = LEAST_LIKENESS) -> tuple[DataFrame, DataFrame]:
    """All documents whose sets of signatures are alike by ``least`` (above 0) or more.

    ``docs`` has doc_id and text. Documents with equal sets form a class named by
    their smallest doc_id. Returned are the members (doc_id, class_id) and the
    links between classes (a, b, likeness; a < b), so copies aren't expanded into
    pairs. Empty and null texts form one class without links; rows without a
    doc_id take no part.

    Sets of such likeness differ in size by a factor of 1 / ``least`` at most, so
    with partitions that wide each set need only meet those of its own and the
    next. They also share a signature among the rarest of either: all but
    ``least`` of a set, and one more.
    """
    marked = _add_signatures(docs.where("doc_id IS NOT NULL").select("doc_id", "text"), "text", "spots")
    marked = keep(marked.select("doc_id", "spots", F.sha2(fingerprint_text(F.col("spots")), 256).alias("print")), "spots")
    classes = keep(marked.groupBy("print").agg(F.min("doc_id").alias("class_id"), F.first("spots").alias("spots")),
                   "spot-classes")
    members = marked.select("doc_id", "print").join(classes.select("print", "class_id"), "print").drop("print")

    each = classes.select("class_id", F.size("spots").alias("size"), F.explode("spots").alias("spot"))
    often = each.groupBy("spot").agg(F.count("*").alias("often")).where("often > 1")  # one of a kind links nothing
    # a set's unshared signatures are its rarest: they aren't listed, but take up places among the rarest
    shared = (each.join(often, "spot").groupBy("class_id", "size")
              .agg(F.sort_array(F.collect_list(F.struct("often", "spot"))).alias("spots")))
    unshared = F.col("size") - F.size("spots")
    rarest = F.col("size") - F.ceil(F.col("size") * least - 1e-9).cast("int") + 1 - unshared
    width = -math.log(least) * 1.001 if least < 1 else 0.001  # a little wider, against rounding
    met = keep(shared.where(rarest > 0).select(
        "class_id", "size", F.floor(F.log("size") / width).alias("part"),
        F.explode(F.slice("spots", F.lit(1), rarest)["spot"]).alias("spot")), "rare-spots")
    larger = met.select(F.col("class_id").alias("b"), F.col("size").alias("b_size"), "spot",
                        F.explode(F.array("part", F.col("part") - 1)).alias("part"))
    met = met.withColumnsRenamed({"class_id": "a", "size": "a_size"}).join(larger, ["part", "spot"])
    fits = (F.struct("a_size", "a") < F.struct("b_size", "b")) & (F.col("a_size") >= F.col("b_size") * least - 1e-9)
    pairs = met.where(fits).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    sets = classes.select("class_id", "spots")
    links = (pairs.join(sets.toDF("a", "a_spots"), "a").join(sets.toDF("b", "b_spots"), "b")
             .select("a", "b", likeness(F.col("a_spots"), F.col("b_spots"), least).alias("likeness"))
             .where(F.col("likeness") >= least))
    return members, links
