"""What the operators of this package share: tables, kept results, labelled samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.session import new_run_dir, ship_package


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def keep(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` once to the shared working folder and read it back.

    Later steps then start from files that every executor sees, so a lost
    executor costs no recomputation, and the planner knows their true size.
    """
    path = f"{new_run_dir(df.sparkSession, kind)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_bucket(doc_id: str, buckets: int) -> Column:
    """crc32 of the id's text modulo ``buckets``; a null id counts as -1."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % buckets, F.lit(-1))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int
                    ) -> tuple[list[tuple[str, int]], dict[int, int]]:
    """At most ``per_class`` whole texts of each class, and the size of each class.

    Rows are chosen by a hash of their id. A document labelled more than once
    counts once, with its largest label; labels other than 0 and 1 are left out.
    """
    clean = (labels.where(F.col(label).isin(0, 1)).groupBy("doc_id")
             .agg(F.max(label).cast("int").alias("label")))
    sizes = {r["label"]: r["count"] for r in clean.groupBy("label").count().collect()}
    picked = None
    for k in sorted(sizes):
        part = clean.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        picked = part if picked is None else picked.unionByName(part)
    if picked is None:
        return [], {}
    # at most 2 * per_class rows of (id, label), whatever the table's size
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(picked), "doc_id")
            .groupBy("doc_id", "label").agg(F.max("text").alias("text"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").collect())
    return [(r["text"], r["label"]) for r in rows], sizes


__all__ = ["id_bucket", "keep", "labelled_sample", "read_table", "ship_package"]
