"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes what the one before kept: documents of low quality go, toxic
ones go, of near-duplicates one stays, and the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.llm.common import keep, read_table
from riskledger.llm.packing import pack_documents
from riskledger.llm.quality import fit_quality
from riskledger.llm.simhash import drop_near_duplicates
from riskledger.llm.toxicity import THRESHOLD, fit_toxicity

MIN_QUALITY = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score is 0.5 or more; all columns and rows stay as they are."""
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.where(model.score(F.col("text")) >= MIN_QUALITY)


def keep_civil(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is under 0.3; all columns and rows stay as they are."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.where(model.score(F.col("text")) < THRESHOLD)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents, each with its place in the training sequences."""
    return pack_documents(docs)


STAGES = [("quality", keep_good), ("toxicity", keep_civil), ("near-duplicates", keep_distinct),
          ("packing", pack_sequences)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), name)
    return docs
