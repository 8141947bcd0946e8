"""Readers for the application tables.

Each table is a Parquet dataset ``<data_dir>/<name>.parquet`` (a single file
or a folder of part files). Readers are lazy; Catalyst prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

APP_TABLES = (
    "card_transactions",
    "erp_transactions",
    "predictions",
    "alerts",
    "alert_events",
    "vendor_profiles",
    "vendor_changes",
    "audit_logs",
    "request_batches",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table as a file stream, files taken in arrival order.

    The path is given as a one-name glob so the same call works whether the
    table is one file or a folder of part files.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def transactions(spark: SparkSession, data_dir: str, columns: list[str] | None = None,
                 start=None, end=None) -> DataFrame:
    """ERP transactions, one row per id.

    The feed is at-least-once: rows sharing an id are identical copies, so
    any one of them stands for the transaction. The optional window filter
    runs before the dedup, so it reaches the Parquet scan. With ``columns``
    only those are read and the copies collapse with a hash ``distinct``
    (combined map-side); when the feature map is needed, which cannot be a
    grouping key, the dedup keeps one row per id instead.
    """
    df = read_table(spark, data_dir, "erp_transactions")
    if start is not None or end is not None:
        from riskledger.operators.windowing import in_window

        df = df.where(in_window("created_at", start, end))
    if columns is None:
        return df.dropDuplicates(["id"])
    cols = list(dict.fromkeys(["id", *columns]))
    df = df.select(*cols)
    if "pca_features" in cols:
        return df.dropDuplicates(["id"])
    # dealt out by id, copies lie together, and a join on id needs no further shuffle
    return df.repartition("id").distinct()


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")


def alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alerts")


def vendor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vendor_profiles")


def audit_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audit_logs")


def card_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions")
