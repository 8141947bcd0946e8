"""Session defaults and the shared working folder.

Jobs that persist state (models, checkpoints, sink tables) write below the
folder the cluster names in ``spark.checkpoint.dir``; it must be visible to
every executor. Only a local-mode session without that setting gets a fresh
private folder.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # remove checkpoint files once the plans that wrote them are gone
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "riskledger", extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for persisted state, taken from the session.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder) and
    makes sure Spark's own checkpoints go there too. Only when neither is
    set and the master is local does it make a private folder and register
    it as the checkpoint folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if path:
            sc.setCheckpointDir(path)
        elif sc.master.startswith("local"):
            path = tempfile.mkdtemp(prefix="riskledger-")
            sc.setCheckpointDir(path)
            spark.conf.set("spark.checkpoint.dir", path)
        else:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = path or sc.getCheckpointDir()
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh, uniquely named folder below the shared working folder."""
    import uuid

    base = work_dir(spark)
    path = f"{base}/riskledger/{kind}/{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever storage the path names."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def stored_table(spark: SparkSession, path: str):
    """The Parquet table at ``path``, or None where nothing has been written yet.

    A finished write leaves a _SUCCESS file, a stream's file sink its log;
    without either the folder is missing or half-written. Any error in reading
    a table that is there goes to the caller.
    """
    if path_exists(spark, f"{path}/_SUCCESS") or path_exists(spark, f"{path}/_spark_metadata"):
        return spark.read.parquet(path)
    return None


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def spread(df: DataFrame, key: str, rows_per_task: int = 10_000) -> DataFrame:
    """The rows of a table dealt evenly to all cores, each share in order of ``key``.

    For costly work per row: files may hold all rows in one row group, or be one
    more than the cores, which then wait for the last. Few rows stay as they are.
    """
    tasks = min(df.sparkSession.sparkContext.defaultParallelism, df.count() // rows_per_task)
    return df if tasks < 2 else df.repartition(tasks, key).sortWithinPartitions(key)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors' Python workers.

    Jobs that run Python inside tasks (isolation forest, attributions,
    stateful stream steps) call this once per context; it zips the package
    on the driver and adds it with ``addPyFile``, which Spark copies to every
    executor. Where the package is installed on the cluster it is harmless.
    """
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_riskledger_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = work_dir(spark).removeprefix("file:")
    # the zip is built on the driver; Spark's file server hands it to executors
    folder = new_run_dir(spark, "package").removeprefix("file:") if "://" not in base else \
        tempfile.mkdtemp(prefix="riskledger-pkg-")
    target = os.path.join(folder, "riskledger.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(target)
    sc._riskledger_shipped = True
