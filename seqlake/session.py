"""Session helpers: table loading and the shared scratch folder.

Jobs that write files or cut lineage use the folder named by ``spark.checkpoint.dir``, which
on a cluster points at shared storage every executor can reach. Only a local session without
that setting gets a private temporary folder, so tests can run unconfigured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Files that one task of a partitioned write keeps open.
OPEN_FILES = 8

_LOCAL_FALLBACK: dict[str, str] = {}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output and checkpoints.

    Reads ``spark.checkpoint.dir``. A local-mode session without it gets a fresh temporary
    folder (also registered as the checkpoint folder); a cluster session without it is an
    error, because a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _LOCAL_FALLBACK:
        return _LOCAL_FALLBACK[key]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running seqlake jobs")
    root = tempfile.mkdtemp(prefix="seqlake-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root + "/checkpoints")
    _LOCAL_FALLBACK[key] = root
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    sc = spark.sparkContext
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(shared_root(spark) + "/checkpoints")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the shared root for one job run."""
    return f"{shared_root(spark)}/runs/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Write ``df`` as Parquet under the shared root and read it back, cutting its lineage.

    Used by iterative jobs: each round starts from saved data, so plans stay small and a lost
    executor only repeats the current round.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_partitions(rows: DataFrame, path: str, column: str, keep_others: bool = False) -> None:
    """Save ``rows`` at ``path`` with one folder for each value of ``column``.

    They replace the whole table or, with ``keep_others``, only the folders that they fill.

    Spark sorts all rows before such a write unless a task may keep several files open. A task
    with more than ``OPEN_FILES`` values sorts only the rows of the others.
    """
    conf, name = rows.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, str(OPEN_FILES))
    try:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if keep_others else "static").partitionBy(column).parquet(path)
    finally:
        conf.set(name, before)


def spread_partitions(spark: SparkSession) -> int:
    """Partition count for a stage whose output is far larger than its input.

    Adaptive execution sizes partitions by input bytes, which packs a small input that
    explodes (chunks into k-mers) into a handful of tasks; an explicit count is kept as is.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)
