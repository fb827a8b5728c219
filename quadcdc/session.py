"""Spark session settings and the shared working folder.

Jobs that write tables (change log, snapshots, checkpoints of streaming
queries) put them under the folder the cluster names in
``spark.checkpoint.dir``, which on a cluster must be shared storage.  Only a
local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let adaptive execution coalesce the partitions of persisted intermediates too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Remove a checkpoint's files once nothing refers to it, so a long-running service does not fill the shared folder.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "quadcdc",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings every job here assumes (UTC, adaptive execution)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session (``spark.checkpoint.dir``, or the context's
    checkpoint directory).  A local session without one gets a new temporary
    folder; a cluster session without one is an error, because a folder on
    one machine is not visible to the others.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="quadcdc-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from the written copy.

    Used where one intermediate result feeds several outputs, so that it is
    computed once; the reliable checkpoint also cuts the lineage, so a lost
    executor does not force a recomputation from the raw inputs.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def written(df: DataFrame) -> Iterator[DataFrame]:
    """Write ``df`` to a new folder and read it from there inside the ``with`` block; the folder is removed after it.

    For a decoded batch that feeds several outputs.  A cached partition is as large as the decoded rows of one
    input split and is read whole by one task; files are split again for each output, which reads only its columns.
    """
    spark = df.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(run_folder(spark, "batch"))
    try:
        df.write.parquet(folder.toString())
        yield spark.read.schema(df.schema).parquet(folder.toString())
    finally:
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
