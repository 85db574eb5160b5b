"""Where jobs keep state and cut lineage.

Jobs write checkpoints, streaming state and intermediate tables under the
shared folder the session names in ``spark.checkpoint.dir``. On a cluster that
must be a distributed file system every executor can reach; a machine-local
temporary folder would be lost with its executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; an error if none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder (e.g. on HDFS or an object store)"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: the plan restarts from stored data, not from lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the checkpoint root and read again.

    Like ``cut_lineage``, but columnar and compressed: for intermediate tables
    that are large or read more than once with few of their columns.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def complete_subfolders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the subfolders of ``path`` starting with ``prefix`` that hold a ``_SUCCESS`` marker.

    Uses the Hadoop file system of the path, so it works on any store Spark
    can write to (HDFS, object stores, local disk).
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    names = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(name)
    return sorted(names)
