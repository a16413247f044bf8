"""Where jobs keep intermediate tables, and small file-system helpers.

Intermediate tables (checkpoints, scratch outputs of self-contained queries)
live under the session's checkpoint folder, ``spark.checkpoint.dir``, which on
a cluster must be shared storage. Only a local-mode session without that
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting one only where none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripmart-checkpoints-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage; intermediate tables are kept there")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/scratch/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint folder and read it back.

    This cuts the lineage: later steps read the stored rows, so values that
    depend on evaluation order are computed exactly once, a lost executor
    costs no recomputation, and the optimizer sees the real size of the
    result when it picks a join strategy.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Hadoop can reach."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def observed_count(observation: Observation) -> int:
    """The count observed as ``n``; an input without partitions reports nothing, which is 0."""
    try:
        return int(observation.get.get("n") or 0)
    except Py4JJavaError:
        return 0


def list_directory(spark: SparkSession, directory: str, recursive: bool = False) -> list[tuple[str, int, int]]:
    """``(path, length, modification_ms)`` of the files in ``directory``.

    Unlike Spark's file sources this keeps zero-byte files and names that
    start with '_' or '.', which an ingestion run must still see. Only file
    metadata is listed; a missing directory raises.
    """
    p, fs = _hadoop_path(spark, directory)
    if not fs.exists(p):
        raise FileNotFoundError(f"source directory not found: {directory}")
    out: list[tuple[str, int, int]] = []
    it = fs.listFiles(p, bool(recursive))
    while it.hasNext():
        st = it.next()
        out.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    return out
