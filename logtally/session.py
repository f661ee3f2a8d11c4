"""Session helpers: where jobs keep their working files.

Jobs that cut lineage or stage intermediate tables write below the shared
folder the cluster names in ``spark.checkpoint.dir``. On a local master
with no such setting a fresh temporary folder is used; on a cluster the
setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up on first use when running locally."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logtally-checkpoint-"))
    return sc.getCheckpointDir()


def save_checkpoint(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder and read back, lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def qualified_path(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path, as Spark reports file paths."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toUri().toString()


def path_component(spark: SparkSession, path: str) -> str:
    """The path part of a fully qualified path, without scheme or authority."""
    jvm = spark.sparkContext._jvm
    return jvm.java.net.URI(qualified_path(spark, path)).getPath()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder (and its parents) on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop_path)


_BYTE_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
               "g": 1 << 30, "gb": 1 << 30, "t": 1 << 40, "tb": 1 << 40}


def bytes_setting(spark: SparkSession, key: str) -> int:
    """A size setting such as ``128m`` or ``134217728b``, in bytes."""
    text = spark.conf.get(key).strip().lower()
    digits = text.rstrip("bkmgt")
    return int(digits) * _BYTE_UNITS[text[len(digits):]]
