"""Intermediate results kept as tables in the shared working folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.session import scratch_dir

#: Rows of narrow tables (a key and a few numbers) that may be broadcast: some 20 MB.
BROADCAST_ROWS = 200_000

_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders written since the innermost ``save_result`` began.
_working: ContextVar[list[str] | None] = ContextVar("working_tables", default=None)


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of what runs inside once it has ended."""
    before = spark.conf.get(_CLEAN_SHUFFLES, None)
    spark.conf.set(_CLEAN_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEAN_SHUFFLES)
        else:
            spark.conf.set(_CLEAN_SHUFFLES, before)


def save(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet below the checkpoint folder and read back.

    That cuts the lineage, survives lost executors and tells the optimizer
    the size of what follows. What was shuffled for it is deleted.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    written = _working.get()
    if written is not None:
        written.append(path)
    with _shuffles_removed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def save_result(spark: SparkSession, build: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """The table that ``build`` describes, saved; the tables it saved on its way are deleted."""
    written: list[str] = []
    outer = _working.set(written)
    try:
        df = build()
    finally:
        _working.reset(outer)
    result = save(df, purpose)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for path in written:
        folder = hadoop(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return result


def broadcast_if_small(saved: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A narrow saved table marked for broadcast if its counted rows allow it.

    A larger one is left to a shuffle join, which adaptive execution splits
    where a key is hot.
    """
    return F.broadcast(saved) if saved.count() <= rows else saved
