"""Running aggregates kept by Structured Streaming, and the tables they feed.

A running aggregate is a streaming ``groupBy(...).agg(...)``: Spark keeps
one state row per key in its state store (versioned in the checkpoint
folder) and, in ``update`` mode, emits after each micro-batch only the keys
that batch changed, with their new totals. Those rows are appended to a
change log: ``<sink>/batch_id=<b>/`` is replaced by a replay of batch ``b``,
so a restart never doubles a change. The current table is the newest row
of every key in the change log.

State and change log grow with the number of distinct keys, never with
the number of lines; a hot key is one state row. Every ``snapshot_every``
batches the sink also folds its log into a snapshot
(``<sink>/_snapshots/upto=<b>/``); readers start from the newest committed
snapshot and fold in only the batches after it, so reading stays
proportional to the keys, not to the age of the stream. Old batches are
left in place for the storage's own retention rules.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtally.session import make_dirs

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk).

    A batch then saves only the state it changed, instead of a snapshot of every partition.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


_PARTITIONS = "spark.sql.shuffle.partitions"

# State is kept in at least so many partitions, in case few executors have registered at the start.
MIN_STATE_PARTITIONS = 16


@contextmanager
def partitions_for_state(spark: SparkSession) -> Iterator[None]:
    """Let a stream started inside keep its state in about one partition for each core.

    Every batch loads and saves the state of all partitions, however few rows it
    has, and adaptive execution can't join small ones: more partitions than cores
    only cost time. The checkpoint holds the number for good, so the session's own
    one stays where it is smaller, or where executors come and go.
    """
    before = spark.conf.get(_PARTITIONS)
    if spark.sparkContext.getConf().get("spark.dynamicAllocation.enabled", "false") != "true":
        cores = spark.sparkContext.defaultParallelism
        spark.conf.set(_PARTITIONS, min(int(before), max(cores, MIN_STATE_PARTITIONS)))
    try:
        yield
    finally:
        spark.conf.set(_PARTITIONS, before)


SNAPSHOTS = "_snapshots"

# Micro-batches between two snapshots of a change log.
DEFAULT_SNAPSHOT_EVERY = 50


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _newest_snapshot(spark: SparkSession, sink: str, upto: int | None = None) -> int | None:
    """The newest snapshot (up to batch ``upto``) whose write committed.

    A committed snapshot folder holds Spark's _SUCCESS marker.
    """
    root, fs = _fs(spark, f"{sink}/{SNAPSHOTS}")
    if not fs.exists(root):
        return None
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(
            spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            found.append(int(name[len("upto="):]))
    found = [b for b in found if upto is None or b <= upto]
    return max(found) if found else None


def change_writer(
    sink: str,
    schema: str,
    keys: Sequence[str],
    snapshot_every: int,
    after_batch: Callable[[], None] | None = None,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that logs each batch's changed rows to ``sink``."""

    def write(changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        if snapshot_every and (batch_id + 1) % snapshot_every == 0:
            spark = changes.sparkSession
            folded = current(spark, sink, schema, keys, upto=batch_id)
            folded.write.mode("overwrite").parquet(f"{sink}/{SNAPSHOTS}/upto={batch_id}")
        if after_batch:
            after_batch()

    return write


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def start_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    snapshot_every: int = DEFAULT_SNAPSHOT_EVERY,
    after_batch: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Start a running ``groupBy(keys).agg(aggregates)`` that logs its changes to ``sink``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: process
    what is available, then stop). ``after_batch`` is called once a batch's
    changes are in the log.
    """
    make_dirs(rows.sparkSession, sink)
    grouped = rows.groupBy(*keys).agg(*aggregates)
    writer = (
        grouped.writeStream.outputMode("update")
        .foreachBatch(change_writer(sink, _ddl(grouped), keys, snapshot_every, after_batch))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    with partitions_for_state(rows.sparkSession):
        return writer.start()


def current(
    spark: SparkSession, sink: str, schema: str, keys: Sequence[str], upto: int | None = None
) -> DataFrame:
    """The newest row of every key in a change log; ``schema`` excludes ``batch_id``.

    ``upto`` limits the fold to batches up to that id (all by default).
    """
    log = spark.read.schema(f"{schema}, batch_id long").parquet(sink)
    snapshot = _newest_snapshot(spark, sink, upto)
    if snapshot is not None:
        base = spark.read.schema(schema).parquet(f"{sink}/{SNAPSHOTS}/upto={snapshot}")
        log = base.withColumn("batch_id", F.lit(snapshot).cast("long")).unionByName(
            log.filter(F.col("batch_id") > snapshot)
        )
    if upto is not None:
        log = log.filter(F.col("batch_id") <= upto)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    if not keys:
        newest = log.agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_row"))
    else:
        newest = log.groupBy(*keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("_row")
        )
    return newest.select(*keys, *[F.col("_row").getField(v).alias(v) for v in values])
