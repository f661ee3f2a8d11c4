"""Incremental ingest: load each newly delivered log file once, run after run.

Delivery notices (``log_files`` rows) land as Parquet files in a notice
folder. A run has two steps:

1. A Structured Streaming query copies the names of newly noticed files into
   ``<state>/noticed``; its checkpoint makes stops and restarts safe.
2. Noticed files that have landed and are not in ``<state>/loaded`` are read
   and parsed, a bounded number at a time. Each load writes its rows to
   ``<table>/batch_id=n`` (replacing that folder) and then its names to
   ``<state>/loaded/batch_id=n``; one that was cut short is done again under
   the same number, so nothing is lost or doubled.

Repeated notices and second deliveries add nothing; a resent file under a new
name is a new file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.plans.ingest import REQUEST_COLUMNS, STORED_SCHEMA, by_day, stored_rows
from logtally.session import make_dirs, qualified_path, save_checkpoint
from logtally.sources.files import read_numbered_lines
from logtally.sources.tables import LOG_FILES_SCHEMA

LOADED_SCHEMA = "file_name string, batch_id long"

#: Files read by one load; a run makes as many loads as it needs.
FILES_PER_LOAD = 1000


def _literal(path: str) -> str:
    """A path the file reader takes as is, not as a glob pattern."""
    for ch in "\\*?[]{}":
        path = path.replace(ch, "\\" + ch)
    return path


def _exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def _load(spark: SparkSession, names: list[str], landing_root: str, table: str, loaded: str, load_id: int) -> None:
    """Add the lines of some landed files to the request table, then note them as loaded."""
    root = qualified_path(spark, landing_root).rstrip("/")
    lines = read_numbered_lines(spark, [root + _literal(name) for name in names], landing_root)
    by_day(stored_rows(lines)).write.mode("overwrite").partitionBy("is_valid", "day").parquet(
        f"{table}/batch_id={load_id}"
    )
    spark.createDataFrame([(name,) for name in names], "file_name string").write.mode("overwrite").parquet(
        f"{loaded}/batch_id={load_id}"
    )


def _load_noticed(spark: SparkSession, noticed: str, landing_root: str, table: str, loaded: str, size: int) -> None:
    """Load every noticed file that has landed and isn't loaded, ``size`` files at a time."""
    known = spark.read.schema(LOADED_SCHEMA).parquet(loaded)
    # A load that was cut short left no names, so its id is used again and its lines replaced.
    load_id = (known.agg(F.max("batch_id")).first()[0] or 0) + 1
    names = spark.read.schema(LOADED_SCHEMA).parquet(noticed).select("file_name").distinct()
    open_names = save_checkpoint(names.join(known.select("file_name"), "file_name", "left_anti"))
    root, chunk = qualified_path(spark, landing_root).rstrip("/"), []
    for row in open_names.toLocalIterator():
        if _exists(spark, root + row["file_name"]):
            chunk.append(row["file_name"])
        if len(chunk) == size:
            _load(spark, chunk, landing_root, table, loaded, load_id)
            load_id, chunk = load_id + 1, []
    if chunk:
        _load(spark, chunk, landing_root, table, loaded, load_id)


def run_incremental_ingest(
    spark: SparkSession,
    notices_dir: str,
    landing_root: str,
    table: str,
    state: str,
    max_files_per_trigger: int = 100,
    files_per_load: int = FILES_PER_LOAD,
) -> None:
    """Take in the notices that arrived since the last run and load their files, then stop.

    ``notices_dir`` holds notice Parquet files, ``landing_root`` the landed
    log files (a notice's ``file_name`` is its path below that folder),
    ``table`` the request table and ``state`` the job's own progress.
    A stream copies the names of noticed files into ``state``; then those not
    loaded yet are loaded. A file that isn't there stays open and is loaded
    by the first run that finds it.
    """
    noticed, loaded = f"{state}/noticed", f"{state}/loaded"
    for folder in (noticed, loaded, table):
        make_dirs(spark, folder)

    def note(notices: DataFrame, batch_id: int) -> None:
        notices.select("file_name").distinct().write.mode("overwrite").parquet(f"{noticed}/batch_id={batch_id}")

    notices = spark.readStream.schema(LOG_FILES_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        notices.parquet(notices_dir)
        .writeStream.foreachBatch(note)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    _load_noticed(spark, noticed, landing_root, table, loaded, files_per_load)


def read_loaded_requests(spark: SparkSession, table: str) -> DataFrame:
    """The request table written by incremental runs."""
    schema = f"{STORED_SCHEMA}, batch_id long"
    return spark.read.schema(schema).parquet(table).select(*REQUEST_COLUMNS)
