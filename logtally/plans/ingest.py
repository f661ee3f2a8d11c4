"""Ingest jobs: landed log files into the typed request table.

The request table is Parquet, partitioned by ``is_valid`` and ``day``.
Malformed lines sit under ``is_valid=false`` with their original text in
``value`` (null for well-formed lines), so one pass over the input writes
both the request table and the quarantine: readers of well-formed
requests prune to ``is_valid=true``, the quarantine is the other
partition, and questions about a range of days prune by ``day``. A task
reads whole files and each landed file holds one or two days, so the
day partitioning needs no shuffle and writes few files per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.requests import parse_requests
from logtally.sources.files import read_numbered_lines

REQUEST_COLUMNS = [
    "file_name", "line_no", "is_valid", "host", "day_label", "day", "url", "status", "bytes",
]

STORED_SCHEMA = (
    "file_name string, line_no bigint, host string, day_label string, url string, "
    "status int, bytes bigint, value string, is_valid boolean, day date"
)


def stored_rows(lines: DataFrame) -> DataFrame:
    """Parsed rows in storage layout; ``lines`` has ``file_name, line_no, value``."""
    parsed = parse_requests(lines, keep_value=True)
    return parsed.select(
        "file_name", "line_no", "host", "day_label", "url", "status", "bytes",
        F.when(~F.col("is_valid"), F.col("value")).alias("value"),
        "is_valid", "day",
    )


def by_day(rows: DataFrame) -> DataFrame:
    """Rows of a day brought together before the write, so that a day is a few files.

    Spark splits a day that is too large for one task and joins small ones.
    """
    return rows.hint("rebalance", "is_valid", "day")


def write_request_table(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Parse ``lines`` and write the request table (and its quarantine) to ``path``."""
    by_day(stored_rows(lines)).write.mode(mode).partitionBy("is_valid", "day").parquet(path)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).parquet(path)


def read_request_table(spark: SparkSession, path: str) -> DataFrame:
    """The request table at ``path``, malformed lines included."""
    return _stored(spark, path).select(*REQUEST_COLUMNS)


def read_valid_requests(spark: SparkSession, path: str) -> DataFrame:
    """Only the well-formed requests (reads the ``is_valid=true`` partition)."""
    return _stored(spark, path).filter(F.col("is_valid")).select(*REQUEST_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Malformed lines with their origin: ``file_name, line_no, value``."""
    return _stored(spark, path).filter(~F.col("is_valid")).select("file_name", "line_no", "value")


def ingest_files(
    spark: SparkSession, paths: str | Sequence[str], table: str, root: str | None = None
) -> DataFrame:
    """Read landed files by path or glob, parse and write the request table.

    The table at ``table`` is replaced, so running the job again leaves
    the same rows. ``root`` makes file names relative to the landing folder.
    Returns the written table, read back.
    """
    write_request_table(read_numbered_lines(spark, paths, root), table)
    return read_request_table(spark, table)


def quarantine_malformed(lines: DataFrame, table: str) -> DataFrame:
    """Write ``lines`` to a request table whose malformed rows form the quarantine.

    Returns the quarantine: ``file_name, line_no, value`` of every malformed
    line, text unchanged. Rerunning replaces both, so nothing doubles.
    """
    write_request_table(lines, table)
    return read_quarantine(lines.sparkSession, table)
