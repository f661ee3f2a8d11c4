"""Stored tables of a warehouse folder, read by name.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``):
``log_lines`` (file_name, line_no, value) for landed log lines,
``log_files`` for delivery notices, ``text_lines`` (file_name, line_no,
value) for plain text and ``documents`` (doc_id, text, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_LINES_SCHEMA = "file_name string, line_no bigint, value string"
TEXT_LINES_SCHEMA = "file_name string, line_no bigint, value string"
LOG_FILES_SCHEMA = (
    "file_name string, server string, log_date date, delivered_at timestamp_ntz, "
    "compression string, line_ending string"
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _table(
    spark: SparkSession, folder: str, name: str, key: list[str], partitions: int | None
) -> DataFrame:
    """A stored table; with ``partitions`` its rows are first dealt out by ``key``.

    Only worth asking for where a table lies in too few files or row groups
    to keep the cluster busy, as every column read is then shuffled.
    """
    table = read_table(spark, folder, name)
    return table.repartition(partitions, *key) if partitions else table


def log_lines(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    return _table(spark, folder, "log_lines", ["file_name", "line_no"], partitions)


def log_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_files")


def text_lines(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    return _table(spark, folder, "text_lines", ["file_name", "line_no"], partitions)


def documents(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    return _table(spark, folder, "documents", ["doc_id"], partitions)
