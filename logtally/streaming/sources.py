"""Streaming sources: line tables arriving as Parquet files in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.sources.tables import LOG_LINES_SCHEMA, TEXT_LINES_SCHEMA


def _parquet_stream(
    spark: SparkSession, folder: str, schema: str, max_files_per_trigger: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def log_line_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Arriving log lines: ``file_name, line_no, value``."""
    return _parquet_stream(spark, folder, LOG_LINES_SCHEMA, max_files_per_trigger)


def text_line_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Arriving text lines: ``file_name, line_no, value``."""
    return _parquet_stream(spark, folder, TEXT_LINES_SCHEMA, max_files_per_trigger)
