"""Read landed text files (plain or gzip) as line tables.

Spark's text source picks the codec from the file name, so plain and
``.gz`` files mix under one glob. Lines are cut at LF only: a CR right
before the LF is part of the line end and is removed, while a CR anywhere
else stays in the line. A path or glob that matches nothing raises
``PATH_NOT_FOUND``.

Plain and bzip2 files are split across tasks by size. A compressed file
that cannot be split (gzip and the like) is read by one task, so when one
is larger than a split (``spark.sql.files.maxPartitionBytes``) its lines
are spread over many tasks by a hash exchange right after reading, and
the parsing that follows is shared out instead of piling onto that task.
The files are told apart by their metadata, which prunes the scans, so
every file is still read once and small files never go through the
exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.session import bytes_setting, path_component, save_checkpoint

# Above this many file splits the split table is joined with a shuffle
# instead of being broadcast; each split row is a path, a file name and four
# longs (about 25 MB at the limit).
BROADCAST_SPLIT_LIMIT = 100_000

SPLIT_MISMATCH = (
    "the files were split differently on the second read, so line numbers "
    "cannot be assigned; keep spark.sql.leafNodeDefaultParallelism fixed"
)


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _text_scan(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    scan = spark.read.option("lineSep", "\n").text(_as_list(paths))
    # A folder without files reads as an empty table; a job that replaces its output must not run on it.
    if not len(scan._jdf.inputFiles()):
        raise FileNotFoundError(f"no file matches {paths}")
    return scan


def _without_final_cr(value: str = "value"):
    return F.regexp_replace(F.col(value), "\r\\z", "")


# Extensions of codecs Hadoop cannot split (bzip2 can be split).
UNSPLITTABLE_SUFFIXES = (".gz", ".deflate", ".lz4", ".snappy", ".zst")


def _large_unsplittable(spark: SparkSession):
    name = F.col("_metadata.file_name")
    unsplittable = name.endswith(UNSPLITTABLE_SUFFIXES[0])
    for suffix in UNSPLITTABLE_SUFFIXES[1:]:
        unsplittable = unsplittable | name.endswith(suffix)
    limit = bytes_setting(spark, "spark.sql.files.maxPartitionBytes")
    return unsplittable & (F.col("_metadata.file_size") > limit)


def _spread(rows: DataFrame, key: list[str]) -> DataFrame:
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, *key)


def read_lines(
    spark: SparkSession, paths: str | Sequence[str], keep_final_cr: bool = False
) -> DataFrame:
    """One row per line of every matched file, repeats kept: ``value``.

    A carriage return that ends a line is part of its line break and dropped,
    unless ``keep_final_cr`` says that it belongs to the text. It is an error
    if no file matches.
    """
    value = F.col("value") if keep_final_cr else _without_final_cr().alias("value")
    scan = _text_scan(spark, paths)
    large = _large_unsplittable(spark)
    small_files = scan.filter(~large).select(value)
    large_files = scan.filter(large).select(
        F.col("_metadata.file_path").alias("_path"),
        F.monotonically_increasing_id().alias("_row"),
        value,
    )
    return small_files.unionByName(_spread(large_files, ["_path", "_row"]).select("value"))


def _decoded_path(path_col):
    # Spark reports file paths URL-encoded (a space as %20). Decode them, but
    # keep a literal '+' (the decoder would read it as a space).
    return F.url_decode(F.regexp_replace(path_col, r"\+", "%2B"))


def _relative_name(spark: SparkSession, path_col, root: str | None):
    path = _decoded_path(path_col)
    if root is None:
        return path
    # Compare paths without scheme and authority (file:/, file:///, hdfs://nn/).
    prefix = path_component(spark, root).rstrip("/")
    plain = F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.when(
        plain.startswith(prefix + "/"), F.substring(plain, len(prefix) + 1, 1 << 30)
    ).otherwise(path)


def _pin_split_planning(spark: SparkSession) -> None:
    # Spark sizes file splits from the cluster's current core count unless
    # this is set; pinning it makes both reads below plan the same splits
    # even when executors come and go in between.
    if spark.conf.get("spark.sql.leafNodeDefaultParallelism", None) is None:
        spark.conf.set(
            "spark.sql.leafNodeDefaultParallelism", str(spark.sparkContext.defaultParallelism)
        )


def _number(spark: SparkSession, text: DataFrame, root: str | None) -> DataFrame | None:
    """Numbered lines of the files ``text`` reads; None when it reads none."""
    scan = text.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        _without_final_cr().alias("value"),
    )
    splits = scan.groupBy("_path", "_block").agg(
        F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = save_checkpoint(
        splits.select(
            "_path",
            "_block",
            _relative_name(spark, F.col("_path"), root).alias("_name"),
            "_first_row",
            "_n",
            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        )
    )
    n_splits = splits.count()
    if n_splits == 0:
        return None
    if n_splits <= BROADCAST_SPLIT_LIMIT:
        splits = F.broadcast(splits)
    numbered = scan.join(splits, ["_path", "_block"], "left")
    offset = F.col("_row") - F.col("_first_row")
    mismatch = F.col("_first_row").isNull() | (offset < 0) | (offset >= F.col("_n"))
    fail = F.raise_error(F.lit(SPLIT_MISMATCH))
    line_no = F.when(mismatch, fail.cast("bigint")).otherwise(offset + F.col("_before") + 1)
    return numbered.select(
        F.coalesce(F.col("_name"), fail.cast("string")).alias("file_name"),
        line_no.alias("line_no"),
        "value",
    )


def read_numbered_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    root: str | None = None,
) -> DataFrame:
    """Lines with their origin: ``file_name, line_no, value``.

    ``line_no`` is the 1-based line number within the file. A text scan
    reads each file split in order within one task, so a row's number is
    its position in its split plus the lines of the file's earlier splits.
    A first read counts lines per split and works out the file's name (one
    small row per split, not per line, checkpointed); the second read takes
    names and numbers by joining that table, broadcast while the split
    count is below ``BROADCAST_SPLIT_LIMIT``. Both reads must plan the same splits:
    split planning is pinned for the session, and a row whose split or
    position does not match fails the job rather than get a wrong number.
    Gzip files are never split.

    With ``root`` given, ``file_name`` is the path below that folder
    (``/a/b.gz`` for ``<root>/a/b.gz``); otherwise it is the full path.
    """
    _pin_split_planning(spark)
    text = _text_scan(spark, paths)
    large = _large_unsplittable(spark)
    small_files = _number(spark, text.filter(~large), root)
    large_files = _number(spark, text.filter(large), root)
    if large_files is None:
        return small_files if small_files is not None else _number_empty(spark)
    large_files = _spread(large_files, ["file_name", "line_no"])
    return large_files if small_files is None else small_files.unionByName(large_files)


def _number_empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "file_name string, line_no bigint, value string")
