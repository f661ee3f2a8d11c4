"""Ordered results with an explicit ``position`` column.

A top-k is limited first (Spark plans ``orderBy().limit(k)`` as a bounded
per-partition heap, ``TakeOrderedAndProject``) and only its k rows are
numbered. Per-group top-k filters on a row number that Spark pre-limits
on the map side of the shuffle. Numbering a whole result of any size
(``number_rows``) sorts it across partitions and adds per-partition
offsets, so no task ever holds more than its own partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.session import save_checkpoint


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``position`` 1..k first.

    ``order`` must be total (end with a unique key) so ties are settled.
    """
    first = df.orderBy(*order).limit(k)
    return with_position(first, order)


def with_position(small: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Number the rows of a result of at most a few rows (a top-k) 1..n in ``order``.

    The numbering window has no partition key, so it runs in one task.
    """
    w = Window.orderBy(*order)
    return small.select(F.row_number().over(w).cast("bigint").alias("position"), "*")


def number_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Number the rows of a result of any size 1..n in ``order`` (``order`` total).

    The result is saved, range-partitioned and sorted, each row tagged with its
    partition and its place in it, and checkpointed so the order is fixed; a
    row's number is its place in its partition plus the rows of all earlier
    partitions, and those offsets are one row per partition, small enough to
    broadcast.
    """
    tagged = save_checkpoint(
        save_checkpoint(df).orderBy(*order).select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    per_part = tagged.groupBy("_part").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = tagged.join(F.broadcast(offsets), "_part")
    position = F.col("_row") - F.col("_first") + F.col("_before") + 1
    return numbered.select(position.cast("bigint").alias("position"), *df.columns)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column]
) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, with ``position``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (
        df.select("*", F.row_number().over(w).cast("bigint").alias("position"))
        .filter(F.col("position") <= k)
    )
