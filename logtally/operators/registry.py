"""A registry of landed log files built from at-least-once delivery notices.

A notice says a file landed: ``file_name, server, log_date, delivered_at,
compression, line_ending``. Notices repeat, and a file that lands again
gets a later notice. The registry keeps one current row per file:

* ``first_delivered_at`` / ``last_delivered_at``: earliest and latest notice,
* ``n_notices``: all its notices, exact repeats included,
* ``server, log_date, compression, line_ending``: from the latest notices;
  among several at that instant a value beats null and the greatest value
  wins.

Each attribute is kept as ``max(struct(delivered_at, value))``: struct
order compares the time first, and null sorts below any value. That
merge is associative and commutative, so notices can be merged in any
order and in any number of batches, and a registry row merges with new
notices exactly like the notices it came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTRIBUTES = ["server", "log_date", "compression", "line_ending"]

REGISTRY_COLUMNS = [
    "file_name",
    *ATTRIBUTES,
    "first_delivered_at",
    "last_delivered_at",
    "n_notices",
]


def _as_registry_rows(notices: DataFrame) -> DataFrame:
    return notices.select(
        "file_name",
        *ATTRIBUTES,
        F.col("delivered_at").alias("first_delivered_at"),
        F.col("delivered_at").alias("last_delivered_at"),
        F.lit(1).cast("bigint").alias("n_notices"),
    )


def merge_notices(registry: DataFrame | None, notices: DataFrame) -> DataFrame:
    """Upsert a batch of notices into a registry (``None`` for an empty one)."""
    rows = _as_registry_rows(notices)
    if registry is not None:
        rows = registry.select(*REGISTRY_COLUMNS).unionByName(rows)
    merged = rows.groupBy("file_name").agg(
        F.min("first_delivered_at").alias("first_delivered_at"),
        F.max("last_delivered_at").alias("last_delivered_at"),
        F.sum("n_notices").alias("n_notices"),
        *[
            F.max(F.struct(F.col("last_delivered_at"), F.col(a))).getField(a).alias(a)
            for a in ATTRIBUTES
        ],
    )
    return merged.select(*REGISTRY_COLUMNS)
