"""The file registry kept on storage, upserted one batch of notices at a time.

Every upsert makes a new version, ``<registry>/version-<n>-batch-<b>/``: the
newest committed version merged with the notices of batch ``b``
(``operators.registry.merge_notices``). A version counts once Spark's
``_SUCCESS`` marker is there. The names also tell which batches are in, so a
retried batch never counts its notices twice, and batches may come in any
order. Versions are never rewritten in place, so readers always see a
complete registry. One upsert runs at a time.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from logtally.operators.registry import REGISTRY_COLUMNS, merge_notices

REGISTRY_SCHEMA = (
    "file_name string, server string, log_date date, compression string, line_ending string, "
    "first_delivered_at timestamp_ntz, last_delivered_at timestamp_ntz, n_notices bigint"
)


def _versions(spark: SparkSession, registry: str) -> dict[int, int]:
    """The batch that each committed version added, by version."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(registry)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    found = {}
    for status in fs.listStatus(root):
        name = re.fullmatch(r"version-(\d+)-batch-(\d+)", status.getPath().getName())
        if name and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found[int(name[1])] = int(name[2])
    return found


def _path(registry: str, version: int, batch_id: int) -> str:
    return f"{registry}/version-{version}-batch-{batch_id}"


def read_registry(spark: SparkSession, registry: str) -> DataFrame:
    """The newest committed registry (empty when nothing was upserted yet)."""
    versions = _versions(spark, registry)
    if not versions:
        return spark.createDataFrame([], REGISTRY_SCHEMA)
    newest = max(versions)
    return spark.read.schema(REGISTRY_SCHEMA).parquet(_path(registry, newest, versions[newest]))


def upsert_batch(spark: SparkSession, notices: DataFrame, registry: str, batch_id: int) -> bool:
    """Merge batch ``batch_id`` of notices into the registry; False if it was already in."""
    versions = _versions(spark, registry)
    if batch_id in versions.values():
        return False
    merged = merge_notices(read_registry(spark, registry), notices).select(*REGISTRY_COLUMNS)
    merged.write.mode("overwrite").parquet(_path(registry, max(versions, default=0) + 1, batch_id))
    return True
