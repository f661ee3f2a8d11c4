"""Merging delivery notices into the file registry."""

from __future__ import annotations

import datetime as dt
import random

from logtally.operators.registry import merge_notices
from logtally.plans import file_registry

SCHEMA = ("file_name string, server string, log_date date, delivered_at timestamp_ntz, "
          "compression string, line_ending string")

T0 = dt.datetime(2025, 7, 2, 1, 0)
D = dt.date(2025, 7, 1)

# Made-up notices: repeats, a later second delivery, and ties at the latest time.
NOTICES = [
    ("/a.gz", "edge-a1", D, T0, "gzip", "LF"),
    ("/a.gz", "edge-a1", D, T0, "gzip", "LF"),
    ("/a.gz", "edge-a1", D, T0 + dt.timedelta(days=3), None, "LF"),
    ("/b", "edge-b2", D, T0, None, "CRLF"),
    ("/b", "edge-b2", D, T0, "none", "CRLF"),
    ("/c", "edge-c1", D, T0, "none", "LF"),
    ("/c", "edge-c9", D, T0, "none", "LF"),
]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_notice_wins_and_nulls_lose(spark):
    got = {r.file_name: r for r in merge_notices(None, spark.createDataFrame(NOTICES, SCHEMA)).collect()}
    a = got["/a.gz"]
    assert (a.n_notices, a.first_delivered_at, a.last_delivered_at) == (3, T0, T0 + dt.timedelta(days=3))
    assert a.compression is None  # the latest notice did not say
    assert got["/b"].compression == "none"
    assert got["/c"].server == "edge-c9"


def test_batches_and_order_do_not_matter(spark):
    whole = _rows(merge_notices(None, spark.createDataFrame(NOTICES, SCHEMA)))
    rng = random.Random(3)
    for _ in range(3):
        shuffled = NOTICES[:]
        rng.shuffle(shuffled)
        registry = None
        for i in range(0, len(shuffled), 2):
            batch = spark.createDataFrame(shuffled[i:i + 2], SCHEMA)
            registry = merge_notices(registry, batch)
        assert _rows(registry) == whole


def test_stored_registry_upserts_batches_once(spark, workdir):


    registry = f"{workdir}/registry"
    assert file_registry.read_registry(spark, registry).count() == 0
    batches = [NOTICES[:3], NOTICES[3:5], NOTICES[5:]]
    for batch_id, rows in enumerate(batches):
        assert file_registry.upsert_batch(spark, spark.createDataFrame(rows, SCHEMA), registry, batch_id)
    # A retried batch changes nothing.
    assert not file_registry.upsert_batch(spark, spark.createDataFrame(batches[1], SCHEMA), registry, 1)
    whole = _rows(merge_notices(None, spark.createDataFrame(NOTICES, SCHEMA)))
    assert _rows(file_registry.read_registry(spark, registry)) == whole


def test_batches_in_any_order_with_retries_give_the_same_registry(spark, workdir):
    # Made-up notices in three batches of one delivery each.
    when = dt.datetime(2025, 7, 2)
    batches = [
        [(f"/f{i}", "edge-a1", when.date(), when + dt.timedelta(hours=i), None, "LF")] for i in range(3)
    ]
    every = spark.createDataFrame([row for rows in batches for row in rows], SCHEMA)
    want = sorted(tuple(r) for r in merge_notices(None, every).collect())
    for batch_id in (0, 2, 1):
        notices = spark.createDataFrame(batches[batch_id], SCHEMA)
        assert file_registry.upsert_batch(spark, notices, f"{workdir}/registry", batch_id)
        assert not file_registry.upsert_batch(spark, notices, f"{workdir}/registry", batch_id)
    assert sorted(tuple(r) for r in file_registry.read_registry(spark, f"{workdir}/registry").collect()) == want
