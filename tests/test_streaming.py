"""Streaming jobs stopped and restarted give the batch answers."""

from __future__ import annotations

import pytest

from logtally.operators import traffic, words
from logtally.operators.requests import parse_requests
from logtally.plans import report
from logtally.streaming import alerts, jobs, sources
from logtally.streaming import state as state_tables

from .helpers import bag

LINE = 'h{} - - [{:02d}/Jul/2025:00:00:01 -0400] "GET /u{} HTTP/1.0" {} {}'


def _made_up_lines(n: int):
    # Made-up log lines with late days, repeats and malformed rows mixed in.
    out = []
    for i in range(n):
        status = 404 if i % 3 == 0 else 200
        out.append(LINE.format(i % 17, 1 + (i * 7) % 28, i % 11, status, i if i % 5 else "-"))
        if i % 50 == 0:
            out.append("junk line")
        if i % 40 == 0:
            out.append(out[-1])
    return out


@pytest.fixture()
def arrivals(spark, workdir):
    values = _made_up_lines(900)
    df = spark.createDataFrame(
        [("f", i + 1, v) for i, v in enumerate(values)], "file_name string, line_no long, value string"
    )
    return df, df.randomSplit([1.0] * 4, 5), workdir


def _run(spark, parts, workdir, start):
    feed, sink, ckpt = f"{workdir}/feed", f"{workdir}/sink", f"{workdir}/ckpt"
    for chunk in (parts[:1], parts[1:]):
        for p in chunk:
            p.coalesce(1).write.mode("append").parquet(feed)
        start(sources.log_line_stream(spark, feed, 1), sink, ckpt).awaitTermination()
    # A run with nothing new changes nothing.
    start(sources.log_line_stream(spark, feed, 1), sink, ckpt).awaitTermination()
    return sink


def test_not_found_by_day(spark, arrivals):
    df, parts, workdir = arrivals
    sink = _run(spark, parts, workdir, jobs.start_not_found_by_day)
    assert bag(jobs.read_not_found_by_day(spark, sink).collect()) == bag(
        traffic.not_found_by_day(parse_requests(df)).collect()
    )


def test_top_urls_and_report(spark, arrivals):
    df, parts, workdir = arrivals
    sink = _run(spark, parts, workdir, jobs.start_traffic_summary)
    assert bag(jobs.read_traffic_report(spark, sink).collect()) == bag(
        report.traffic_report(parse_requests(df)).collect()
    )


def test_hosts_and_bytes(spark, arrivals, workdir):
    df, parts, _ = arrivals
    req = parse_requests(df)
    sink = _run(spark, parts, f"{workdir}/h", jobs.start_host_flags)
    assert bag(jobs.read_distinct_hosts(spark, sink).collect()) == bag(traffic.distinct_hosts(req).collect())
    sink = _run(spark, parts, f"{workdir}/b", jobs.start_total_bytes)
    assert jobs.read_total_bytes(spark, sink).collect() == traffic.total_bytes(req).collect()
    sink = _run(spark, parts, f"{workdir}/p", jobs.start_requests_per_host)
    assert bag(jobs.read_requests_per_host(spark, sink).collect()) == bag(
        traffic.requests_per_host(req).collect()
    )


def test_ingest_exactly_once(spark, arrivals):
    df, parts, workdir = arrivals
    table = _run(spark, parts, workdir, jobs.start_request_ingest)
    got = jobs.read_ingested(spark, table)
    assert got.count() == df.count()
    assert bag(got.collect()) == bag(parse_requests(df).collect())


def test_ingest_writes_one_file_for_a_small_day(spark, arrivals):
    import glob

    df, _, workdir = arrivals
    feed, table = f"{workdir}/feed", f"{workdir}/table"
    df.repartition(4).write.parquet(feed)
    jobs.start_request_ingest(sources.log_line_stream(spark, feed), table, f"{workdir}/ckpt").awaitTermination()
    days = glob.glob(f"{table}/is_valid=*/day=*")
    assert len(days) == 5  # four days, and the malformed lines
    assert len(glob.glob(f"{table}/is_valid=*/day=*/*.parquet")) == len(days)
    assert jobs.read_ingested(spark, table).count() == df.count()


def test_word_counts(spark, workdir):
    lines = spark.createDataFrame(
        [("t", i, v) for i, v in enumerate(["a b", "", "b  c", "   ", "a"] * 20)],
        "file_name string, line_no long, value string",
    )
    parts = lines.randomSplit([1.0, 1.0, 1.0], 3)
    feed, sink, ckpt = f"{workdir}/feed", f"{workdir}/sink", f"{workdir}/ckpt"
    for p in parts:
        p.coalesce(1).write.mode("append").parquet(feed)
        jobs.start_word_counts(sources.text_line_stream(spark, feed, 1), sink, ckpt).awaitTermination()
    assert bag(jobs.read_word_counts(spark, sink).collect()) == bag(words.word_counts(lines).collect())


def test_empty_sink_reads_as_zero(spark, workdir):
    feed = f"{workdir}/feed"
    spark.createDataFrame([], "file_name string, line_no long, value string").write.parquet(feed)
    sink = f"{workdir}/sink"
    jobs.start_total_bytes(sources.log_line_stream(spark, feed), sink, f"{workdir}/c").awaitTermination()
    assert jobs.read_total_bytes(spark, sink).collect()[0].total_bytes == 0


def test_snapshots_fold_the_change_log(spark, arrivals):
    from pyspark.sql import functions as F

    from logtally.streaming import state

    df, parts, workdir = arrivals
    feed, sink, ckpt = f"{workdir}/feed", f"{workdir}/sink", f"{workdir}/ckpt"

    def start():
        hosts = parse_requests(sources.log_line_stream(spark, feed, 1))
        return state.start_running_aggregate(
            hosts, ["host"], [F.count(F.lit(1)).alias("n")], sink, ckpt, snapshot_every=2
        )

    for p in parts:
        p.coalesce(1).write.mode("append").parquet(feed)
        start().awaitTermination()
    assert state._newest_snapshot(spark, sink) is not None
    got = state.current(spark, sink, "host string, n long", ["host"])
    assert bag(got.collect()) == bag(traffic.requests_per_host(parse_requests(df)).collect())


def test_batch_replayed_after_a_crash_counts_once(spark, arrivals):
    import os

    df, parts, workdir = arrivals
    feed, ckpt = f"{workdir}/feed", f"{workdir}/ckpt"
    sink, table = f"{workdir}/sink", f"{workdir}/table"
    for p in parts:
        p.coalesce(1).write.mode("append").parquet(feed)
    jobs.start_requests_per_host(sources.log_line_stream(spark, feed, 1), sink, ckpt).awaitTermination()
    jobs.start_request_ingest(sources.log_line_stream(spark, feed, 1), table, f"{ckpt}-i").awaitTermination()
    # Forget the last commit, as if each job died after writing its output but before committing.
    for folder in (ckpt, f"{ckpt}-i"):
        commits = f"{folder}/commits"
        last = max(int(n) for n in os.listdir(commits) if n.isdigit())
        os.remove(f"{commits}/{last}")
        if os.path.exists(f"{commits}/.{last}.crc"):
            os.remove(f"{commits}/.{last}.crc")
    jobs.start_requests_per_host(sources.log_line_stream(spark, feed, 1), sink, ckpt).awaitTermination()
    jobs.start_request_ingest(sources.log_line_stream(spark, feed, 1), table, f"{ckpt}-i").awaitTermination()
    req = parse_requests(df)
    assert bag(jobs.read_requests_per_host(spark, sink).collect()) == bag(
        traffic.requests_per_host(req).collect()
    )
    assert jobs.read_ingested(spark, table).count() == df.count()


@pytest.mark.parametrize("start", [
    jobs.start_host_flags, jobs.start_not_found_by_url, jobs.start_requests_per_host,
    jobs.start_word_counts, jobs.start_not_found_by_day, alerts.start_dead_link_alerts,
])
def test_state_has_no_more_partitions_than_cores_need(spark, workdir, start):
    feed = f"{workdir}/feed"
    lines = [("f", i, v) for i, v in enumerate(_made_up_lines(60))]
    spark.createDataFrame(lines, "file_name string, line_no long, value string").coalesce(1).write.parquet(feed)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "150")
    try:
        query = start(sources.log_line_stream(spark, feed), f"{workdir}/sink", f"{workdir}/ckpt")
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "150"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    (state,) = query.lastProgress["stateOperators"]
    assert state["numRowsTotal"] > 0
    assert state["numShufflePartitions"] <= max(state_tables.MIN_STATE_PARTITIONS, spark.sparkContext.defaultParallelism)
