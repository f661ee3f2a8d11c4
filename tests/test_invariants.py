"""Relations that must hold between answers, whatever the data."""

from __future__ import annotations

from pyspark.sql import functions as F

from logtally.operators import traffic
from logtally.operators.requests import parse_requests
from logtally.sources import tables


def _requests(spark, data_dir):
    return parse_requests(tables.log_lines(spark, f"{data_dir}/sf0.01"))


def test_counts_add_up(spark, data_dir):
    req = _requests(spark, data_dir)
    total = traffic.not_found_total(req).first().n
    assert traffic.not_found_by_url(req).agg(F.sum("n")).first()[0] == total
    assert traffic.not_found_by_day(req).agg(F.sum("n")).first()[0] == total
    lines = req.count()
    assert traffic.requests_per_host(req).agg(F.sum("n")).first()[0] == lines
    hosts = {r.malformed: r.n_hosts for r in traffic.distinct_hosts(req).collect()}
    assert traffic.requests_per_host(req).count() == hosts["token"]
    assert traffic.requests_per_host_bucket(req).count() == hosts["bucket"]
    by_day = traffic.bytes_by_day(req).agg(F.sum("total_bytes")).first()[0]
    assert by_day == traffic.total_bytes(req).first().total_bytes


def test_doubling_input_doubles_counts_not_hosts(spark, data_dir):
    lines = tables.log_lines(spark, f"{data_dir}/sf0.01")
    once, twice = parse_requests(lines), parse_requests(lines.unionByName(lines))
    assert traffic.not_found_total(twice).first().n == 2 * traffic.not_found_total(once).first().n
    assert (traffic.total_bytes(twice).first().total_bytes
            == 2 * traffic.total_bytes(once).first().total_bytes)
    assert sorted(traffic.distinct_hosts(twice).collect()) == sorted(
        traffic.distinct_hosts(once).collect()
    )


def test_repartitioning_changes_nothing(spark, data_dir):
    lines = tables.log_lines(spark, f"{data_dir}/sf0.01")
    a = traffic.not_found_top_urls(parse_requests(lines)).collect()
    b = traffic.not_found_top_urls(parse_requests(lines.repartition(13))).collect()
    assert a == b


def test_empty_input(spark):
    empty = spark.createDataFrame([], "file_name string, line_no long, value string")
    req = parse_requests(empty)
    assert traffic.not_found_total(req).first().n == 0
    assert traffic.total_bytes(req).first().total_bytes == 0
    assert traffic.not_found_top_urls(req).count() == 0
    assert {r.malformed: r.n_hosts for r in traffic.distinct_hosts(req).collect()} == {
        "token": 0, "bucket": 0, "drop": 0
    }


def test_ties_settled_by_url_descending(spark):
    # Made-up lines: three URLs tie on two 404s each.
    line = 'h - - [01/Jul/2025:00:00:01 -0400] "GET {} HTTP/1.0" 404 -'
    values = [line.format(u) for u in ["/a", "/b", "/c", "/a", "/b", "/c", "/z"]]
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)],
                               "file_name string, line_no long, value string")
    top = traffic.not_found_top_urls(parse_requests(df), k=2).collect()
    assert [(r.position, r.url, r.n) for r in top] == [(1, "/c", 2), (2, "/b", 2)]


def test_numbering_many_rows_across_partitions(spark):
    from logtally.operators.ranking import number_rows

    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") * 7919 % 5000).cast("string").alias("label")
    )
    want = sorted(r.label for r in df.collect())
    ordered = sorted(number_rows(df, [F.asc("label")]).collect(), key=lambda r: r.position)
    assert [r.position for r in ordered] == list(range(1, 5001))
    assert [r.label for r in ordered] == want


def test_sessions_split_at_long_gaps_across_buckets_and_zones(spark):
    # Made-up requests of two hosts; times cross 30-minute bucket edges and zones.
    line = 'h{} - - [01/Jul/2025:{} {}] "GET /a HTTP/1.0" 200 1'
    values = [
        line.format(1, "10:00:00", "+0000"),
        line.format(1, "10:29:59", "+0000"),  # same session, next bucket edge nearby
        line.format(1, "10:45:00", "+0000"),  # 15 min later: same session
        line.format(1, "07:20:00", "-0400"),  # 11:20 UTC: 35 min later, new session
        line.format(1, "11:50:00", "+0000"),  # exactly 30 min: same session
        line.format(1, "11:50:00", "+0000"),  # repeat: same session
        line.format(2, "00:00:00", "+0000"),
        line.format(2, "23:59:59", "+0000"),  # a day apart: two sessions
        "junk",
    ]
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)],
                               "file_name string, line_no long, value string")
    got = {r.host: (r.n_sessions, r.n_requests)
           for r in traffic.session_counts(parse_requests(df, details=True)).collect()}
    assert got == {"h1": (2, 6), "h2": (2, 2)}
