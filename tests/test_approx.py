"""Estimates against exact answers: distinct counts and heavy hitters."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from logtally.operators import approx, traffic, words
from logtally.operators.requests import parse_requests
from logtally.sources import tables


def test_distinct_estimates_within_five_percent(spark, data_dir):
    lines = tables.log_lines(spark, f"{data_dir}/sf0.1")
    req = parse_requests(lines)
    exact = {r.malformed: r.n_hosts for r in traffic.distinct_hosts(req).collect()}["token"]
    est = approx.approx_distinct_hosts(req).first().n_hosts_est
    assert abs(est - exact) <= 0.05 * exact

    daily = {r.day_label: r.n_hosts for r in traffic.daily_distinct_hosts(req).collect()}
    for r in approx.approx_daily_distinct_hosts(req).collect():
        assert abs(r.n_hosts_est - daily[r.day_label]) <= max(0.05 * daily[r.day_label], 0)

    text = tables.text_lines(spark, f"{data_dir}/sf0.1")
    exact_words = words.distinct_words(text).first().n_words
    est_words = approx.approx_distinct_words(text).first().n_words_est
    assert abs(est_words - exact_words) <= 0.05 * exact_words


def _check_heavy_hitters(items: list[str], result, k: int):
    exact = Counter(items)
    t = len(items)
    fifth = sorted(exact.values(), reverse=True)[min(k, len(exact)) - 1]
    listed = {r.url: r.n_est for r in result}
    assert len(listed) <= k
    for url, est in listed.items():
        assert abs(est - exact[url]) <= 0.01 * t
        assert exact[url] >= fifth - 0.02 * t
    for url, n in exact.items():
        if n > fifth + 0.02 * t:
            assert url in listed
    ordered = sorted(result, key=lambda r: (-r.n_est, r.url), reverse=False)
    assert [r.position for r in ordered] == sorted(r.position for r in result)


def test_heavy_hitters_against_brute_force(spark):
    rng = random.Random(11)
    # Made-up 404 URLs: a few hot dead links and a long tail, spread over many partitions.
    items = [f"/hot{i}" for i in range(6) for _ in range(400 * (i + 1))]
    items += [f"/tail{rng.randrange(20000)}" for _ in range(40000)]
    rng.shuffle(items)
    line = 'h - - [01/Jul/2025:00:00:01 -0400] "GET {} HTTP/1.0" 404 -'
    df = spark.createDataFrame(
        [("f", i, line.format(u)) for i, u in enumerate(items)],
        "file_name string, line_no long, value string",
    ).repartition(64)
    result = approx.approx_top_not_found_urls(parse_requests(df), k=5).collect()
    _check_heavy_hitters(items, result, 5)


def test_heavy_hitters_on_logs(spark, data_dir):
    req = parse_requests(tables.log_lines(spark, f"{data_dir}/sf0.1"))
    items = [r.url for r in traffic.with_status(req).select("url").collect()]
    result = approx.approx_top_not_found_urls(req).collect()
    _check_heavy_hitters(items, result, 5)


def test_heavy_hitters_stay_in_the_engine(spark):
    df = spark.createDataFrame([("x",)], "value string")
    plan = approx.approx_top_not_found_urls(parse_requests(df))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan
