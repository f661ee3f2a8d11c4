"""Small made-up inputs with the rows they must give."""

from __future__ import annotations

import datetime
import os

import pytest

from logtally.operators import traffic
from logtally.operators.requests import parse_requests
from logtally.plans import incremental, ingest, report, wordcount
from logtally.sources.files import read_lines, read_numbered_lines
from logtally.streaming import jobs as streams

LINE = 'h{} - - [{}:00:00:01 +0000] "GET {} HTTP/1.0" {} {}'


def _requests(spark, *fields):
    rows = [("f", i, LINE.format(*each)) for i, each in enumerate(fields)]
    return parse_requests(spark.createDataFrame(rows, "file_name string, line_no bigint, value string"))


def test_byte_tokens_with_control_characters_are_no_numbers(spark):
    tokens = ["12", "+7", "-", "\x0012", "12\x01", "12x", "9" * 30]
    got = _requests(spark, *[(i, "01/Jul/2025", "/a", 200, token) for i, token in enumerate(tokens)])
    assert [r.bytes for r in got.orderBy("line_no").collect()] == [12, 7, None, None, None, None, None]


def test_one_day_under_several_labels_counts_once(spark):
    days = ["01/Jul/2025", "01/JUL/2025", "01/jul/2025", "02/Jul/2025"]
    got = traffic.dead_link_days(_requests(spark, *[(1, day, "/x", 404, "-") for day in days])).collect()
    assert [(r.url, r.n, r.n_days) for r in got] == [("/x", 4, 2)]
    assert got[0].first_day == datetime.date(2025, 7, 1)


def test_rates_first_seen_hosts_and_status_classes(spark):
    requests = _requests(
        spark, (1, "01/Jul/2025", "/a", 200, 5), (1, "01/Jul/2025", "/b", 404, "-"),
        (1, "02/Jul/2025", "/a", 200, 7), (2, "02/Jul/2025", "/a", 304, "-"),
    )
    rates = {r.day_label: (r.n_requests, r.n_not_found, r.rate) for r in traffic.not_found_rate_by_day(requests).collect()}
    assert rates == {"01/Jul/2025": (2, 1, 0.5), "02/Jul/2025": (2, 0, 0.0)}
    top = traffic.top_urls_by_bytes(requests).collect()
    assert top[0].url == "/a" and top[0].position == 1


def test_no_file_is_an_error_and_leaves_earlier_results(spark, workdir):
    os.makedirs(f"{workdir}/in")
    with open(f"{workdir}/in/a.log", "w") as out:
        out.write(LINE.format(1, "01/Jul/2025", "/a", 200, 5) + "\n")
    ingest.ingest_files(spark, f"{workdir}/in", f"{workdir}/table")
    report.run_traffic_report(spark, f"{workdir}/in", f"{workdir}/report")
    os.makedirs(f"{workdir}/empty")
    for job in (
        lambda: read_lines(spark, f"{workdir}/empty"),
        lambda: read_numbered_lines(spark, f"{workdir}/empty"),
        lambda: ingest.ingest_files(spark, f"{workdir}/empty", f"{workdir}/table"),
        lambda: report.run_traffic_report(spark, f"{workdir}/empty", f"{workdir}/report"),
        lambda: wordcount.word_count_job(spark, f"{workdir}/empty", f"{workdir}/words"),
    ):
        with pytest.raises(FileNotFoundError):
            job()
    assert ingest.read_request_table(spark, f"{workdir}/table").count() == 1
    assert spark.read.parquet(f"{workdir}/report").filter("question = 1").first().value == 1
    open(f"{workdir}/empty/nothing.log", "w").close()
    assert read_lines(spark, f"{workdir}/empty").count() == 0


def test_a_carriage_return_belongs_to_its_word(spark, workdir):
    os.makedirs(f"{workdir}/text")
    with open(f"{workdir}/text/a.txt", "wb") as out:
        out.write(b"a b\r\nb\n")
    wordcount.word_count_job(spark, f"{workdir}/text", f"{workdir}/counts")
    got = spark.read.option("lineSep", "\n").text(f"{workdir}/counts")
    assert sorted(r.value for r in got.collect()) == ["(a,1)", "(b\r,1)", "(b,1)"]


def test_absent_files_stay_open_and_loads_are_bounded(spark, workdir):
    os.makedirs(f"{workdir}/landing")

    def land(name):
        with open(f"{workdir}/landing/{name}", "w") as out:
            out.write(LINE.format(1, "01/Jul/2025", "/a", 200, 5) + "\n")

    schema = ("file_name string, server string, log_date date, delivered_at timestamp_ntz, "
              "compression string, line_ending string")
    when = datetime.datetime(2025, 7, 2)
    names = ["late.log", "a.log", "b.log", "c.log"]
    spark.createDataFrame([("/" + n, "edge-a1", None, when, None, "LF") for n in names], schema).write.parquet(
        f"{workdir}/notices"
    )
    for name in names[1:]:
        land(name)

    def run():
        incremental.run_incremental_ingest(
            spark, f"{workdir}/notices", f"{workdir}/landing", f"{workdir}/table", f"{workdir}/state", files_per_load=2
        )
        return incremental.read_loaded_requests(spark, f"{workdir}/table").count()

    assert run() == 3
    land("late.log")
    assert run() == 4
    assert run() == 4


def test_a_day_is_written_to_few_files(spark, workdir):
    lines = spark.range(0, 4000, numPartitions=40).selectExpr(
        "'f' AS file_name", "id AS line_no",
        """concat('h - - [0', 1 + id % 3, '/Jul/2025:00:00:01 +0000] "GET /a HTTP/1.0" 200 5') AS value""",
    )
    ingest.write_request_table(lines, f"{workdir}/table")
    files = [name for _, _, names in os.walk(f"{workdir}/table") for name in names if name.endswith(".parquet")]
    assert len(files) <= 2 * 3


def test_streamed_report_follows_every_batch(spark, workdir):
    rows = [(f"f{i}", 1, LINE.format(i, "01/Jul/2025", "/a", 404, 5)) for i in range(3)]
    schema = "file_name string, line_no bigint, value string"
    for count, row in enumerate(rows, 1):
        spark.createDataFrame([row], schema).write.mode("append").parquet(f"{workdir}/lines")
        source = spark.readStream.schema(schema).parquet(f"{workdir}/lines")
        streams.start_traffic_summary(
            source, f"{workdir}/sink", f"{workdir}/checkpoint", report_path=f"{workdir}/report"
        ).awaitTermination()
        got = {(r.question, r.position): r.value for r in spark.read.parquet(f"{workdir}/report").collect()}
        assert got[(1, min(p for q, p in got if q == 1))] == count
