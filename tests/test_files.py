"""Reading landed files, line numbers, and the file-writing jobs."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.errors import AnalysisException

from logtally.plans import incremental, ingest, report, wordcount
from logtally.sources.files import read_lines, read_numbered_lines

LINE = 'h{} - - [01/Jul/2025:00:00:01 -0400] "GET /p{} HTTP/1.0" {} {}'


def _write(path: str, lines: list[str], crlf: bool = False) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    end = "\r\n" if crlf else "\n"
    data = "".join(v + end for v in lines).encode("utf-8")
    if path.endswith(".gz"):
        data = gzip.compress(data)
    with open(path, "wb") as fh:
        fh.write(data)


@pytest.fixture()
def landed(workdir):
    # Made-up log files: one plain, one gzip, one CRLF, one empty.
    files = {
        "/srv/a/plain.log": [LINE.format(i, i % 3, 404 if i % 4 == 0 else 200, i) for i in range(50)],
        "/srv/a/zipped.gz": [LINE.format(i, i % 5, 404, "-") for i in range(30)] + ["junk", ""],
        "/srv/b/crlf.log": [LINE.format(i, 1, 200, 7) for i in range(10)] + ["mid\rcr"],
        "/srv/b/empty.log": [],
    }
    for name, lines in files.items():
        _write(workdir + name, lines, crlf=name.endswith("crlf.log"))
    return workdir, files


def test_glob_reads_plain_gzip_and_crlf(spark, landed):
    root, files = landed
    got = sorted(r.value for r in read_lines(spark, f"{root}/srv/*/*").collect())
    want = sorted(v for lines in files.values() for v in lines)
    assert got == want


def test_missing_path_fails(spark, workdir):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_lines(spark, f"{workdir}/nothing/*.log").collect()


def test_line_numbers(spark, landed):
    root, files = landed
    rows = read_numbered_lines(spark, f"{root}/srv/*/*", root=root).collect()
    got = {(r.file_name, r.line_no): r.value for r in rows}
    want = {(n, i + 1): v for n, lines in files.items() for i, v in enumerate(lines)}
    assert got == want


def test_line_numbers_across_many_splits(spark, workdir):
    lines = [f"line {i} " + "x" * (i % 97) for i in range(20000)]
    _write(f"{workdir}/big/one.log", lines)
    _write(f"{workdir}/big/two.log", lines[:777])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_numbered_lines(spark, f"{workdir}/big/*", root=workdir)
        assert df.rdd.getNumPartitions() > 10
        got = {(r.file_name, r.line_no): r.value for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {("/big/one.log", i + 1): v for i, v in enumerate(lines)}
    want.update({("/big/two.log", i + 1): v for i, v in enumerate(lines[:777])})
    assert got == want


def test_ingest_twice_leaves_one_copy_and_quarantine(spark, landed, workdir):
    root, files = landed
    table = f"{workdir}/requests"
    ingest.ingest_files(spark, f"{root}/srv/*/*", table, root=root)
    again = ingest.ingest_files(spark, f"{root}/srv/*/*", table, root=root)
    assert again.count() == sum(len(v) for v in files.values())
    bad = {(r.file_name, r.line_no, r.value) for r in ingest.read_quarantine(spark, table).collect()}
    assert bad == {("/srv/a/zipped.gz", 31, "junk"), ("/srv/a/zipped.gz", 32, ""),
                   ("/srv/b/crlf.log", 11, "mid\rcr")}
    assert ingest.read_valid_requests(spark, table).count() == 50 + 30 + 10


def test_report_job_replaces_last_run(spark, landed, workdir):
    root, files = landed
    out = f"{workdir}/report"
    report.run_traffic_report(spark, f"{root}/srv/*/*", out)
    rows = report.run_traffic_report(spark, f"{root}/srv/*/*", out).collect()
    by_metric = {(r.question, r.position): r.value for r in rows}
    assert by_metric[(2, 1)] == 13 + 30  # 404s: every fourth plain line and all zipped ones
    assert by_metric[(5, 1)] == sum(range(50)) + 70


def test_word_count_job(spark, workdir):
    _write(f"{workdir}/text/a.txt", ["a b  a", "", "   "])
    _write(f"{workdir}/text/b.txt.gz", ["b"])
    out = f"{workdir}/counts"
    wordcount.word_count_job(spark, f"{workdir}/text/*", out)
    got = sorted(r.value for r in spark.read.text(out).collect())
    assert got == sorted(["(a,2)", "(b,2)", "(,2)"])
    with pytest.raises(AnalysisException):
        wordcount.word_count_job(spark, f"{workdir}/text/*", out)


def test_incremental_ingest_loads_each_file_once(spark, landed, workdir):
    root, files = landed
    notices = f"{workdir}/notices"
    table, state = f"{workdir}/table", f"{workdir}/state"
    schema = ("file_name string, server string, log_date date, delivered_at timestamp_ntz, "
              "compression string, line_ending string")

    def notice(name, when):
        return (name, "edge-a1", None, when, None, "LF")

    import datetime as dt
    t = dt.datetime(2025, 7, 2)
    first = [notice("/srv/a/plain.log", t), notice("/srv/a/plain.log", t)]
    second = [notice("/srv/a/plain.log", t + dt.timedelta(days=1)), notice("/srv/a/zipped.gz", t)]
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(notices)
    incremental.run_incremental_ingest(spark, notices, root, table, state, 1)
    assert incremental.read_loaded_requests(spark, table).count() == 50
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(notices)
    incremental.run_incremental_ingest(spark, notices, root, table, state, 1)
    incremental.run_incremental_ingest(spark, notices, root, table, state, 1)
    got = incremental.read_loaded_requests(spark, table)
    assert got.count() == 50 + 32
    assert got.select("file_name", "line_no").distinct().count() == 82


def test_changed_split_planning_fails_instead_of_misnumbering(spark, workdir):
    lines = [f"row {i} " + "y" * (i % 50) for i in range(8000)]
    _write(f"{workdir}/plan/one.log", lines)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        df = read_numbered_lines(spark, f"{workdir}/plan/*")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "32768")
        with pytest.raises(Exception, match="split differently"):
            df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_invalid_utf8_and_next_line_characters(spark, workdir):
    os.makedirs(f"{workdir}/bytes")
    # Made-up lines: a lone 0xE9 byte (not valid UTF-8) and a U+0085 inside URLs.
    with open(f"{workdir}/bytes/a.log", "wb") as fh:
        fh.write(b'h - - [01/Jul/2025:00:00:01 -0400] "GET /caf\xe9 HTTP/1.0" 404 -\n'
                 b'h - - [01/Jul/2025:00:00:01 -0400] "GET /x\xc2\x85y HTTP/1.0" 200 5\n')
    from logtally.operators.requests import parse_requests

    rows = parse_requests(read_numbered_lines(spark, f"{workdir}/bytes/*", workdir)).collect()
    assert [(r.line_no, r.is_valid, r.url) for r in sorted(rows, key=lambda r: r.line_no)] == [
        (1, True, "/caf�"), (2, True, "/x\u0085y")
    ]


def test_large_gzip_lines_are_spread_and_numbered(spark, workdir):
    # A made-up gzip file larger than one split, next to a small plain file.
    lines = [f"big {i} " + "z" * (i % 40) for i in range(30000)]
    _write(f"{workdir}/mixed/big.log.gz", lines)
    _write(f"{workdir}/mixed/small.log", ["s1", "s2"])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        numbered = read_numbered_lines(spark, f"{workdir}/mixed/*", root=workdir)
        from pyspark.sql import functions as F

        per_task = (numbered.filter(F.col("file_name") == "/mixed/big.log.gz")
                    .groupBy(F.spark_partition_id()).count().collect())
        got = {(r.file_name, r.line_no): r.value for r in numbered.collect()}
        plain = sorted(r.value for r in read_lines(spark, f"{workdir}/mixed/*").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(per_task) > 1
    want = {("/mixed/big.log.gz", i + 1): v for i, v in enumerate(lines)}
    want.update({("/mixed/small.log", 1): "s1", ("/mixed/small.log", 2): "s2"})
    assert got == want
    assert plain == sorted(lines + ["s1", "s2"])


def test_file_names_with_spaces_percent_and_plus(spark, workdir):
    # Made-up file and folder names with characters that paths encode.
    _write(f"{workdir}/odd names/a b%c+d é.log", ["x", "y"])
    rows = read_numbered_lines(spark, f"{workdir}/odd names/*", root=workdir).collect()
    assert sorted((r.file_name, r.line_no, r.value) for r in rows) == [
        ("/odd names/a b%c+d é.log", 1, "x"), ("/odd names/a b%c+d é.log", 2, "y")
    ]


def test_file_names_are_worked_out_per_split_not_per_line(spark, landed):
    root, _ = landed
    numbered = read_numbered_lines(spark, f"{root}/srv/*/*", root=root)
    plan = numbered._jdf.queryExecution().optimizedPlan().toString()
    # The one replacement left on each line drops the carriage return of its line end.
    assert plan.count("regexp_replace(") == 1 and "regexp_replace(value" in plan
