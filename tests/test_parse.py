"""Parsing of single log lines, including every odd case the rules settle."""

from __future__ import annotations

import datetime

import pytest

from logtally.operators.requests import parse_requests
from logtally.reference_sql import reference_sql

from .helpers import bag, duckdb_on_lines

T = "[01/Jul/1995:00:00:01 -0400]"
D = datetime.date(1995, 7, 1)

# Made-up log lines covering each rule; expected (is_valid, host, day_label, day, url, status, bytes).
CASES = [
    (f'h - - {T} "GET /a HTTP/1.0" 200 100', (True, "h", "01/Jul/1995", D, "/a", 200, 100)),
    (f'h - - {T} "POST /a?x=1 HTTP/1.0" 404 -', (True, "h", "01/Jul/1995", D, "/a?x=1", 404, None)),
    ('h - - [31/Jul/1995:23:30:00 -0400] "HEAD /a HTTP/1.0" 404 0',
     (True, "h", "31/Jul/1995", datetime.date(1995, 7, 31), "/a", 404, 0)),
    (f'h - - {T} "GET /a" 404 -', (True, "h", "01/Jul/1995", D, "/a", 404, None)),
    (f'h - - {T} "GET /a HTTP/1.1" 404 -', (True, "h", "01/Jul/1995", D, "/a", 404, None)),
    (f'h - - {T} "GET /BUDGET/HEADER.gif HTTP/1.0" 404 -',
     (True, "h", "01/Jul/1995", D, "/BUDGET/HEADER.gif", 404, None)),
    (f'h - - {T} "PUT /a HTTP/1.0" 404 -', (True, "h", "01/Jul/1995", D, "/a", 404, None)),
    (f'h - - {T} "get /a HTTP/1.0" 200 1', (True, "h", "01/Jul/1995", D, "get /a", 200, 1)),
    (f'h - - {T} "GET /my file HTTP/1.0" 404 -', (True, "h", "01/Jul/1995", D, "/my file", 404, None)),
    (f'h - - {T} "GET /a  HTTP/1.0" 404 -', (True, "h", "01/Jul/1995", D, "/a", 404, None)),
    (f'h - - {T} "GET /q" 404x HTTP/1.0" 200 7', (True, "h", "01/Jul/1995", D, '/q" 404x', 200, 7)),
    (f'h - bob {T} "GET /a HTTP/1.0" 200 404', (True, "h", "01/Jul/1995", D, "/a", 200, 404)),
    ("alyssa.p", (False, "alyssa.p", None, None, None, None, None)),
    ("junk", (False, "junk", None, None, None, None, None)),
    ("", (False, "", None, None, None, None, None)),
    ("   ", (False, "", None, None, None, None, None)),
    ("\x00\x00", (False, "\x00\x00", None, None, None, None, None)),
    ("not a log line", (False, "not", None, None, None, None, None)),
    (f'h - - {T} "GET /a HTTP/1.0" 200 12x', (True, "h", "01/Jul/1995", D, "/a", 200, None)),
    (f'h - - {T} "GET /a HTTP/1.0" 404 12 ', (True, "h", "01/Jul/1995", D, "/a", 404, 12)),
    (f'h - - {T} "GET /a HTTP/1.0" 404 12\r', (True, "h", "01/Jul/1995", D, "/a", 404, 12)),
    (f'h - - {T} "GET /a HTTP/1.0" 404', (False, "h", None, None, None, None, None)),
    ('h - - [31/Feb/1995:00:00:01 -0400] "GET /a HTTP/1.0" 404 3000000000',
     (True, "h", "31/Feb/1995", None, "/a", 404, 3000000000)),
    ('h - - [00/Aug/2025:00:00:01 -0400] "GET /a HTTP/1.0" 200 1',
     (True, "h", "00/Aug/2025", None, "/a", 200, 1)),
    (f'h\tx - - {T} "GET /a HTTP/1.0" 200 1', (False, "h", None, None, None, None, None)),
    (f'h  - - {T} "GET /a HTTP/1.0" 200 1', (False, "h", None, None, None, None, None)),
    (f'h - - {T} "GET /a\u0085b� HTTP/1.0" 200 1',
     (True, "h", "01/Jul/1995", D, "/a\u0085b�", 200, 1)),
    (f'h - - {T} "GET /café HTTP/1.0" 304 -', (True, "h", "01/Jul/1995", D, "/café", 304, None)),
    ('h - - [nodate] "GET /a HTTP/1.0" 200 5', (True, "h", "nodate", None, "/a", 200, 5)),
    (f'h - - {T} "GET /a HTTP/1.0" 200 99999999999999999999',
     (True, "h", "01/Jul/1995", D, "/a", 200, None)),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame(
        [("f", i + 1, v) for i, (v, _) in enumerate(CASES)],
        "file_name string, line_no long, value string",
    )
    return {r.line_no: r for r in parse_requests(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_line(parsed, i):
    row = parsed[i + 1]
    got = (row.is_valid, row.host, row.day_label, row.day, row.url, row.status, row.bytes)
    assert got == CASES[i][1], CASES[i][0]


def test_matches_reference_sql(spark, parsed):
    cols, want = duckdb_on_lines([v for v, _ in CASES], reference_sql("parse_requests"))
    got = [
        (r.file_name, r.line_no, r.is_valid, r.host, r.day_label, r.day, r.url, r.status, r.bytes)
        for r in parsed.values()
    ]
    assert bag(got) == bag(want)


def test_keeps_other_columns_and_row_count(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 1, "x"), ("b", 2, "")],
                               "file_name string, line_no long, value string")
    out = parse_requests(df)
    assert out.columns == ["file_name", "line_no", "is_valid", "host", "day_label", "day",
                           "url", "status", "bytes"]
    assert out.count() == 3


def test_no_python_in_plan(spark):
    df = spark.createDataFrame([("f", 1, "x")], "file_name string, line_no long, value string")
    plan = parse_requests(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_hour_and_method_details(spark):
    # Made-up lines: a normal stamp, an hour out of range, a stamp without a time, no method.
    values = [
        'h - - [01/Jul/2025:07:00:01 -0400] "GET /a HTTP/1.0" 200 1',
        'h - - [01/Jul/2025:24:00:01 -0400] "PUT /a HTTP/1.0" 200 1',
        'h - - [01/Jul/2025] "get /a HTTP/1.0" 200 1',
        'h - - [01/Jul/2025:7:00:01 -0400] "/a" 404 -',
        "junk",
    ]
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)],
                               "file_name string, line_no long, value string")
    rows = parse_requests(df, details=True).orderBy("line_no").collect()
    assert [(r.hour, r.method) for r in rows] == [
        (7, "GET"), (None, "PUT"), (None, ""), (None, ""), (None, None)
    ]
