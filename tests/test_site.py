"""Broken pages, sessions, returning hosts, unusual hours and deliveries on small made-up logs."""

from __future__ import annotations

import datetime
import hmac
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from logtally.operators import deliveries, pages, redirects, visits
from logtally.operators.requests import parse_requests
from logtally.plans import ingest, release, report, resent_files
from logtally.reference_sql import reference_sql
from logtally.streaming import alerts, sources

from .helpers import bag

SCHEMA = "file_name string, line_no long, value string"


def _line(url="/a", status=200, at="01/Jul/2025:10:00:00 +0000", host="h"):
    return f'{host} - - [{at}] "GET {url} HTTP/1.0" {status} 1'


def _lines(spark, values, file_name="f"):
    return spark.createDataFrame([(file_name, i, v) for i, v in enumerate(values, 1)], SCHEMA)


def _details(spark, values):
    return parse_requests(_lines(spark, values), details=True)


def _at(text):
    return datetime.datetime.fromisoformat(text)


def test_moments_need_a_full_stamp_of_a_real_day_and_zone(spark):
    stamps = {
        "01/Jul/2025:10:00:00 -0400": 1751378400,
        "01/Jul/2025:00:30:00 +1400": 1751329800 - 14 * 3600,
        "01/Jul/2025:10:00:00 +1401": None,
        "01/Jul/2025:10:00:00 +1800": None,
        "01/Jul/2025:10:00:00 +0060": None,
        "01/Jul/2025:24:00:00 +0000": None,
        "01/Jul/2025:10:00:60 +0000": None,
        "31/Jun/2025:10:00:00 +0000": None,
        "01/Jul/2025:10:00:00": None,
        "01/Jul/2025": None,
    }
    found = _details(spark, [_line(at=stamp) for stamp in stamps]).orderBy("line_no").collect()
    assert [row.seconds for row in found] == list(stamps.values())


def test_broken_pages(spark):
    day = "01/Jul/2025:{} {}"
    values = [
        _line("/broke", 200, day.format("10:00:00", "+0000")),
        _line("/broke", 404, day.format("10:00:00", "+0000")),  # the same second is not after
        _line("/broke", 404, day.format("09:30:00", "-0100")),
        _line("/broke", 404, day.format("11:00:00", "+0000")),
        _line("/broke", 500, day.format("12:00:00", "+0000")),
        _line("/healed", 404, day.format("10:00:00", "+0000")),
        _line("/healed", 304, day.format("10:00:01", "+0000")),
        _line("/never", 404, day.format("10:00:00", "+0000")),
        "junk",
    ]
    for table in (values, values[::-1]):
        found = pages.broken_pages(_details(spark, table)).collect()
        assert [tuple(row) for row in found] == [
            ("/broke", _at("2025-07-01 10:00:00"), _at("2025-07-01 10:30:00"), 2)
        ]
    assert pages.broken_pages(_details(spark, values[:0])).count() == 0


def test_page_moments_read_each_stamp_once_and_skip_unreadable_ones(spark):
    noon, never = "01/Jul/2025:12:00:00 +0000", "31/Jun/2025:12:00:00 +0000"
    values = [_line("/a", 200, noon), _line("/a", 404, noon), _line("/a", 404, never), _line("/b", 404, "?"),
              _line("/c", 500, noon), "junk", ""]
    moments = pages.page_moments(_details(spark, values))
    assert [tuple(row) for row in moments.collect()] == [("/a", 1751371200, 1, 1)]
    assert pages.page_moments(_details(spark, values[2:])).count() == 0
    plan = moments._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(" RLIKE ") + plan.count("RLIKE(") == 1


def test_broken_folders_name_the_outermost_folder_once(spark):
    values = [_line(f"/docs/old/{i % 3}/p{i}?q=/x/", 404) for i in range(12)]
    values += [_line("/docs/old/"), _line("/docs/new", 200), _line("/docs/new2", 200), _line("/one/a", 404)]
    found = pages.broken_folders(_details(spark, values)).collect()
    assert [tuple(row) for row in found] == [("/docs/old/", 12, 12, 1)]
    everything = [_line(f"/{c}/x", 404) for c in "ab"]
    assert [row.folder for row in pages.broken_folders(_details(spark, everything)).collect()] == ["/"]


def test_entry_and_exit_pages(spark):
    clock = "01/Jul/2025:{} +0000"
    values = [
        _line("/in", at=clock.format("10:00:00")),
        _line("/mid", at=clock.format("10:30:00")),  # exactly 30 minutes: the same session
        _line("/out", at=clock.format("10:30:00")),
        _line("/alone", at=clock.format("11:00:01")),
        _line("/in", at=clock.format("10:10:00"), host="H"),
    ]
    found = {row.url: (row.n_entries, row.n_exits) for row in visits.entry_exit_pages(_details(spark, values)).collect()}
    assert found == {"/in": (2, 1), "/out": (0, 1), "/alone": (1, 1)}


def test_sessions_equal_a_walk_through_each_hosts_lines(spark):
    rng = random.Random(7)
    start = datetime.datetime(2025, 7, 1)
    # Made-up requests: few hosts and moments, so that pauses of exactly 30 minutes and equal seconds occur.
    made = [(rng.choice("abc"), 600 * rng.randrange(300) + rng.choice([0, 0, 1]), f"/{rng.randrange(9)}") for _ in range(150)]
    values = [_line(url, at=f"{start + datetime.timedelta(seconds=s):%d/%b/%Y:%H:%M:%S} +0000", host=host) for host, s, url in made]
    odd = [_line("/odd", at="31/Jun/2025:10:00:00 +0000", host="a"), _line("/odd", at="?", host="z"), "junk", ""]
    want, last = {}, {}
    for host, second, _, url in sorted((host, s, i, url) for i, (host, s, url) in enumerate(made)):
        if host not in last or second - last[host][0] > 1800:
            want.setdefault(url, [0, 0])[0] += 1
            if host in last:
                want.setdefault(last[host][1], [0, 0])[1] += 1
        last[host] = second, url
    for _, url in last.values():
        want.setdefault(url, [0, 0])[1] += 1
    lines = _lines(spark, values + odd)
    for repeats in (1, 2):  # a line that is stored twice begins no session of its own
        details = parse_requests(lines if repeats == 1 else lines.union(lines), details=True)
        found = visits.entry_exit_pages(details)
        assert {row.url: [row.n_entries, row.n_exits] for row in found.collect()} == want
    assert visits.entry_exit_pages(_details(spark, odd)).count() == 0


def test_sessions_order_narrow_rows_and_read_each_stamp_once(spark):
    plan = visits.entry_exit_pages(_details(spark, [_line()]))._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("RLIKE(") == 1
    while plan.nodeName() != "Window":
        plan = plan.children().apply(0)
    assert plan.children().apply(0).output().size() == 5  # the host, two moments and two URLs


def test_retention_counts_every_host_once_in_week_zero(spark):
    days = [("a", "01/Jul"), ("a", "06/Jul"), ("a", "07/Jul"), ("b", "02/Jul"), ("b", "21/Jul"), ("c", "08/Jul")]
    values = [_line(at=f"{day}/2025:10:00:00 +0000", host=host) for host, day in days]
    found = {tuple(row) for row in visits.host_retention_by_week(_details(spark, values)).collect()}
    june, july = datetime.date(2025, 6, 30), datetime.date(2025, 7, 7)
    assert found == {(june, 0, 2), (june, 1, 1), (june, 3, 1), (july, 0, 1)}


def test_request_gaps_match_sorted_gaps(spark):
    rng = random.Random(3)
    moments = {host: [rng.choice([5, 60, 90_000]) * rng.randrange(20) for _ in range(size)]
               for host, size in (("one", 1), ("two", 2), ("many", 200))}
    start = datetime.datetime(2025, 7, 1)
    values = [
        _line(at=f"{start + datetime.timedelta(seconds=s):%d/%b/%Y:%H:%M:%S} +0000", host=host)
        for host, seconds in moments.items() for s in seconds
    ]
    want = {}
    for host, seconds in moments.items():
        ordered = sorted(seconds)
        gaps = sorted(b - a for a, b in zip(ordered, ordered[1:]))
        if gaps:
            want[host] = (len(gaps), *(float(gaps[-(-p * len(gaps) // 100) - 1]) for p in (10, 50, 90)))
    found = visits.request_gaps_by_host(_details(spark, values)).collect()
    assert {row.host: tuple(row)[1:] for row in found} == want


def test_request_gaps_parse_every_line_once(spark):
    details = _details(spark, [_line(host=f"h{i % 3}") for i in range(30)]).select("host", "is_valid", "seconds")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    found = visits.request_gaps_by_host(details.mapInPandas(counted, details.schema)).collect()
    assert {row.host: row.n_gaps for row in found} == {"h0": 9, "h1": 9, "h2": 9}
    assert read.value == 30


def _steady(days, per_hour, hours=(9, 10)):
    return {(day, hour): per_hour for day in range(1, days + 1) for hour in hours}


def test_delivery_calendar_has_a_row_for_every_server_and_date(spark):
    july = lambda day: datetime.date(2025, 7, day)
    at = lambda hour: datetime.datetime(2025, 7, 9, hour)
    notices = spark.createDataFrame(
        [("a1", "a", july(1), at(2)), ("a1", "a", july(1), at(5)), ("a1b", "a", july(1), at(3)), ("b3", "b", july(3), at(1))],
        "file_name string, server string, log_date date, delivered_at timestamp_ntz",
    ).withColumn("compression", F.lit(None).cast("string")).withColumn("line_ending", F.lit("LF"))
    lines = _lines(spark, ["x", "y"], "a1").unionAll(_lines(spark, ["z"], "unknown"))
    found = {tuple(row) for row in deliveries.delivery_calendar(notices, lines).collect()}
    assert found == {
        ("a", july(1), 2, 2, at(3)), ("a", july(2), 0, 0, None), ("a", july(3), 0, 0, None),
        ("b", july(1), 0, 0, None), ("b", july(2), 0, 0, None), ("b", july(3), 1, 0, at(1)),
    }
    assert deliveries.delivery_calendar(notices.limit(0), lines).count() == 0


def _files(spark, files):
    return spark.createDataFrame([(name, i, v) for name, values in files.items() for i, v in enumerate(values, 1)], SCHEMA)


def test_repeated_files_chains_copies_and_common_lines(spark):
    files = {
        "full": "abcdef", "cut": "abc", "cut-again": "abc", "copy": "abcdef", "shifted": "bcdef",
        "first": "a", "own": "az", "blank-1": ["", ""], "blank-2": ["", "", ""],
    }
    found = {row.file_name: row.repeats_file for row in deliveries.repeated_files(_files(spark, files)).collect()}
    assert found == {
        "copy": None, "full": "copy", "cut": "copy", "cut-again": "copy", "shifted": None,
        "first": "copy", "own": None, "blank-1": "blank-2", "blank-2": None,
    }


def test_repeated_files_match_the_reference_on_random_files(spark):
    rng = random.Random(8)
    files = {}
    for i in range(60):
        base = [rng.choice("ab") for _ in range(rng.randrange(1, 7))]
        files[f"f{i:02d}"] = base
    lines = _files(spark, files)
    con = duckdb.connect()
    rows = lines.toPandas()
    con.register("log_lines", rows)
    want = con.sql(reference_sql("resent_file_cleanup")).fetchall()
    assert bag(deliveries.repeated_files(lines).collect()) == bag(want)


def test_request_table_without_repeated_files_is_the_same_after_a_second_run(spark, workdir):
    lines = _lines(spark, [_line("/a"), _line("/b"), "junk"], "log").unionAll(_lines(spark, [_line("/a")], "resent"))
    for _ in range(2):
        resent_files.write_requests_once(lines, f"{workdir}/requests")
        kept = ingest.read_request_table(spark, f"{workdir}/requests").collect()
        assert sorted((row.file_name, row.line_no) for row in kept) == [("log", 1), ("log", 2), ("log", 3)]


@pytest.mark.parametrize("order", [1, -1])
def test_one_alert_in_the_batch_that_reaches_the_threshold(spark, workdir, order):
    hour = "01/Jul/2025:10:{:02d}:00 +0000"
    batches = [
        [_line("/dead", 404, hour.format(i)) for i in range(3)] + [_line("/few", 404, hour.format(1))],
        [_line("/dead", 404, hour.format(i)) for i in range(3, 6)] + [_line("/dead", 200, hour.format(9))],
        [_line("/dead", 404, "01/Jul/2025:06:59:59 -0400"), _line("/dead", 404, "01/Jul/2025:11:00:00 +0000")],
    ][::order]
    feed, sink, checkpoint = (f"{workdir}/{name}" for name in ("feed", "sink", "checkpoint"))
    for batch in batches:
        _lines(spark, batch).coalesce(1).write.mode("append").parquet(feed)
        stream = sources.log_line_stream(spark, feed, 1)
        alerts.start_dead_link_alerts(stream, sink, checkpoint).awaitTermination()
    raised = alerts.read_alerts(spark, sink).collect()
    at = datetime.datetime(2025, 7, 1, 10)
    assert [(row.url, row.hour_start, row.batch_id) for row in raised] == [("/dead", at, 1 if order == 1 else 2)]
    assert [tuple(row) for row in alerts.read_dead_link_hours(spark, sink).collect()] == [("/dead", at, 7)]


def test_redirects_lead_to_the_live_page_of_the_same_name_spelled_most_alike(spark):
    values = [
        _line("/old/Guide.html", 404), _line("/old/Guide.html?x=1", 404),  # one page, never worked
        _line("/new/guide.htm"), _line("/very/far/away/guide.html"), _line("/new/guides.html"),
        _line("/a/tie", 404), _line("/b/tie"), _line("/c/tie"), _line("/c/tie"), _line("/d/tie"), _line("/d/tie"),
        _line("/gone", 404), _line("/folder/", 404), _line("/other/"),
        _line("/moved/page", 200, "01/Jul/2025:10:00:00 +0000"),
        _line("/moved/page", 404, "01/Jul/2025:10:00:01 +0000"),
        _line("/moved/page", 404, "01/Jul/2025:09:00:00 +0000"),
    ]
    found = redirects.redirect_map(_details(spark, values)).collect()
    assert sorted(map(tuple, found), key=str) == [
        ("/a/tie", 1, "/c/tie"),
        ("/folder/", 1, None),
        ("/gone", 1, None),
        ("/moved/page", 1, None),
        ("/old/Guide.html", 2, "/new/guide.htm"),
    ]
    assert redirects.redirect_map(_details(spark, [])).count() == 0


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_pages_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    page = lambda: "/" + "".join(draw.choice("abé/") for _ in range(draw.choice([2, 5, 20, 60]))) + "/index.html"
    dead, live = sorted({page() for _ in range(60)}), {page(): draw.randint(1, 3) for _ in range(80)}
    found = redirects.nearest_pages(
        spark.createDataFrame([(p,) for p in dead], "page string"),
        spark.createDataFrame(list(live.items()), "page string, n_working long"),
    )
    want = {p: min((_edits(p, q), -n, q.encode(), q) for q, n in live.items())[-1] for p in dead}
    assert dict(map(tuple, found.collect())) == want


def test_revisions_grow_to_the_final_figures(spark):
    day = datetime.date(2025, 7, 1)
    early, late = _lines(spark, [_line(host="a"), _line(host="b", status=404), "junk"]), _lines(spark, [_line(host="a")], "g")
    unannounced = _lines(spark, [_line(host="z")], "h")
    notice = lambda name, at: (name, "s", day, _at(at), None, "LF")
    notices = spark.createDataFrame(
        [notice("f", "2025-07-02 01:00:00"), notice("g", "2025-07-04 01:00:00"), notice("f", "2025-07-05 01:00:00")],
        "file_name string, server string, log_date date, delivered_at timestamp_ntz, compression string, line_ending string",
    )
    found = deliveries.report_revisions(notices, parse_requests(early.union(late).union(unannounced)))
    assert [tuple(row) for row in found.orderBy("delivered_on").collect()] == [
        (day, datetime.date(2025, 7, 2), 2, 2, 1, 2, False),
        (day, datetime.date(2025, 7, 4), 3, 2, 1, 3, True),
    ]


def test_released_logs_hide_hosts_and_keep_the_answers(spark, data_dir, workdir):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/log_lines.parquet")
    key = b"made up for this test"
    released = release.write_release(lines, f"{workdir}/out", key)
    valid = parse_requests(lines, keep_value=True).filter("is_valid").select("file_name", "line_no", "host", "value").collect()
    want = {}
    for row in valid:
        alias = hmac.new(key, row.host.encode(), "sha256").hexdigest()[:32]
        want[row.file_name, row.line_no] = f"{alias} - - {row.value.split(' ', 3)[3]}"
    assert {(row.file_name, row.line_no): row.value for row in released.collect()} == want

    again = release.write_release(lines, f"{workdir}/out", key)
    answers = report.traffic_report(parse_requests(again)).collect()
    assert bag(answers) == bag(report.traffic_report(parse_requests(lines).filter("is_valid")).collect())
    # Each written log file holds its lines in their order.
    written = spark.read.option("lineSep", "\n").text(f"{workdir}/out")
    for name in {name for name, _ in want}:
        rows = [row.value for row in written.filter(F.col("file_name") == name).collect()]
        assert rows == [value for (file, _), value in sorted(want.items()) if file == name]


def test_releases_under_different_keys_share_no_pseudonym(spark):
    hosts = spark.createDataFrame([("a",), ("A",), ("b",)], "host string")
    names = lambda key: {row[0] for row in hosts.select(release.pseudonym(F.col("host"), key)).collect()}
    assert len(names(b"k" * 100) | names(b"l")) == 6
    with pytest.raises(ValueError):
        release.pseudonym(F.col("host"), b"")
