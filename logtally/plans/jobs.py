"""Ready-to-run jobs over a warehouse folder of stored tables.

Each function takes the session and a folder holding ``log_lines``,
``log_files``, ``text_lines`` or ``documents`` as Parquet tables (see
``logtally.sources.tables``) and returns the answer as a lazy DataFrame.
They read the whole tables; the Parquet scan keeps only the columns
each answer needs.
"""

from __future__ import annotations

import secrets
import time

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import (
    anomalies,
    approx,
    deliveries,
    pages,
    redirects,
    registry,
    requests,
    traffic,
    visits,
    words,
)
from logtally.plans import ingest, release, report, resent_files
from logtally.session import save_checkpoint, scratch_dir
from logtally.sources import tables

# Marker of the truncated host whose lines the first traffic job skips.
DEFAULT_MARKER = "relay-07.ne"


def request_table(spark: SparkSession, folder: str) -> DataFrame:
    """The typed request table of a folder's ``log_lines``."""
    return requests.parse_requests(tables.log_lines(spark, folder))


def parse_requests(spark: SparkSession, folder: str) -> DataFrame:
    return request_table(spark, folder)


def malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return requests.malformed_lines(request_table(spark, folder))


def exclude_lines(spark: SparkSession, folder: str, marker: str = DEFAULT_MARKER) -> DataFrame:
    return requests.exclude_lines(tables.log_lines(spark, folder), marker)


def not_found_requests(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.not_found_requests(request_table(spark, folder))


def distinct_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.distinct_hosts(request_table(spark, folder))


def requests_per_host(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.requests_per_host(requests.line_hosts(tables.log_lines(spark, folder)))


def requests_per_host_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.requests_per_host_bucket(request_table(spark, folder))


def not_found_total(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.not_found_total(request_table(spark, folder))


def not_found_by_url(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.not_found_by_url(request_table(spark, folder))


def not_found_top_urls(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return traffic.not_found_top_urls(request_table(spark, folder), k)


def not_found_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.not_found_by_day(request_table(spark, folder))


def not_found_by_day_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.not_found_by_day_calendar(request_table(spark, folder))


def not_found_by_host(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.not_found_by_host(request_table(spark, folder))


def not_found_by_url_day(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.not_found_by_url_day(request_table(spark, folder))


def not_found_rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.not_found_rate_by_day(request_table(spark, folder))


def dead_link_days(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.dead_link_days(request_table(spark, folder))


def total_bytes(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.total_bytes(request_table(spark, folder))


def bytes_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.bytes_by_day(request_table(spark, folder))


def bytes_by_host(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.bytes_by_host(request_table(spark, folder))


def requests_by_url(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.requests_by_url(request_table(spark, folder))


def top_urls_by_bytes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return traffic.top_urls_by_bytes(request_table(spark, folder), k)


def top_hosts(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return traffic.top_hosts(request_table(spark, folder), k)


def daily_distinct_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.daily_distinct_hosts(request_table(spark, folder))


def requests_per_host_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.requests_per_host_by_day(request_table(spark, folder))


def bytes_by_status_class(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.bytes_by_status_class(request_table(spark, folder))


def first_seen_hosts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.first_seen_hosts_by_day(request_table(spark, folder))


def requests_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.requests_by_status(request_table(spark, folder))


def status_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.status_by_day(request_table(spark, folder))


def status_top_urls(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return traffic.status_top_urls(request_table(spark, folder), k)


def unparsable_days(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.unparsable_days(request_table(spark, folder))


def request_details(spark: SparkSession, folder: str) -> DataFrame:
    """The request table with the logged hour and the method added."""
    return requests.parse_requests(tables.log_lines(spark, folder), details=True)


def requests_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.requests_by_hour(request_details(spark, folder))


def requests_by_method(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.requests_by_method(request_details(spark, folder))


def session_counts(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.session_counts(request_details(spark, folder))


def broken_pages(spark: SparkSession, folder: str) -> DataFrame:
    return pages.broken_pages(request_details(spark, folder))


def broken_folders(spark: SparkSession, folder: str) -> DataFrame:
    return pages.broken_folders(request_table(spark, folder))


def redirect_map(spark: SparkSession, folder: str) -> DataFrame:
    return redirects.redirect_map(request_details(spark, folder))


def entry_exit_pages(spark: SparkSession, folder: str) -> DataFrame:
    return visits.entry_exit_pages(request_details(spark, folder))


def host_retention_by_week(spark: SparkSession, folder: str) -> DataFrame:
    return visits.host_retention_by_week(request_table(spark, folder))


def request_gaps_by_host(spark: SparkSession, folder: str) -> DataFrame:
    return visits.request_gaps_by_host(request_details(spark, folder))


def traffic_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.traffic_anomalies(request_details(spark, folder))


def delivery_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.delivery_calendar(tables.log_files(spark, folder), tables.log_lines(spark, folder))


def report_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.report_revisions(tables.log_files(spark, folder), request_table(spark, folder))


def log_release(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """Write log files without hosts and users to a fresh folder; return their lines.

    Without a ``key`` each run draws its own, so releases can't be linked.
    """
    key = key or secrets.token_bytes(32)
    return release.write_release(tables.log_lines(spark, folder), scratch_dir(spark, "released-logs"), key)


def resent_file_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Write a fresh request table without files sent twice; return what became of each file."""
    return resent_files.write_requests_once(tables.log_lines(spark, folder), scratch_dir(spark, "requests"))


def file_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.file_line_counts(request_table(spark, folder))


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.duplicate_lines(tables.log_lines(spark, folder))


def traffic_report_table(spark: SparkSession, folder: str) -> DataFrame:
    """The five-question report over a folder's stored ``log_lines``."""
    return report.traffic_report(request_table(spark, folder))


def traffic_report_excluding_marker(
    spark: SparkSession, folder: str, marker: str = DEFAULT_MARKER
) -> DataFrame:
    return report.traffic_report_excluding_marker(tables.log_lines(spark, folder), marker)


def file_registry_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The file registry after merging every delivery notice of ``log_files``."""
    return registry.merge_notices(None, tables.log_files(spark, folder))


def approx_distinct_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_hosts(requests.line_hosts(tables.log_lines(spark, folder)))


def approx_daily_distinct_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_daily_distinct_hosts(request_table(spark, folder))


def approx_top_not_found_urls(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return approx.approx_top_not_found_urls(request_table(spark, folder), k)


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_words(tables.text_lines(spark, folder))


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    return words.tokenize_lines(tables.text_lines(spark, folder))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return words.word_counts(tables.text_lines(spark, folder))


def top_words(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return words.top_words(tables.text_lines(spark, folder), k)


def distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    return words.distinct_words(tables.text_lines(spark, folder))


def document_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return words.document_word_counts(tables.documents(spark, folder))


def malformed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest ``log_lines`` into a fresh request table; return its quarantine."""
    table = scratch_dir(spark, "requests")
    return ingest.quarantine_malformed(tables.log_lines(spark, folder), table)


def report_text_file(spark: SparkSession, folder: str) -> DataFrame:
    """Write the text report of a folder's ``log_lines``; return its lines in order."""
    out = scratch_dir(spark, "traffic-report-text")
    source = tables.table_path(folder, "log_lines")
    started = time.monotonic()
    answers = save_checkpoint(report.traffic_report(request_table(spark, folder)))
    report.write_text_report(answers, source, out, int(1000 * (time.monotonic() - started)))
    return spark.read.text(out)
