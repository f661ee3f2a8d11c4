"""The five-question traffic report.

Questions: 1 distinct hosts, 2 total 404s, 3 top five 404 URLs, 4 404s per
logged day, 5 total bytes. The report is a long table
``question, metric, position, item, value``; scalar answers have position 1
and an empty item.

All five answers come from one pre-aggregate, the *traffic summary*: one
row per host (lines, bytes) plus one row per (URL, logged day) of the 404
lines. It is built in a single scan with one shuffle, partially
aggregated on the map side, and checkpointed; every answer is then a small
aggregate over it. Its size follows the distinct hosts and the distinct
404 URL-days, not the lines. The same summary is what the streaming
report keeps as state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.ranking import number_rows, top_k
from logtally.operators.requests import parse_requests
from logtally.operators.traffic import NOT_FOUND
from logtally.session import save_checkpoint
from logtally.sources.files import read_lines

REPORT_SCHEMA = "question int, metric string, position bigint, item string, value bigint"

HOST_ENTRY = "host"
NOT_FOUND_ENTRY = "not_found"


def summary_entries(requests: DataFrame, count_not_found: Column | None = None) -> DataFrame:
    """Per line, the summary entries it adds to: ``kind, key, day_label, bytes``.

    Every line adds a host entry; a 404 line also adds a not-found entry
    keyed by URL and day. ``count_not_found`` (a boolean column) can keep
    lines out of the 404 questions.
    """
    is_404 = F.col("is_valid") & (F.col("status") == NOT_FOUND)
    if count_not_found is not None:
        is_404 = is_404 & count_not_found
    host_entry = F.struct(
        F.lit(HOST_ENTRY).alias("kind"),
        F.col("host").alias("key"),
        F.lit(None).cast("string").alias("day_label"),
        F.col("bytes").alias("bytes"),
    )
    not_found_entry = F.struct(
        F.lit(NOT_FOUND_ENTRY).alias("kind"),
        F.col("url").alias("key"),
        F.col("day_label").alias("day_label"),
        F.lit(None).cast("bigint").alias("bytes"),
    )
    entries = F.when(is_404, F.array(host_entry, not_found_entry)).otherwise(
        F.array(host_entry)
    )
    return requests.select(F.inline(entries))


def summarize(entries: DataFrame) -> DataFrame:
    """Aggregate summary entries: ``kind, key, day_label, n, bytes``."""
    return entries.groupBy("kind", "key", "day_label").agg(
        F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes")
    )


def traffic_summary(requests: DataFrame, count_not_found: Column | None = None) -> DataFrame:
    """The summary, written once to the checkpoint folder and read back.

    The five answers read it in separate branches of one plan; saving it
    first means the input is scanned and parsed once, not once per branch.
    """
    return save_checkpoint(summarize(summary_entries(requests, count_not_found)))


def _scalar(question: int, metric: str, value: Column, rows: DataFrame) -> DataFrame:
    return rows.agg(value.alias("value")).select(
        F.lit(question).alias("question"),
        F.lit(metric).alias("metric"),
        F.lit(1).cast("bigint").alias("position"),
        F.lit("").alias("item"),
        F.col("value").cast("bigint").alias("value"),
    )


def report_from_summary(summary: DataFrame, k: int = 5) -> DataFrame:
    """The report table from a traffic summary."""
    hosts = summary.filter(F.col("kind") == HOST_ENTRY)
    not_found = summary.filter(F.col("kind") == NOT_FOUND_ENTRY)
    zero = F.lit(0).cast("bigint")

    q1 = _scalar(1, "distinct_hosts", F.count(F.lit(1)), hosts)
    q2 = _scalar(2, "not_found_total", F.coalesce(F.sum("n"), zero), not_found)
    per_url = not_found.groupBy(F.col("key").alias("item")).agg(F.sum("n").alias("value"))
    q3 = top_k(per_url, k, [F.desc("value"), F.desc("item")]).select(
        F.lit(3).alias("question"),
        F.lit("top_not_found_urls").alias("metric"),
        "position",
        "item",
        F.col("value").cast("bigint").alias("value"),
    )
    per_day = not_found.groupBy(F.col("day_label").alias("item")).agg(
        F.sum("n").alias("value")
    )
    q4 = number_rows(per_day, [F.asc("item")]).select(
        F.lit(4).alias("question"),
        F.lit("not_found_by_day").alias("metric"),
        "position",
        "item",
        F.col("value").cast("bigint").alias("value"),
    )
    q5 = _scalar(5, "total_bytes", F.coalesce(F.sum("bytes"), zero), hosts)
    return q1.unionByName(q2).unionByName(q3).unionByName(q4).unionByName(q5)


def traffic_report(requests: DataFrame, k: int = 5) -> DataFrame:
    """The five answers over a request table."""
    return report_from_summary(traffic_summary(requests), k)


def traffic_report_excluding_marker(lines: DataFrame, marker: str, k: int = 5) -> DataFrame:
    """The report where lines containing ``marker`` are left out of questions 2-4.

    ``lines`` is a line table with ``value``. Questions 1 and 5 still count
    every line, so a host whose lines hold the marker still counts as a host.
    """
    flagged = lines.withColumn("_counts_404", ~F.col("value").contains(F.lit(marker)))
    requests = parse_requests(flagged)
    return report_from_summary(traffic_summary(requests, F.col("_counts_404")), k)


def write_report(report: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Save the report, replacing the last run's output at ``path``."""
    report.write.mode("overwrite").format(fmt).save(path)


# Text report ---------------------------------------------------------------

#: What each question's lines start with.
LABELS = {
    1: "distinct hosts",
    2: "not found, all",
    3: "not found, by URL",
    4: "not found, by day",
    5: "bytes sent",
}


def report_text(report: DataFrame, source: str, elapsed_ms: int) -> DataFrame:
    """The report as aligned text, one line for each row between a title and a closing line.

    Returns ``value`` with ``question`` and ``position``, which order the
    lines for reading.
    """
    label = F.element_at(F.create_map(*[F.lit(x) for pair in LABELS.items() for x in pair]), F.col("question"))
    number = F.lpad(F.format_number("value", 0), 20, " ")
    body = report.select(
        F.rtrim(F.concat(F.rpad(label, 20, " "), number, F.lit("  "), F.coalesce("item", F.lit("")))).alias("value"),
        F.col("question").cast("int").alias("question"),
        F.col("position").cast("bigint").alias("position"),
    )
    frame = report.sparkSession.createDataFrame(
        [(f"# Traffic of {source}", 0, 0), (f"# answered in {elapsed_ms / 1000:.1f} s", 9, 0)],
        "value string, question int, position bigint",
    )
    return frame.unionByName(body)


def write_text_report(report: DataFrame, source: str, path: str, elapsed_ms: int) -> None:
    """Write a finished report as UTF-8 text files in ``path``, in reading order by name."""
    text = report_text(report, source, elapsed_ms)
    text.orderBy("question", "position").select("value").write.mode("overwrite").text(path)


def run_traffic_report(spark: SparkSession, paths, out: str, k: int = 5) -> DataFrame:
    """Read log files by path or glob, answer the five questions, save the report.

    The report at ``out`` is replaced; it is returned read back.
    """
    write_report(traffic_report(parse_requests(read_lines(spark, paths)), k), out)
    return spark.read.schema(REPORT_SCHEMA).parquet(out)
