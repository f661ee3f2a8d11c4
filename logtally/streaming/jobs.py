"""Streaming versions of the traffic and word questions.

Each ``start_*`` function takes a stream of lines (see ``sources``), a
sink folder and a checkpoint folder, and starts the query; each
``read_*`` function turns what the sink holds into the answer, equal to
the batch answer over every line processed so far. Late lines simply
add to their own day: no window is ever closed, since days are keys of
the running aggregate, not event-time windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtally.operators import traffic, words
from logtally.operators.ranking import number_rows, top_k
from logtally.operators.requests import line_hosts, parse_requests
from logtally.plans import ingest, report
from logtally.streaming.state import current, start_running_aggregate


def _n():
    return F.count(F.lit(1)).alias("n")


# Request table ---------------------------------------------------------------


def start_request_ingest(
    lines: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append every arriving line, parsed, to the request table at ``table``.

    The Parquet file sink commits each micro-batch's files in its own log
    (``_spark_metadata``) together with the checkpoint, so each line lands
    exactly once across restarts; readers see committed files only. Each
    micro-batch adds a few files a day, not one from every task.
    """
    return (
        ingest.by_day(ingest.stored_rows(lines))
        .writeStream.format("parquet")
        .partitionBy("is_valid", "day")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start(table)
    )


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    return ingest.read_request_table(spark, table)


# Running aggregates ----------------------------------------------------------


def start_not_found_by_day(lines, sink, checkpoint, trigger=None) -> StreamingQuery:
    """404 lines per logged day label; the date is derived when reading."""
    rows = traffic.with_status(parse_requests(lines))
    return start_running_aggregate(rows, ["day_label"], [_n()], sink, checkpoint, trigger)


def read_not_found_by_day(spark: SparkSession, sink: str) -> DataFrame:
    per_day = traffic.with_day(current(spark, sink, "day_label string, n long", ["day_label"]))
    return number_rows(per_day, [F.asc("day_label")]).select("position", "day_label", "day", "n")


def start_not_found_by_url(lines, sink, checkpoint, trigger=None) -> StreamingQuery:
    rows = traffic.with_status(parse_requests(lines))
    return start_running_aggregate(rows, ["url"], [_n()], sink, checkpoint, trigger)


def read_not_found_top_urls(spark: SparkSession, sink: str, k: int = 5) -> DataFrame:
    per_url = current(spark, sink, "url string, n long", ["url"])
    return top_k(per_url, k, [F.desc("n"), F.desc("url")]).select("position", "url", "n")


def start_host_flags(lines, sink, checkpoint, trigger=None) -> StreamingQuery:
    """Per host: whether it was seen on a well-formed and on a malformed line."""
    rows = parse_requests(lines)
    flags = [
        F.max(F.col("is_valid").cast("int")).alias("any_valid"),
        F.max((~F.col("is_valid")).cast("int")).alias("any_malformed"),
    ]
    return start_running_aggregate(rows, ["host"], flags, sink, checkpoint, trigger)


def read_distinct_hosts(spark: SparkSession, sink: str) -> DataFrame:
    hosts = current(spark, sink, "host string, any_valid int, any_malformed int", ["host"])
    # One row per (host, kind of line it was seen on) gives back the batch input shape.
    pairs = hosts.select(
        "host",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.col("any_valid") == 1, F.lit(True)),
                    F.when(F.col("any_malformed") == 1, F.lit(False)),
                )
            )
        ).alias("is_valid"),
    )
    return traffic.distinct_hosts(pairs)


def start_requests_per_host(lines, sink, checkpoint, trigger=None) -> StreamingQuery:
    rows = line_hosts(lines)
    return start_running_aggregate(rows, ["host"], [_n()], sink, checkpoint, trigger)


def read_requests_per_host(spark: SparkSession, sink: str) -> DataFrame:
    return current(spark, sink, "host string, n long", ["host"])


def start_total_bytes(lines, sink, checkpoint, trigger=None) -> StreamingQuery:
    rows = traffic.valid(parse_requests(lines))
    total = [F.coalesce(F.sum("bytes"), F.lit(0).cast("bigint")).alias("total_bytes")]
    return start_running_aggregate(rows, [], total, sink, checkpoint, trigger)


def read_total_bytes(spark: SparkSession, sink: str) -> DataFrame:
    totals = current(spark, sink, "total_bytes long", [])
    return totals.select(F.coalesce(F.col("total_bytes"), F.lit(0).cast("bigint")).alias("total_bytes"))


def start_traffic_summary(
    lines, sink, checkpoint, trigger=None, report_path: str | None = None
) -> StreamingQuery:
    """The traffic summary (see ``plans.report``) as running state.

    With ``report_path`` the report table there is renewed after every batch.
    """
    spark = lines.sparkSession

    def renew() -> None:
        report.write_report(read_traffic_report(spark, sink), report_path)

    entries = report.summary_entries(parse_requests(lines))
    keys = ["kind", "key", "day_label"]
    aggs = [_n(), F.sum("bytes").alias("bytes")]
    return start_running_aggregate(
        entries, keys, aggs, sink, checkpoint, trigger, after_batch=renew if report_path else None
    )


def read_traffic_report(spark: SparkSession, sink: str, k: int = 5) -> DataFrame:
    summary = current(
        spark, sink,
        "kind string, key string, day_label string, n long, bytes long",
        ["kind", "key", "day_label"],
    )
    return report.report_from_summary(summary, k)


def start_word_counts(lines, sink, checkpoint, trigger=None) -> StreamingQuery:
    return start_running_aggregate(words.words(lines), ["word"], [_n()], sink, checkpoint, trigger)


def read_word_counts(spark: SparkSession, sink: str) -> DataFrame:
    return current(spark, sink, "word string, n long", ["word"])
