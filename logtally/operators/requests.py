"""From raw log lines to the typed request table.

``parse_requests`` is the ingest step every traffic question starts from.
It never fails on bad input: a line that is not a complete request is kept
with ``is_valid = false``, its host set to its first token and every other
field null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions import logline as L

# Placeholder host under which malformed lines are counted when they are
# bucketed together instead of keeping their first token.
MALFORMED_HOST = "invalid_data"


def parse_requests(
    lines: DataFrame, value: str = "value", keep_value: bool = False, details: bool = False
) -> DataFrame:
    """Add the request fields to a table of log lines.

    Every input column is kept (``file_name`` and ``line_no`` travel along),
    ``value`` only with ``keep_value``, and the request columns are
    appended: ``is_valid, host, day_label, day, url, status, bytes``.
    With ``details``, ``hour`` (logged hour 0-23), ``method`` (the
    upper-case word dropped from the URL, '' if none) and ``seconds`` (the
    stamp as epoch seconds, zone applied) follow.
    """
    keep = [c for c in lines.columns if c != value or keep_value]
    v = F.col(value)
    # Each step is its own projection so every intermediate is computed
    # once per line: one match, then plain splits of the rewritten text.
    # The match sits in a one-row generator: the optimizer never pushes a
    # filter on parsed fields (is_valid, status) below a generator, so
    # the pattern is matched once per line rather than once in the filter
    # and again in the projection.
    matched = lines.select(
        *keep,
        L.line_host(v).alias("host"),
        F.inline(F.array(F.struct(L.fields_of_line(v).alias("_fields"), v.alias("_line")))),
    )
    cut = matched.select(
        *keep, "host",
        F.coalesce(F.col("_fields") != F.col("_line"), F.lit(False)).alias("is_valid"),
        F.split("_fields", " ", 3).alias("_parts"),
    )
    tail = cut.select(
        *keep, "host", "is_valid",
        F.get("_parts", 0).alias("_status"), F.get("_parts", 1).alias("_bytes"),
        F.split(F.get("_parts", 2), "]", 2).alias("_stamp_request"),
    )
    fields = tail.select(
        *keep, "host", "is_valid", "_status", "_bytes",
        F.get("_stamp_request", 0).alias("_stamp"),
        F.get("_stamp_request", 1).alias("_request"),
    )
    valid = F.col("is_valid")
    label = L.day_label_of_stamp(F.col("_stamp"))
    extra = []
    if details:
        extra = [
            F.when(valid, L.hour_of_stamp(F.col("_stamp"))).alias("hour"),
            F.when(valid, L.method_of_request(F.col("_request"))).alias("method"),
            F.when(valid, L.seconds_of_stamp(F.col("_stamp"))).alias("seconds"),
        ]
    return fields.select(
        *keep,
        "is_valid",
        "host",
        F.when(valid, label).alias("day_label"),
        F.when(valid, L.day_of_label(label)).alias("day"),
        F.when(valid, L.url_of_request(F.col("_request"))).alias("url"),
        F.when(valid, F.col("_status").cast("int")).alias("status"),
        F.when(valid, L.bytes_of_token(F.col("_bytes"))).alias("bytes"),
        *extra,
    )


def line_hosts(lines: DataFrame, value: str = "value") -> DataFrame:
    """Just the host of every line (``host``), for questions that need nothing else.

    Cheaper than ``parse_requests`` when only hosts matter: one short
    anchored match per line.
    """
    return lines.select(L.line_host(F.col(value)).alias("host"))


def exclude_lines(lines: DataFrame, marker: str, value: str = "value") -> DataFrame:
    """Drop lines whose text contains ``marker`` (case-sensitive substring).

    An empty marker is contained in every line, so it drops every row.
    """
    return lines.filter(~F.col(value).contains(F.lit(marker)))


def malformed_lines(requests: DataFrame) -> DataFrame:
    """Malformed lines counted by their first token: ``host, n``."""
    return (
        requests.filter(~F.col("is_valid"))
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("n"))
    )
