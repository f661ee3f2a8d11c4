"""Traffic questions over the typed request table.

Every function takes the request table of ``parse_requests`` (columns
``is_valid, host, day_label, day, url, status, bytes``, possibly with more)
and returns a lazy DataFrame. Counts and sums are ``bigint``. All of them
are single-pass aggregations: Spark aggregates each partition before the
shuffle, so a host or URL that makes a large share of all lines costs one
row per partition in the exchange, not one per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.logline import day_of_label
from logtally.operators.ranking import number_rows, top_k, top_k_per_group
from logtally.operators.requests import MALFORMED_HOST

NOT_FOUND = 404


def _n() -> Column:
    return F.count(F.lit(1)).alias("n")


def _bytes_sum(name: str = "total_bytes") -> Column:
    return F.coalesce(F.sum("bytes"), F.lit(0).cast("bigint")).alias(name)


def _count_if(cond: Column, name: str) -> Column:
    return F.count(F.when(cond, F.lit(1))).alias(name)


def with_day(per_label: DataFrame) -> DataFrame:
    """Add ``day`` after ``day_label``, derived from the label.

    The date is a function of the label alone, so day questions group by
    the label and parse it once per group instead of once per line.
    """
    cols = []
    for c in per_label.columns:
        cols.append(c)
        if c == "day_label":
            cols.append(day_of_label(F.col("day_label")).alias("day"))
    return per_label.select(*cols)


def valid(requests: DataFrame) -> DataFrame:
    return requests.filter(F.col("is_valid"))


def with_status(requests: DataFrame, status: int = NOT_FOUND) -> DataFrame:
    """Well-formed requests answered with ``status`` (compared as a number)."""
    return requests.filter(F.col("is_valid") & (F.col("status") == status))


# Hosts ---------------------------------------------------------------------


def requests_per_host(requests: DataFrame) -> DataFrame:
    """``host, n`` over all lines; malformed lines count under their first token."""
    return requests.groupBy("host").agg(_n())


def requests_per_host_bucket(requests: DataFrame) -> DataFrame:
    """``host, n`` with every malformed line under the host ``invalid_data``."""
    host = F.when(F.col("is_valid"), F.col("host")).otherwise(F.lit(MALFORMED_HOST))
    return requests.groupBy(host.alias("host")).agg(_n())


def distinct_hosts(requests: DataFrame) -> DataFrame:
    """``malformed, n_hosts`` for the three treatments of malformed lines.

    ``token``: every line's first token is a host; ``bucket``: hosts of
    well-formed lines plus one for all malformed lines; ``drop``: hosts of
    well-formed lines only. One shuffle by host, then a one-row aggregate.
    """
    per_host = requests.groupBy("host").agg(
        F.max(F.col("is_valid").cast("int")).alias("_valid"),
        F.max((~F.col("is_valid")).cast("int")).alias("_malformed"),
    )
    totals = per_host.agg(
        F.count(F.lit(1)).alias("token"),
        F.coalesce(F.sum("_valid"), F.lit(0)).cast("bigint").alias("drop"),
        F.coalesce(F.max("_malformed"), F.lit(0)).cast("bigint").alias("_any_malformed"),
    )
    return totals.select(
        F.inline(
            F.array(
                F.struct(F.lit("token").alias("malformed"), F.col("token").alias("n_hosts")),
                F.struct(
                    F.lit("bucket").alias("malformed"),
                    (F.col("drop") + F.col("_any_malformed")).alias("n_hosts"),
                ),
                F.struct(F.lit("drop").alias("malformed"), F.col("drop").alias("n_hosts")),
            )
        )
    )


def top_hosts(requests: DataFrame, k: int = 10) -> DataFrame:
    """``position, host, n``: the ``k`` hosts with most well-formed requests."""
    counts = valid(requests).groupBy("host").agg(_n())
    return top_k(counts, k, [F.desc("n"), F.desc("host")]).select("position", "host", "n")


def bytes_by_host(requests: DataFrame) -> DataFrame:
    """``host, n_requests, total_bytes`` over well-formed requests."""
    return valid(requests).groupBy("host").agg(
        F.count(F.lit(1)).alias("n_requests"), _bytes_sum()
    )


def daily_distinct_hosts(requests: DataFrame) -> DataFrame:
    """``day_label, day, n_requests, n_hosts`` per logged day."""
    per_host_day = valid(requests).groupBy("day_label", "host").agg(_n())
    return with_day(
        per_host_day.groupBy("day_label").agg(
            F.sum("n").alias("n_requests"), F.count(F.lit(1)).alias("n_hosts")
        )
    )


def requests_per_host_by_day(requests: DataFrame) -> DataFrame:
    """``host, day_label, day, n_requests, total_bytes`` per host and logged day."""
    per_host_day = valid(requests).groupBy("host", "day_label").agg(
        F.count(F.lit(1)).alias("n_requests"), _bytes_sum()
    )
    return with_day(per_host_day)


def first_seen_hosts_by_day(requests: DataFrame) -> DataFrame:
    """``day, n_new_hosts``: hosts counted on the earliest real day they appear."""
    host_days = with_day(valid(requests).groupBy("host", "day_label").agg(_n()))
    first_day = (
        host_days.filter(F.col("day").isNotNull())
        .groupBy("host")
        .agg(F.min("day").alias("day"))
    )
    return first_day.groupBy("day").agg(F.count(F.lit(1)).alias("n_new_hosts"))


# 404 responses -------------------------------------------------------------


def not_found_requests(requests: DataFrame) -> DataFrame:
    """``url, day_label, day`` of every 404 line, repeats kept."""
    return with_status(requests).select("url", "day_label", "day")


def not_found_total(requests: DataFrame) -> DataFrame:
    """``n``: the number of 404 lines (0 when there are none)."""
    return with_status(requests).agg(_n())


def not_found_by_url(requests: DataFrame) -> DataFrame:
    """``url, n``: 404 lines per URL, all methods merged."""
    return with_status(requests).groupBy("url").agg(_n())


def not_found_top_urls(requests: DataFrame, k: int = 5) -> DataFrame:
    """``position, url, n``: the ``k`` URLs with most 404s, ties by URL descending."""
    return top_k(not_found_by_url(requests), k, [F.desc("n"), F.desc("url")]).select(
        "position", "url", "n"
    )


def not_found_by_day(requests: DataFrame) -> DataFrame:
    """``position, day_label, day, n`` with days ordered by their text."""
    per_day = with_day(with_status(requests).groupBy("day_label").agg(_n()))
    return number_rows(per_day, [F.asc("day_label")]).select(
        "position", "day_label", "day", "n"
    )


def not_found_by_day_calendar(requests: DataFrame) -> DataFrame:
    """``position, day_label, day, n`` in calendar order, unreal days last."""
    per_day = with_day(with_status(requests).groupBy("day_label").agg(_n()))
    return number_rows(per_day, [F.asc_nulls_last("day"), F.asc("day_label")]).select(
        "position", "day_label", "day", "n"
    )


def not_found_by_host(requests: DataFrame) -> DataFrame:
    """``host, n``: 404 lines per requesting host."""
    return with_status(requests).groupBy("host").agg(_n())


def not_found_by_url_day(requests: DataFrame) -> DataFrame:
    """``url, day_label, day, n``: 404 lines per URL and logged day."""
    return with_day(with_status(requests).groupBy("url", "day_label").agg(_n()))


def dead_link_days(requests: DataFrame) -> DataFrame:
    """``url, n, first_day, last_day, n_days`` for every URL that drew a 404."""
    # Several labels (01/Jul, 01/JUL) can be one day.
    per_day = not_found_by_url_day(requests).groupBy("url", "day").agg(F.sum("n").alias("n"))
    return per_day.groupBy("url").agg(
        F.sum("n").alias("n"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("day").alias("n_days"),
    )


def not_found_rate_by_day(requests: DataFrame) -> DataFrame:
    """``day_label, day, n_requests, n_not_found, rate`` per logged day."""
    per_day = valid(requests).groupBy("day_label").agg(
        F.count(F.lit(1)).alias("n_requests"),
        _count_if(F.col("status") == NOT_FOUND, "n_not_found"),
    )
    return with_day(per_day).withColumn("rate", F.col("n_not_found") / F.col("n_requests"))


# Bytes, URLs, statuses, days -----------------------------------------------


def total_bytes(requests: DataFrame) -> DataFrame:
    """``total_bytes``: exact 64-bit sum over well-formed lines (0 if none)."""
    return valid(requests).agg(_bytes_sum())


def bytes_by_day(requests: DataFrame) -> DataFrame:
    """``day_label, day, n_requests, total_bytes`` per logged day."""
    return with_day(
        valid(requests).groupBy("day_label").agg(F.count(F.lit(1)).alias("n_requests"), _bytes_sum())
    )


def requests_by_url(requests: DataFrame) -> DataFrame:
    """``url, n_requests, n_not_found, total_bytes`` per URL."""
    return valid(requests).groupBy("url").agg(
        F.count(F.lit(1)).alias("n_requests"),
        _count_if(F.col("status") == NOT_FOUND, "n_not_found"),
        _bytes_sum(),
    )


def top_urls_by_bytes(requests: DataFrame, k: int = 10) -> DataFrame:
    """``position, url, total_bytes``: the ``k`` URLs that served most bytes."""
    per_url = valid(requests).groupBy("url").agg(_bytes_sum())
    return top_k(per_url, k, [F.desc("total_bytes"), F.desc("url")]).select(
        "position", "url", "total_bytes"
    )


def requests_by_status(requests: DataFrame) -> DataFrame:
    """``status, n, total_bytes`` per response status."""
    return valid(requests).groupBy("status").agg(_n(), _bytes_sum())


def bytes_by_status_class(requests: DataFrame) -> DataFrame:
    """``status_class, n, total_bytes`` per status class ('2xx', '3xx', '4xx', ...)."""
    status_class = F.concat((F.col("status") / 100).cast("int").cast("string"), F.lit("xx"))
    return valid(requests).groupBy(status_class.alias("status_class")).agg(_n(), _bytes_sum())


def status_by_day(requests: DataFrame) -> DataFrame:
    """``day_label, day, status, n`` per logged day and status."""
    return with_day(valid(requests).groupBy("day_label", "status").agg(_n()))


def status_top_urls(requests: DataFrame, k: int = 5) -> DataFrame:
    """``status, position, url, n``: the ``k`` most requested URLs of each status."""
    counts = valid(requests).groupBy("status", "url").agg(_n())
    ranked = top_k_per_group(counts, ["status"], k, [F.desc("n"), F.desc("url")])
    return ranked.select("status", "position", "url", "n")


def unparsable_days(requests: DataFrame) -> DataFrame:
    """``day_label, n, n_not_found`` for logged days that are not real dates."""
    per_label = valid(requests).groupBy("day_label").agg(
        F.count(F.lit(1)).alias("n"), _count_if(F.col("status") == NOT_FOUND, "n_not_found")
    )
    return with_day(per_label).filter(F.col("day").isNull()).drop("day")


def requests_by_hour(details: DataFrame) -> DataFrame:
    """``hour, n_requests, n_not_found, total_bytes`` per logged hour of day.

    ``details`` is a request table parsed with ``details=True``; lines whose
    stamp has no readable hour count under a null hour.
    """
    return valid(details).groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_requests"),
        _count_if(F.col("status") == NOT_FOUND, "n_not_found"),
        _bytes_sum(),
    )


def requests_by_method(details: DataFrame) -> DataFrame:
    """``method, n, n_not_found`` per request method ('' when a request has none)."""
    return valid(details).groupBy("method").agg(
        _n(), _count_if(F.col("status") == NOT_FOUND, "n_not_found")
    )


# Gap between two requests of a host that starts a new session.
SESSION_GAP_SECONDS = 30 * 60


def session_counts(details: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """``host, n_sessions, n_requests`` over well-formed lines with a readable stamp.

    A session is a run of one host's requests with no gap longer than
    ``gap`` seconds (stamps read with their zone). Requests are summed up per
    host and ``gap``-long stretch of time, inside which no session can end,
    so only one row for each stretch is compared with the one before it.
    """
    stretches = (
        valid(details).filter(F.col("seconds").isNotNull())
        .groupBy("host", F.floor(F.col("seconds") / gap).alias("_stretch"))
        .agg(
            F.min("seconds").alias("_first"),
            F.max("seconds").alias("_last"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    before = F.lag("_last").over(Window.partitionBy("host").orderBy("_stretch"))
    starts = F.coalesce(F.col("_first") - before > gap, F.lit(True))
    return (
        stretches.withColumn("_starts", starts.cast("bigint"))
        .groupBy("host")
        .agg(F.sum("_starts").alias("n_sessions"), F.sum("_n").alias("n_requests"))
    )


# Deliveries ----------------------------------------------------------------


def file_line_counts(requests: DataFrame) -> DataFrame:
    """``file_name, n_lines, n_malformed, n_not_found, total_bytes`` per landed file."""
    return requests.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        _count_if(~F.col("is_valid"), "n_malformed"),
        _count_if(F.col("is_valid") & (F.col("status") == NOT_FOUND), "n_not_found"),
        _bytes_sum(),
    )


def duplicate_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """``value, n`` for every exact line text that occurs in two or more rows."""
    return (
        lines.groupBy(F.col(value).alias("value"))
        .agg(_n())
        .filter(F.col("n") >= 2)
    )
