"""How client hosts move through the site and when they come back.

Functions take the request table; those that need moments take one parsed
with ``details=True`` and use lines with a readable stamp only. Hosts and
URLs compare exactly and repeated lines all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.operators.traffic import SESSION_GAP_SECONDS, valid
from logtally.session import save_checkpoint


def entry_exit_pages(details: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """``url, n_entries, n_exits``: sessions that begin and that end at each URL.

    A session is a run of one host's requests with no pause longer than
    ``gap`` seconds. Lines of one second follow each other by file and line.
    Each host's time is cut into stretches of ``gap`` seconds, inside which no
    session can end; only the first and last line of a stretch matter, so even
    the busiest host is a few rows a day by the time its stretches are ordered.
    To order stretches takes two moments and two URLs of each, and only one of
    either where first and last line are the same.

    Lines without a readable stamp form stretches that are dropped after the
    grouping: as a filter on the lines, the test would read every stamp twice.
    """
    line = F.struct("seconds", "file_name", "line_no", "url")
    several = F.col("first") != F.col("last")
    stretches = (
        valid(details)
        .groupBy("host", F.floor(F.col("seconds") / gap).alias("stretch"))
        .agg(F.min(line).alias("first"), F.max(line).alias("last"))
        .filter(F.col("first.seconds").isNotNull())
        .select(
            "host",
            F.col("first.seconds").alias("begun"), F.col("first.url").alias("first_url"),
            F.when(several, F.col("last.seconds")).alias("ended"), F.when(several, F.col("last.url")).alias("last_url"),
        )
    )
    in_order = Window.partitionBy("host").orderBy("begun")
    before = F.coalesce(F.lag("ended").over(in_order), F.lag("begun").over(in_order))
    begins = F.col("begun") - before > gap
    ends = F.lead("begun").over(in_order) - F.coalesce("ended", "begun") > gap
    last_url = F.when(F.col("ended").isNull(), F.col("first_url")).otherwise(F.col("last_url"))
    marked = stretches.select(
        F.when(F.coalesce(begins, F.lit(True)), F.col("first_url")).alias("entry"),
        F.when(F.coalesce(ends, F.lit(True)), last_url).alias("exit"),
    )
    sides = F.array(
        F.struct(F.col("entry").alias("url"), F.lit(1).alias("enters")),
        F.struct(F.col("exit").alias("url"), F.lit(0).alias("enters")),
    )
    return (
        marked.select(F.inline(sides)).filter(F.col("url").isNotNull())
        .groupBy("url")
        .agg(
            F.count_if(F.col("enters") == 1).alias("n_entries"),
            F.count_if(F.col("enters") == 0).alias("n_exits"),
        )
    )


def host_retention_by_week(requests: DataFrame) -> DataFrame:
    """``first_week, weeks_later, n_hosts``: of the hosts first seen in a week, how many came back when.

    Weeks start on Monday and go by the day as logged. Week 0 holds all hosts of
    its first week.
    """
    monday = F.trunc("day", "week")
    hosts = valid(requests).filter(F.col("day").isNotNull()).groupBy("host").agg(F.collect_set(monday).alias("weeks"))
    seen = hosts.select(F.array_min("weeks").alias("first_week"), F.explode("weeks").alias("week"))
    later = (F.date_diff("week", "first_week") / 7).cast("int")
    return seen.groupBy("first_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("n_hosts"))


# Length of the pieces into which a host's time is cut to find its gaps.
GAP_STRETCH_SECONDS = 6 * 3600


def request_gaps(details: DataFrame) -> DataFrame:
    """``host, gap, n``: how often each number of seconds lies between a host's lines.

    Lines of one second are counted first. A host's seconds are then put in
    order piece by piece, and each piece's last second meets the first of
    the next, so that no task orders all of a busy host's lines. The counted
    seconds are saved, as both steps need them and lines are slow to parse.
    """
    moments = save_checkpoint(
        valid(details).filter(F.col("seconds").isNotNull())
        .groupBy("host", "seconds").agg(F.count(F.lit(1)).alias("n"))
    ).withColumn("stretch", F.floor(F.col("seconds") / GAP_STRETCH_SECONDS))
    inside = Window.partitionBy("host", "stretch").orderBy("seconds")
    one, none = (F.lit(n).cast("bigint") for n in (1, 0))
    paces = F.array(
        F.struct(none.alias("gap"), (F.col("n") - 1).alias("n")),
        F.struct((F.col("next") - F.col("seconds")).alias("gap"), one.alias("n")),
    )
    within = moments.withColumn("next", F.lead("seconds").over(inside)).select("host", F.inline(paces))
    stretches = moments.groupBy("host", "stretch").agg(F.min("seconds").alias("first"), F.max("seconds").alias("last"))
    onwards = F.lead("first").over(Window.partitionBy("host").orderBy("stretch")) - F.col("last")
    between = stretches.select("host", onwards.alias("gap"), one.alias("n"))
    found = within.unionAll(between).filter(F.col("gap").isNotNull() & (F.col("n") > 0))
    return found.groupBy("host", "gap").agg(F.sum("n").alias("n"))


def request_gaps_by_host(details: DataFrame) -> DataFrame:
    """``host, n_gaps, gap_p10, gap_p50, gap_p90``: the usual pauses between a host's requests.

    Crawlers keep a steady pace, people pause. The quantiles are exact: each
    is the smallest gap that at least that share of the gaps does not exceed.
    A host's different gaps add up to no more than the time the logs span, so
    there are few of them (some 3,000 in two months) however many lines it has.
    """
    gaps = request_gaps(details).groupBy("host").agg(
        F.sum("n").alias("n_gaps"), F.sort_array(F.collect_list(F.struct("gap", "n"))).alias("gaps")
    )

    def quantile(percent: int):
        start = F.struct(F.lit(0).cast("bigint").alias("upto"), F.lit(None).cast("bigint").alias("gap"))
        reached = lambda state, entry: F.struct(
            (state["upto"] + entry["n"]).alias("upto"),
            F.when(100 * state["upto"] < percent * F.col("n_gaps"), entry["gap"]).otherwise(state["gap"]).alias("gap"),
        )
        return F.aggregate("gaps", start, reached)["gap"].cast("double").alias(f"gap_p{percent}")

    return gaps.select("host", "n_gaps", quantile(10), quantile(50), quantile(90))
