"""Which pages and folders of the site are broken.

Every function takes a request table parsed with ``details=True``. A line
works if its status is 200 or 304 and fails if it is 404; other statuses
play no part. Repeated lines all count and URLs compare exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.logline import utc_time
from logtally.operators.traffic import NOT_FOUND, valid
from logtally.session import save_checkpoint

WORKING = (200, 304)

# Parts into which the moments of one URL are dealt, so that no task gets all of a hot one.
PARTS = 32


def _works() -> Column:
    return F.col("status").isin(*WORKING)


def _fails() -> Column:
    return F.col("status") == NOT_FOUND


def page_moments(details: DataFrame) -> DataFrame:
    """``url, seconds, n_working, n_failures``: what each URL did in each second.

    Only lines with a readable stamp count. The others are left out after the
    grouping: as a filter on the lines, the test would read every stamp twice.
    """
    readable = F.col("seconds").isNotNull()
    moments = valid(details).filter(_works() | _fails()).groupBy("url", "seconds").agg(
        F.count_if(readable & _works()).alias("n_working"), F.count_if(readable & _fails()).alias("n_failures")
    )
    return moments.filter((F.col("n_working") > 0) | (F.col("n_failures") > 0))


def failures_since(moments: DataFrame, last_worked: DataFrame) -> DataFrame:
    """``url, broken, n_failures``: first failure after ``last_worked`` (``url, worked``), and how many.

    The moments of a URL are dealt over ``PARTS`` groups before they meet its
    last working line, so that a URL with most of the traffic is shared out.
    """
    part = F.pmod(F.floor(F.col("seconds") / 60), F.lit(PARTS)).cast("int")
    dealt = last_worked.select("url", "worked", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    failing = moments.filter(F.col("n_failures") > 0).withColumn("part", part)
    return (
        failing.join(dealt, ["url", "part"])
        .filter(F.col("seconds") > F.col("worked"))
        .groupBy("url")
        .agg(F.min("seconds").alias("broken"), F.sum("n_failures").alias("n_failures"))
    )


def broken_pages(details: DataFrame) -> DataFrame:
    """``url, last_worked_at, broken_at, n_failures`` of URLs that worked and have only failed since.

    A failure in the same second as the last working line is not after it.
    Times are UTC, so servers in different zones compare rightly.
    """
    moments = save_checkpoint(page_moments(details))
    last = moments.groupBy("url").agg(
        F.max(F.when(F.col("n_working") > 0, F.col("seconds"))).alias("worked"),
        F.max(F.when(F.col("n_failures") > 0, F.col("seconds"))).alias("failed"),
    )
    broken = save_checkpoint(last.filter(F.col("failed") > F.col("worked")).select("url", "worked"))
    return broken.join(failures_since(moments, broken), "url").select(
        "url",
        utc_time("worked").alias("last_worked_at"),
        utc_time("broken").alias("broken_at"),
        "n_failures",
    )


def path_of_url(url: str | Column = "url") -> Column:
    """The URL up to its first question mark."""
    return F.substring_index(url, "?", 1)


def _folders(path: Column) -> Column:
    """Every prefix of a path that ends in a slash, the longest last."""
    steps = F.split(path, "/")
    ends = F.filter(F.sequence(F.lit(0), F.size(steps) - 1), lambda end: end > 0)
    return F.transform(ends, lambda end: F.concat(F.array_join(F.slice(steps, 1, end), "/"), F.lit("/")))


def broken_folders(requests: DataFrame, ratio: int = 9) -> DataFrame:
    """``folder, n_paths, n_failures, n_working`` of the outermost folders that fail as a whole.

    A folder is broken if at least two different paths in it fail and it
    has at least ``ratio`` failing lines for every working one. A broken
    folder within another is not listed again, so no line counts twice.
    """
    paths = (
        valid(requests).filter(_works() | _fails())
        .groupBy(path_of_url().alias("path"))
        .agg(F.count_if(_fails()).alias("n_failures"), F.count_if(_works()).alias("n_working"))
    )
    folders = (
        paths.select(F.explode(_folders(F.col("path"))).alias("folder"), "n_failures", "n_working")
        .groupBy("folder")
        .agg(
            F.count_if(F.col("n_failures") > 0).alias("n_paths"),
            F.sum("n_failures").alias("n_failures"),
            F.sum("n_working").alias("n_working"),
        )
    )
    broken = save_checkpoint(
        folders.filter((F.col("n_paths") >= 2) & (F.col("n_failures") >= ratio * F.col("n_working")))
    )
    # A folder's own prefixes end with the folder itself.
    above = F.explode(F.expr("slice(above, 1, size(above) - 1)")).alias("outer_folder")
    inner = (
        broken.select("folder", _folders(F.col("folder")).alias("above")).select("folder", above)
        .join(broken.select(F.col("folder").alias("outer_folder")), "outer_folder", "left_semi")
        .select("folder").distinct()
    )
    return broken.join(inner, "folder", "left_anti")
