"""Cheap estimates for very large inputs.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``),
whose state is a few kilobytes per group whatever the input size.

The most frequent 404 URLs come from Spark's ``approx_top_k`` sketch: a bounded
number of counters for each partition, merged into one sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.operators.ranking import top_k
from logtally.operators.traffic import valid, with_day, with_status
from logtally.operators.words import words

# Relative standard deviation asked of HyperLogLog++ (about 1%, so a 5%
# error is several standard deviations away).
DISTINCT_RSD = 0.01

# Counters per heavy-hitter summary; the count error is at most T / 1001.
HEAVY_HITTER_COUNTERS = 1000



def approx_distinct_hosts(requests: DataFrame) -> DataFrame:
    """``n_hosts_est``: estimated distinct first tokens over all lines."""
    return requests.agg(
        F.approx_count_distinct("host", DISTINCT_RSD).cast("double").alias("n_hosts_est")
    )


def approx_daily_distinct_hosts(requests: DataFrame) -> DataFrame:
    """``day_label, day, n_requests, n_hosts_est`` per logged day."""
    per_day = valid(requests).groupBy("day_label").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.approx_count_distinct("host", DISTINCT_RSD).cast("double").alias("n_hosts_est"),
    )
    return with_day(per_day)


def approx_distinct_words(lines: DataFrame, value: str = "value") -> DataFrame:
    """``n_words_est``: estimated distinct words, the empty word included."""
    return words(lines, value).agg(
        F.approx_count_distinct("word", DISTINCT_RSD).cast("double").alias("n_words_est")
    )


def approx_top_not_found_urls(
    requests: DataFrame, k: int = 5, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """``position, url, n_est``: estimated top ``k`` 404 URLs from a bounded sketch.

    More than ``k`` are asked for, so that ties at the end are settled by URL.
    """
    sketch = F.call_function("approx_top_k", F.col("url"), F.lit(min(10 * k, counters)), F.lit(counters))
    found = with_status(requests).agg(sketch.alias("top")).select(F.inline("top"))
    estimates = found.select(F.col("item").alias("url"), F.col("count").cast("double").alias("n_est"))
    return top_k(estimates, k, [F.desc("n_est"), F.desc("url")]).select("position", "url", "n_est")
