"""Where dead pages most likely moved to."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.operators.pages import failures_since, page_moments, path_of_url
from logtally.session import save_checkpoint

# Pages whose lengths fall into the same band of this many characters meet in one join key.
LENGTH_BAND = 16

# Earlier than any logged second; stands for "never worked".
_NEVER = -(2**62)


def _folded(page: str | Column) -> Column:
    """The page with A-Z in lower case."""
    return F.translate(page, string.ascii_uppercase, string.ascii_lowercase)


def name_of_page(page: str | Column) -> Column:
    """The last part of a path without its extension, A-Z in lower case; may be empty."""
    return F.regexp_replace(F.substring_index(_folded(page), "/", -1), r"(?s)\.[^.]*\z", "")


def _band(length: Column) -> Column:
    return F.floor(length / LENGTH_BAND)


def nearest_pages(dead: DataFrame, live: DataFrame) -> DataFrame:
    """``page, suggested_page``: for each dead page the most similar live page of the same name.

    ``dead`` has ``page``, ``live`` has ``page, n_working``. Among equally
    similar pages the one with most working lines wins, then the smallest.

    The busiest live page of a name gives each dead page an upper bound on the
    distance. A better page cannot differ by more than that in length, so pages
    of a common name such as ``index`` meet only where their lengths allow it.
    """
    named = [F.col("page"), name_of_page("page").alias("name"), _folded("page").alias("folded")]
    targets = live.select(*named, "n_working").filter("name <> ''").withColumn("length", F.length("folded"))
    lost = dead.select(*named).filter("name <> ''")
    guesses = targets.groupBy("name").agg(F.min(F.struct(-F.col("n_working"), "page", "folded"))["folded"].alias("guess"))
    bounded = lost.join(guesses, "name").select(
        "page", "name", "folded", F.levenshtein("folded", "guess").alias("bound"), F.length("folded").alias("size")
    )
    bands = F.sequence(_band(F.greatest(F.col("size") - F.col("bound"), F.lit(0))), _band(F.col("size") + F.col("bound")))
    wanted = bounded.select("*", F.explode(bands).alias("band"))
    offered = targets.select(
        "name", _band(F.col("length")).alias("band"), "length", "n_working",
        F.col("page").alias("other"), F.col("folded").alias("other_folded"),
    )
    distance = F.levenshtein("folded", "other_folded")
    return (
        wanted.join(offered, ["name", "band"])
        .filter(F.abs(F.col("length") - F.col("size")) <= F.col("bound"))
        .groupBy("page")
        .agg(F.min(F.struct(distance, -F.col("n_working"), "other"))["other"].alias("suggested_page"))
    )


def redirect_map(details: DataFrame) -> DataFrame:
    """``page, n_failures, suggested_page`` of every page that now fails.

    A page is a URL up to its question mark. It is dead if it fails after its
    last working line or never worked; ``n_failures`` counts the failures since.
    ``suggested_page`` is null if no live page has the same name.
    """
    moments = save_checkpoint(page_moments(details.withColumn("url", path_of_url())))
    pages = save_checkpoint(
        moments.groupBy("url").agg(
            F.coalesce(F.max(F.when(F.col("n_working") > 0, F.col("seconds"))), F.lit(_NEVER)).alias("worked"),
            F.coalesce(F.max(F.when(F.col("n_failures") > 0, F.col("seconds"))), F.lit(_NEVER)).alias("failed"),
            F.sum("n_working").alias("n_working"),
        )
    )
    is_dead = F.col("failed") > F.col("worked")
    failures = failures_since(moments, pages.filter(is_dead)).select(F.col("url").alias("page"), "n_failures")
    live = pages.filter(~is_dead).select(F.col("url").alias("page"), "n_working")
    dead = pages.filter(is_dead).select(F.col("url").alias("page"))
    return failures.join(nearest_pages(dead, live), "page", "left")
