"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.storage import save


def _smallest(edges: DataFrame) -> DataFrame:
    """For every ``u`` the smallest of itself and its neighbours ``v``."""
    return edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every end of ``edges``.

    ``edges`` has two id columns; direction, repeats and loops don't matter.
    Alternately every node hands its larger neighbours, then its smaller
    ones, to the smallest of them, until all hang on the smallest directly.
    No node's neighbours are ever gathered in one place. An empty graph has
    no components.
    """
    a, b = edges.columns
    links = save(
        edges.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct(),
        "links",
    )
    before = None
    while True:
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (
            both.join(_smallest(both), "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        ).distinct()
        down = _smallest(larger)
        smaller = larger.join(down, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = save(
            smaller.unionAll(down.select("u", F.col("m").alias("v"))).filter("u <> v").distinct(), "links"
        )
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return save(links.select(F.col("u").alias("id"), F.col("v").alias("component")).unionAll(roots), "components")
