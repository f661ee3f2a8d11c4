"""Mixing sources to target weights by repeating or thinning their documents.

Sizes (words) are summed per source, the total is shared out by weight, and
a source whose share exceeds what ``max_repeats`` copies of it can give
stops there while the others take up the excess. A source's repetition rate
is its target over its size. Each document is emitted ``floor(rate)`` times,
plus one more copy with the probability of the fraction, drawn from a hash
of its id and a seed, so a rerun gives the same mix.

Edge cases: a null source is a source of its own; null and blank texts have
size 0 and follow their source's rate; a source of size 0 has target 0 and
is left out; equal ids draw alike; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.storage import broadcast_if_small, save
from logtally.llm.text import word_count
from logtally.operators.ranking import number_rows


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` (words of the whole text), as a saved table."""
    return save(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes"
    )


def share_out(
    sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3
) -> DataFrame:
    """``source``, ``source_size``, ``target`` and ``rate`` for each source of ``sizes``.

    Sources in code point order, null last, take the ``weights`` in turn,
    over and over. All of them together are to give as much as there is.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = number_rows(totals, [F.col("source").asc_nulls_last()])
    cycle = F.array(*[F.lit(float(weight)) for weight in weights])
    sources = save(
        numbered.select(
            "source",
            "source_size",
            F.get(cycle, F.pmod(F.col("position") - 1, F.lit(len(weights))).cast("int")).alias("weight"),
        ),
        "sources",
    )

    most = F.col("source_size") * max_repeats
    per_weight = 0.0
    while True:
        # Sources at their limit stay there; the rest share what is left by weight.
        full = most <= F.col("weight") * per_weight
        left = sources.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(full, most)).alias("given"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
        ).first()
        if not left["weight"]:
            break
        share = (left["all"] - (left["given"] or 0)) / left["weight"]
        if share <= per_weight:
            break
        per_weight = share
    target = F.least(most.cast("double"), F.col("weight") * per_weight)
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0).alias("rate"),
    )


def copies(doc_id: Column, rate: Column, seed: Column) -> Column:
    """How often a document is emitted at a repetition rate."""
    draw = F.pmod(F.xxhash64(doc_id, seed), F.lit(1 << 52)) / float(1 << 52)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def _with_shares(docs: DataFrame, shares: DataFrame) -> DataFrame:
    """``docs`` with the columns of their source's row, hot sources and null included."""
    drawn = broadcast_if_small(shares).withColumnRenamed("source", "_source")
    return docs.drop("source_size", "target", "rate", "seed").join(
        drawn, F.col("source").eqNullSafe(F.col("_source"))
    ).drop("_source")


def plan_mix(
    sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3, tries: int = 16
) -> DataFrame:
    """The shares of ``share_out`` with the ``seed`` each source draws with, as a saved table.

    Chance can leave a source of few, uneven documents far from its target,
    so of ``tries`` seeds each source takes the one that comes nearest.
    """
    shares = save(share_out(sizes, weights, max_repeats), "shares")
    taken = _with_shares(sizes, shares).groupBy("source", "source_size", "target", "rate").agg(
        *[
            F.sum(F.col("size") * copies(F.col("doc_id"), F.col("rate"), F.lit(seed))).alias(f"taken_{seed}")
            for seed in range(tries)
        ]
    )
    misses = F.array(
        *[F.struct(F.abs(F.col(f"taken_{seed}") - F.col("target")), F.lit(seed).alias("seed")) for seed in range(tries)]
    )
    return save(taken.select(*shares.columns, F.array_min(misses)["seed"].alias("seed")), "planned-mix")


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` with their source's ``source_size`` and ``target``, and ``copies``.

    ``docs`` (any table with ``doc_id`` and ``source``) keeps its other columns.
    """
    drawn = copies(F.col("doc_id"), F.col("rate"), F.col("seed"))
    return _with_shares(docs, plan).withColumn("copies", drawn).drop("rate", "seed")


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """The mixed corpus: rows of ``docs`` as they are, repeated or left out."""
    drawn = with_copies(docs, plan_mix(document_sizes(docs), weights, max_repeats))
    return (
        drawn.filter(F.col("copies") > 0)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select(*docs.columns)
    )
