"""Near-duplicate documents by a chosen-path set similarity join.

A document's set is its distinct runs of ``shingle`` words; two documents
are linked when the sets' Jaccard similarity reaches ``similarity``, and
linked documents form groups.

1. Every text becomes a set, its identity and a row of minwise tokens (the
   smallest member under each of many hash functions). Equal sets are one
   from here on, so copies cost nothing more.
2. Trees: at the root documents branch by one minwise token, so similar ones
   mostly stay together. Nodes of up to ``leaf`` documents are compared
   exhaustively; larger ones branch again by the next token. Independent
   trees are repeated until a pair at the threshold shares a node with
   probability ``recall``.
3. Nodes still large at the last of ``LEVELS`` hold one text in many versions.
   All their members are compared with the most central one, and the nodes
   branch on, several tokens at a time, until they are small. That brings most
   versions together at little cost.
4. Candidates are confirmed on the full sets: first the best one of each
   document, then only those that would still join two groups.
5. Members of a large node that are still in different groups are compared
   exhaustively on their full sets, a tile of the node at a time. Documents
   that merely share a template can so be told from copies.

Edge cases: a text with fewer than ``shingle`` words is one run; null, empty
and blank texts have an empty set and are linked with nothing; ids are
expected to be unique and not null (rows without an id are left out).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from logtally.llm.components import connected_components
from logtally.llm.hashing import running_hashes, word_hashes
from logtally.llm.storage import save, save_result

#: Branchings that keep a pair at the threshold together often enough.
LEVELS = 4
#: Tokens that large nodes branch by at once below that.
STRIDE = 3
LEAF = 16
#: Members of a large node on each side of a tile.
TILE = 512
#: Minwise tokens compared at a time, to bound memory for very long texts.
_BLOCK = 1 << 14


def shingle_set(text: str | None, shingle: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``shingle`` words."""
    words = word_hashes(text)
    return np.unique(running_hashes(words, min(shingle, max(1, len(words)))))


def minwise_tokens(members: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The smallest value of ``factor * member + offset`` (32 bits) for each function."""
    short = (members >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(factors), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(short), _BLOCK):
        block = factors[:, None] * short[None, start : start + _BLOCK] + offsets[:, None]
        np.minimum(out, block.min(axis=1), out=out)
    return out


def tree_count(similarity: float, recall: float) -> int:
    """Trees needed to keep a pair at the threshold together in one with ``recall``."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - similarity**LEVELS)))


def profiles(docs: DataFrame, shingle: int, trees: int, seed: int = 0) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` and ``tokens`` (``LEVELS`` for each tree)."""
    rng = np.random.default_rng(seed)
    factors = rng.integers(0, 1 << 31, trees * LEVELS, np.uint32) * np.uint32(2) + np.uint32(1)
    offsets = rng.integers(0, 1 << 32, trees * LEVELS, np.uint32)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, ids, tokens = [], [], []
            for text in batch["text"]:
                members = shingle_set(text, shingle)
                sizes.append(len(members))
                ids.append(xxh3_128_digest(members.tobytes()))
                tokens.append(minwise_tokens(members, factors, offsets).view(np.int32))
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "n_shingles": sizes, "set_id": ids, "tokens": tokens}
            )

    return save(
        docs.filter(F.col("doc_id").isNotNull())
        .select("doc_id", "text")
        .mapInPandas(describe, "doc_id bigint, n_shingles bigint, set_id binary, tokens array<int>"),
        "profiles",
    )


def _pairs_within(nodes: DataFrame) -> DataFrame:
    """All pairs of members of the same (small) node."""
    other = nodes.select("node", F.col("id").alias("b"))
    return nodes.select("node", F.col("id").alias("a")).join(other, "node").filter("a < b").select("a", "b")


def _sized(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the number of members ``n``, without those that are alone."""
    counts = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return save(nodes.join(counts, "node"), "nodes")


def _centres(nodes: DataFrame, tokens: int = 16) -> DataFrame:
    """``node`` and ``a``, the member that has most of the node's commonest tokens.

    The commonest token at each of the first ``tokens`` places comes from a
    heavy-hitter sketch of fixed size; the versions of one text mostly share it.
    """
    common = [
        F.call_function("approx_top_k", F.col("tokens")[at], F.lit(1), F.lit(1000))[0]["item"].alias(f"common_{at}")
        for at in range(tokens)
    ]
    typical = nodes.join(nodes.groupBy("node").agg(*common), "node")
    shared = reduce(
        Column.__add__,
        [F.coalesce(F.col("tokens")[at] == F.col(f"common_{at}"), F.lit(False)).cast("int") for at in range(tokens)],
    )
    return typical.groupBy("node").agg(F.max_by("id", F.struct(shared, -F.col("id"))).alias("a"))


def _alike(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` with the share of minwise tokens both have, an estimate of the similarity."""
    a = sets.select(F.col("id").alias("a"), F.col("tokens").alias("tokens_a"))
    b = sets.select(F.col("id").alias("b"), F.col("tokens").alias("tokens_b"))
    same = F.zip_with("tokens_a", "tokens_b", lambda x, y: (x == y).cast("int"))
    share = F.aggregate(same, F.lit(0), lambda total, x: total + x) / F.size("tokens_a")
    return pairs.join(a, "a").join(b, "b").select(*pairs.columns, share.alias("alike"))


def candidates(
    sets: DataFrame, trees: int, similarity: float, leaf: int = LEAF
) -> tuple[DataFrame, DataFrame | None]:
    """Pairs ``a``, ``b`` of ``sets`` (``id``, ``tokens``) that are probably alike enough.

    And ``node`` and ``id`` of the members of large nodes, if there are any,
    among which pairs can be missing.
    """
    # Four standard deviations of the estimate below the threshold.
    least = similarity - 4 * math.sqrt(similarity * (1 - similarity) / (trees * LEVELS))
    paths = F.transform(
        F.sequence(F.lit(0), F.lit(trees - 1)),
        lambda tree: F.struct(
            tree.alias("tree"), F.slice("tokens", tree * LEVELS + 1, F.lit(LEVELS)).alias("path")
        ),
    )
    nodes = sets.select("id", F.inline(paths)).withColumn("node", F.xxhash64("tree"))
    found = []
    for level in range(LEVELS):
        nodes = _sized(nodes.withColumn("node", F.xxhash64("node", F.col("path")[level])).drop("n"))
        found.append(_pairs_within(nodes.filter(F.col("n") <= leaf)))
        nodes = nodes.filter(F.col("n") > leaf)
    pairs = save(reduce(DataFrame.unionAll, found).distinct(), "pairs")
    close = [_alike(sets, pairs).filter(F.col("alike") >= least)]

    members = None
    if not nodes.isEmpty():
        large = save(nodes.join(sets, "id").select("node", "id", "tree", "tokens", "n"), "versions")
        members = large.select("node", "id")
        spokes = large.select("node", "id").join(_centres(large), "node").filter("a <> id")
        ends = [F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")]
        within = [spokes.select(*ends)]
        for level in range(LEVELS, trees * LEVELS, STRIDE):
            start = F.col("tree") * LEVELS + level + 1
            chosen = F.slice(F.concat("tokens", "tokens"), start, F.lit(STRIDE))
            large = _sized(large.withColumn("node", F.xxhash64("node", chosen)).drop("n"))
            within.append(_pairs_within(large.filter(F.col("n") <= leaf)))
            large = large.filter(F.col("n") > leaf)
            if large.isEmpty():
                break
        versions = save(reduce(DataFrame.unionAll, within).distinct(), "version-pairs")
        close.append(_alike(sets, versions).filter(F.col("alike") >= least))
    pairs = reduce(DataFrame.unionAll, close).groupBy("a", "b").agg(F.max("alike").alias("alike"))
    return save(pairs, "candidates"), members


def _full_sets(docs: DataFrame, ids: DataFrame, shingle: int) -> DataFrame:
    @F.pandas_udf("array<bigint>")
    def members(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shingle_set(text, shingle).view(np.int64))

    # The ids can be as many as the documents, so texts move to them, never they to all texts.
    wanted = docs.select(F.col("doc_id").alias("id"), "text").join(ids.hint("merge"), "id", "left_semi")
    return save(wanted.select("id", members("text").alias("members")), "shingle-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    a = sets.select(F.col("id").alias("a"), F.col("members").alias("in_a"))
    b = sets.select(F.col("id").alias("b"), F.col("members").alias("in_b"))
    shared = F.size(F.array_intersect("in_a", "in_b"))
    union = F.size("in_a") + F.size("in_b") - F.col("shared")
    return save(
        pairs.join(a, "a").join(b, "b").withColumn("shared", shared)
        .filter(100 * F.col("shared") >= round(100 * similarity) * union)
        .select("a", "b"),
        "links",
    )


def _group_of(ids: Column, groups: DataFrame, pairs: DataFrame, name: str) -> DataFrame:
    known = groups.select(F.col("id").alias("_id"), F.col("component").alias("_component"))
    return pairs.join(known, ids == F.col("_id"), "left").select(
        *pairs.columns, F.coalesce("_component", ids).alias(name)
    )


def linked(ids: np.ndarray, sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Pairs that connect all ``ids`` whose ``sets`` are linked, directly or through others."""
    sizes = np.array([len(members) for members in sets])
    _, member, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, common = np.repeat(np.arange(len(sets)), sizes), counts > 1
    place = np.cumsum(common) - 1
    owner, member = owner[common[member]], place[member[common[member]]]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(common.sum()), _BLOCK // 4):
        part = (member >= start) & (member < start + _BLOCK // 4)
        has = np.zeros((len(sets), _BLOCK // 4), np.float32)
        has[owner[part], member[part] - start] = 1
        shared += has @ has.T
    close = 100 * shared.astype(np.int64) >= round(100 * similarity) * (sizes[:, None] + sizes - shared.astype(np.int64))
    seen, pairs = np.zeros(len(sets), bool), []
    for first in range(len(sets)):
        if not seen[first]:
            group = new = np.arange(len(sets)) == first
            while new.any():
                new = close[new].any(axis=0) & ~group
                group = group | new
            seen |= group
            pairs += [(int(ids[first]), int(other)) for other in ids[group] if other != ids[first]]
    return pairs


def _links_in_large_nodes(nodes: DataFrame, groups: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a``, ``b`` that connect linked members of the same node, where ``groups`` don't yet.

    Groups larger than a tile have blocks of their own, which never meet each other.
    """
    placed = save(_group_of(F.col("id"), groups, nodes, "group"), "node-groups")
    sizes = save(placed.groupBy("node", "group").agg(F.count(F.lit(1)).alias("n")), "node-group-sizes")
    small = F.col("n") <= TILE
    rest = sizes.filter(small).groupBy("node").agg(F.sum("n").alias("n_rest"))
    of_group = sizes.join(rest, "node", "left").select(
        "node", "group", F.when(~small, F.col("group")).alias("own"),
        F.ceil(F.when(small, F.col("n_rest")).otherwise(F.col("n")) / TILE).alias("blocks"),
    )
    members = save(
        placed.join(of_group, ["node", "group"]).select(
            "node", "id", "own", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block")
        ),
        "node-blocks",
    )
    block = F.struct("own", "block").alias("block")
    blocks = members.select("node", block).distinct()
    tiles = blocks.withColumnRenamed("block", "a").join(blocks.withColumnRenamed("block", "b"), "node").filter(
        (F.col("a") <= F.col("b")) & ~F.coalesce(F.col("a.own") == F.col("b.own"), F.lit(False))
    )
    sides = tiles.select("node", F.struct("node", "a", "b").alias("tile"), F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    in_tiles = sides.join(members.select("node", "id", block), ["node", "block"]).select(
        F.xxhash64("tile").alias("tile"), "id"
    )

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(linked(tile["id"].to_numpy(), list(tile["members"]), similarity), columns=["a", "b"])

    return save(
        in_tiles.join(sets, "id").groupBy("tile").applyInPandas(compare, "a bigint, b bigint").distinct(), "node-links"
    )


def group_near_duplicates(
    docs: DataFrame, shingle: int = 5, similarity: float = 0.8, recall: float = 0.999
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (its group's smallest id) and ``kept``.

    One row for each document; ``kept`` marks the one that stays of each group.
    """
    return save_result(docs.sparkSession, lambda: _grouped(docs, shingle, similarity, recall), "near-duplicates")


def _grouped(docs: DataFrame, shingle: int, similarity: float, recall: float) -> DataFrame:
    trees = tree_count(similarity, recall)
    described = profiles(docs, shingle, trees)
    firsts = save(
        described.filter("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("id"), F.first("tokens").alias("tokens")),
        "sets",
    )
    pairs, versions = candidates(firsts.select("id", "tokens"), trees, similarity)
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b"))
    sets = _full_sets(docs, (ids.union(versions.select("id")) if versions is not None else ids).distinct(), shingle)

    best = pairs.groupBy("b").agg(F.max_by("a", F.struct("alike", -F.col("a"))).alias("a"))
    links = _confirmed(best, sets, similarity)
    groups = connected_components(links)
    apart = _group_of(F.col("b"), groups, _group_of(F.col("a"), groups, pairs, "of_a"), "of_b")
    more = _confirmed(apart.filter("of_a <> of_b").select("a", "b"), sets, similarity)
    links = links.unionByName(more)
    groups = connected_components(links)
    if versions is not None:
        groups = connected_components(links.unionByName(_links_in_large_nodes(versions, groups, sets, similarity)))

    grouped = firsts.select("set_id", "id").join(groups, "id", "left").select(
        "set_id", F.coalesce("component", "id").alias("component")
    )
    group = F.coalesce("component", "doc_id")
    return described.join(grouped, "set_id", "left").select(
        "doc_id", "n_shingles", group.alias("component_id"), (group == F.col("doc_id")).alias("kept")
    )
