"""Hard negatives: rows that look almost as close to an anchor as its own kind, but are another kind.

Scores are exact integer inner products. Anchors and candidates meet in tiles
that are multiplied by Strassen's recursion; every task keeps a small heap of
the best rows for each anchor (its positives) and then for each positive (the
negatives in its window), and the heaps of all tasks are merged.

Anchors are taken in blocks of ``BLOCK`` rows, and each block meets all rows,
so no task or worker ever holds more than one block of them.

Edge cases: rows with a null label or id, or a null vector or component, take
no part; neither do anchors without another row of their label. Vectors of
unlike lengths are filled up with zeros. A repeated row counts as one more row,
but never as a partner of its own id; of an anchor's rows the smallest counts.
Scores are 64-bit integers and wrap around beyond that. An empty table gives
no rows. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.storage import save

#: Anchors sent to the workers at once: 8 MB for vectors of 64 numbers.
BLOCK = 1 << 14
#: Rows of anchors and of candidates in one tile of scores (16 MB).
TILE = (512, 4096)
#: Strassen's recursion ends when a side is no longer than this.
LEAF = 32

_NONE = np.iinfo(np.int64).min


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices."""
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return _multiply_leaf(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    p1 = multiply(a11 + a22, b11 + b22)
    p2 = multiply(a21 + a22, b11)
    p3 = multiply(a11, b12 - b22)
    p4 = multiply(a22, b21 - b11)
    p5 = multiply(a11 + a12, b22)
    p6 = multiply(a21 - a11, b11 + b12)
    p7 = multiply(a12 - a22, b21 + b22)
    whole = np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])
    return whole[:rows, :columns]


def _multiply_leaf(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    # Doubles hold integers below 2^53 exactly and multiply many times faster.
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


class Heaps:
    """For each of many owners, the ``size`` best rows seen so far: highest score, then smallest id."""

    def __init__(self, owners: int, size: int) -> None:
        self.scores = np.full((owners, size), _NONE)
        self.ids = np.zeros((owners, size), np.int64)

    def offer(self, first: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Rows ``ids`` with their scores for the owners from ``first`` on; ``_NONE`` offers nothing."""
        size = self.scores.shape[1]
        held = slice(first, first + len(scores))
        least = self.scores[held].min(axis=1)
        if scores.shape[1] > size:
            least = np.maximum(least, np.partition(scores, -size, axis=1)[:, -size])
        owner, place = np.nonzero((scores >= least[:, None]) & (scores > _NONE))
        if not len(owner):
            return
        owners = np.concatenate([np.repeat(np.arange(len(scores)), size), owner])
        values = np.concatenate([self.scores[held].ravel(), scores[owner, place]])
        names = np.concatenate([self.ids[held].ravel(), ids[place]])
        order = np.lexsort((names, ~values, owners))
        starts = np.searchsorted(owners[order], np.arange(len(scores)))
        best = order[starts[:, None] + np.arange(size)]
        self.scores[held], self.ids[held] = values[best], names[best]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Owner, id and score of everything held."""
        owner, place = np.nonzero(self.scores > _NONE)
        return owner, self.ids[owner, place], self.scores[owner, place]


def _matrix(vectors: pd.Series, width: int = 0) -> np.ndarray:
    lengths = vectors.map(len).to_numpy(np.int64)
    out = np.zeros((len(vectors), max(width, lengths.max(initial=1))), np.int64)
    if len(vectors):
        out[np.arange(out.shape[1]) < lengths[:, None]] = np.concatenate(vectors.to_numpy())
    return out


def _against_all(
    anchors: pd.DataFrame, heaps: Callable[[], Heaps], offer: Callable[[Heaps, int, np.ndarray, np.ndarray, np.ndarray], None]
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A task that scores all its rows against ``anchors`` and returns what its heaps hold."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = heaps()
        for batch in batches:
            for start in range(0, len(batch), TILE[1]):
                rows = batch.iloc[start : start + TILE[1]]
                candidates = _matrix(rows["vector"])
                sought = _matrix(anchors["vector"], candidates.shape[1])
                candidates = _matrix(rows["vector"], sought.shape[1])
                ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
                for first in range(0, len(anchors), TILE[0]):
                    scores = multiply(sought[first : first + TILE[0]], candidates.T)
                    offer(found, first, scores, ids, labels)
        owner, ids, scores = found.rows()
        yield pd.DataFrame({"owner": owner, "id": ids, "score": scores})

    return run


def _merged(found: DataFrame, size: int) -> DataFrame:
    """The best ``size`` rows of each owner over all tasks, with their rank from 1."""
    order = Window.partitionBy("owner").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)


def _mine_block(rows: DataFrame, anchors: pd.DataFrame, positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    anchor_ids, anchor_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    low, high = window
    schema = "owner bigint, id bigint, score bigint"

    def offer_positives(found: Heaps, first: int, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        held = slice(first, first + len(scores))
        same = (anchor_labels[held, None] == labels) & (anchor_ids[held, None] != ids)
        found.offer(first, np.where(same, scores, _NONE), ids)

    search = _against_all(anchors, lambda: Heaps(len(anchors), positives), offer_positives)
    found = _merged(rows.mapInPandas(search, schema), positives)
    # At most ``positives`` short rows for each anchor of the block.
    known = found.toPandas().sort_values(["owner", "rank"], ignore_index=True)
    owners, goals = known["owner"].to_numpy(np.int64), known["score"].to_numpy(np.int64)

    def offer_negatives(found: Heaps, first: int, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        start, end = np.searchsorted(owners, [first, first + len(scores)])
        for at in range(start, end, TILE[0]):
            held = slice(at, min(end, at + TILE[0]))
            goal, mine = goals[held, None], scores[owners[held] - first]
            fits = (anchor_labels[owners[held], None] != labels) & (low * goal <= 100 * mine) & (100 * mine <= high * goal)
            found.offer(at, np.where(fits, mine, _NONE), ids)

    search = _against_all(anchors, lambda: Heaps(len(known), negatives), offer_negatives)
    best = _merged(rows.mapInPandas(search, schema), negatives)
    pairs = pd.DataFrame(
        {"owner": np.arange(len(known)), "anchor_id": anchor_ids[owners], "positive_id": known["id"], "positive_score": goals}
    )
    named = rows.sparkSession.createDataFrame(pairs, "owner bigint, anchor_id bigint, positive_id bigint, positive_score bigint")
    return best.join(F.broadcast(named), "owner").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )


def mine(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    window: tuple[int, int] = (80, 100),
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` in the window.

    ``rows`` has ``id``, ``label`` and ``vector`` (``array<bigint>``). A negative
    has another label and scores between ``window[0]`` and ``window[1]`` percent
    of the positive. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.
    """
    whole = F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    used = rows.select(F.col("id").cast("bigint"), F.col("label").cast("bigint"), "vector", is_anchor.alias("is_anchor"))
    used = save(used.filter(whole & F.col("id").isNotNull() & F.col("label").isNotNull()), "vectors")
    anchors = used.filter("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = save(anchors.select("id", "row.*"), "anchors")
    blocks = max(1, -(-2 * anchors.count() // BLOCK))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    candidates = used.select("id", "label", "vector")
    return reduce(
        DataFrame.unionAll,
        [
            save(_mine_block(candidates, anchors.filter(block == part).toPandas(), positives, negatives, window), "negatives")
            for part in range(blocks)
        ],
    )
