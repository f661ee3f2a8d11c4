"""Benchmark passages in documents, found by greedy string tiling.

Documents and benchmark items that share a run of ``tile`` words are
compared. The longest run of words that both have is marked as a tile in
both, then the longest among words still unmarked, and so on; so a passage
is found whole, cut up, reordered or with a few words changed. An item leaks
into a document when tiles cover at least ``coverage`` of its words.

Words are compared without case and without punctuation at their ends.

Edge cases: null, empty and blank texts hold nothing; items with fewer than
``tile`` words are too short to tell and match nothing; equal items are each
reported; a document equal to several items reports them all.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.hashing import running_hashes, word_hashes
from logtally.llm.text import word_count

PUNCTUATION = b".,;:!?\"'()[]{}<>|*_`-"
#: Words of benchmark text matched at once: about 50 MB on each executor.
BLOCK_WORDS = 2_000_000


def tiles(seeds: list[tuple[int, int]], tile: int) -> list[tuple[int, int, int]]:
    """Tiles ``(document word, item word, length)``, longest first, never overlapping.

    ``seeds`` are the places where the running hashes of both sides agree.
    """
    runs, ends = defaultdict(list), {}
    for i, j in sorted(seeds, key=lambda seed: (seed[0] - seed[1], seed[0])):
        # Seeds that follow each other in both texts are one longer run.
        start = ends.pop((i - 1, j - 1), (i, j))
        ends[(i, j)] = start
    for (i, j), start in ends.items():
        runs[i - start[0] + tile].append(start)

    in_doc, in_item, found = set(), set(), []
    while runs:
        length = max(runs)
        for i, j in sorted(runs.pop(length)):
            free = [i + k not in in_doc and j + k not in in_item for k in range(length)]
            if all(free):
                found.append((i, j, length))
                in_doc.update(range(i, i + length))
                in_item.update(range(j, j + length))
                continue
            start = None
            for k, is_free in enumerate([*free, False]):
                if is_free and start is None:
                    start = k
                elif not is_free and start is not None:
                    if k - start >= tile:
                        runs[k - start].append((i + start, j + start))
                    start = None
    return found


class Benchmark:
    """Benchmark items ready to be looked up in documents."""

    def __init__(self, items: list[tuple[int, str]], tile: int, coverage: float):
        self.tile, self.coverage = tile, coverage
        words = [word_hashes(text, PUNCTUATION) for _, text in items]
        self.ids = [item_id for item_id, _ in items]
        self.sizes = np.array([len(found) for found in words], np.int64)
        hashes = [running_hashes(found, tile) for found in words]
        counts = [len(found) for found in hashes]
        every = np.concatenate([np.empty(0, np.uint64), *hashes])
        order = np.argsort(every, kind="stable")
        self.hashes = every[order]
        self.item = np.repeat(np.arange(len(items)), counts)[order]
        self.place = np.concatenate([np.empty(0, np.int64), *map(np.arange, counts)])[order]
        # Most words of most documents are ruled out by a few bits of the hash.
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.hashes >> np.uint64(42)] = True

    def leaks(self, text: str | None) -> list[dict]:
        """``item_id`` and ``coverage`` of every item found in ``text``."""
        runs = running_hashes(word_hashes(text, PUNCTUATION), self.tile)
        at = np.flatnonzero(self.maybe[runs >> np.uint64(42)])
        first = np.searchsorted(self.hashes, runs[at], "left")
        counts = np.searchsorted(self.hashes, runs[at], "right") - first
        seeds: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for i, start, count in zip(at.tolist(), first.tolist(), counts.tolist()):
            for k in range(start, start + count):
                seeds[int(self.item[k])].append((i, int(self.place[k])))
        found = []
        for item, places in sorted(seeds.items()):
            size, least = int(self.sizes[item]), self.coverage * int(self.sizes[item])
            # Tiles cover no more than all seeds do.
            if len({j for _, j in places}) + self.tile - 1 < least and len(places) * self.tile < least:
                continue
            covered = sum(length for _, _, length in tiles(places, self.tile))
            if covered >= least:
                found.append({"item_id": self.ids[item], "coverage": covered / size})
        return found


def _blocks(benchmark: DataFrame, block_words: int) -> list[DataFrame]:
    """The items in parts of about ``block_words`` words, each small enough to broadcast."""
    items = benchmark.select("item_id", "text").filter(F.col("text").isNotNull())
    total = items.agg(F.sum(word_count(F.col("text")))).first()[0] or 0
    parts = 1 + total // block_words
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    return [items.filter(part == number) for number in range(parts)]


def _lookup(known: Broadcast) -> Callable[[str], Column]:
    @F.pandas_udf("array<struct<item_id:bigint,coverage:double>>")
    def leaks(texts: pd.Series) -> pd.Series:
        return texts.map(known.value.leaks)

    return leaks


def leaked_items(benchmark: DataFrame, tile: int = 5, coverage: float = 0.8,
                 block_words: int = BLOCK_WORDS) -> Column:
    """For documents' ``text``: the items it holds, as an array of ``item_id, coverage``.

    Each block of the benchmark is sent to the executors once and met by
    every document there; documents are not moved.
    """
    spark = benchmark.sparkSession
    found = []
    for block in _blocks(benchmark, block_words):
        items = [(row["item_id"], row["text"]) for row in block.collect()]
        found.append(_lookup(spark.sparkContext.broadcast(Benchmark(items, tile, coverage)))("text"))
    return F.concat(*found)
