"""Ranked search: the best documents for each of many texts, exactly.

Documents are taken in blocks of ``BLOCK``. For each term a block has a list of
the documents that hold it with the term's impact there, and over all lists one
sparse table that gives the largest impact in any stretch. The sum of these
over an item's terms bounds every document in the stretch, so stretches are
opened best first: the document with the largest impact is scored and the rest
split around it. Short stretches are scored whole. A search ends when no bound
exceeds the worst of the best documents found, which a task carries on from
block to block.

Scores (all in integers): a term ``w`` found ``tf`` times in a document adds
``weight * ((10^9 * tf) div (1000 * tf + 8 * m))``, where ``m`` is 25 plus 75 times
the document's length against the mean, and ``weight`` is a thousand times the
logarithm of how rare the term is.

Items are taken in blocks too, so that a worker never holds more than one
block's terms; each block reads the documents anew.

Edge cases: terms are runs of ASCII letters and digits and of all other
characters beyond ASCII, A-Z in lower case. Null texts and texts without terms
are never found and find nothing. Equal scores rank by ``doc_id``. Very long texts
are read whole. Different texts of one item id are searched as one; repeated
ones and null ids play no part. Empty tables give no rows; other columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.storage import save
from logtally.llm.text import lower_ascii

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Items whose terms the workers hold at once.
ITEMS = 5_000
#: Documents in one set of posting lists (some 50 MB with the sparse table).
BLOCK = 5_000
#: Stretches of so many documents are scored whole.
LEAF = 256

_PLACE_BITS = 20


def _term_table(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``doc_id, n, terms, counts`` of every document with a term; only those of ``vocabulary`` are listed."""
    numbers = {term: i for i, term in enumerate(vocabulary)}

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = re.compile(TERM).findall
        lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = find(text.lower() if text.isascii() else text.translate(lower))
                counts = Counter(found)
                known = sorted((numbers[term], tf) for term, tf in counts.items() if term in numbers)
                rows.append((doc_id, len(found), [term for term, _ in known], [tf for _, tf in known]))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "counts"])

    used = docs.select("doc_id", "text").filter("doc_id is not null and text is not null")
    schema = "doc_id bigint, n bigint, terms array<int>, counts array<int>"
    return save(used.mapInPandas(read, schema).filter("n > 0"), "document-terms")


class Postings:
    """Posting lists of a block of documents, with the largest impact of any stretch at hand."""

    def __init__(self, doc_ids: np.ndarray, places: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        """``places`` says which of ``doc_ids`` each entry belongs to."""
        order = np.lexsort((places, terms))
        self.doc_ids, self.places, self.impacts = doc_ids, places[order], impacts[order]
        self.terms, starts = np.unique(terms[order], return_index=True)
        self.starts = np.append(starts, len(order))
        # Level k holds the best of 2^k entries from each place on; the document's place travels in the low bits.
        self.levels = [self.impacts << _PLACE_BITS | self.places]
        longest = int(np.diff(self.starts).max(initial=0))
        while 2 << (len(self.levels) - 1) <= longest:
            last, step = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.maximum(last[:-step], last[step:]))

    def _largest(self, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        """The best entry of each stretch ``low .. high`` of the lists; none is empty."""
        spans = np.frexp((highs - lows).astype(np.float64))[1] - 1
        out = np.empty(len(lows), np.int64)
        for level in np.unique(spans):
            at = spans == level
            table = self.levels[level]
            out[at] = np.maximum(table[lows[at]], table[highs[at] - (1 << int(level))])
        return out

    def search(self, terms: np.ndarray, weights: np.ndarray, least: int, k: int) -> list[tuple[int, int]]:
        """Up to ``k`` documents with the highest scores of at least ``least``, as ``(score, -doc_id)``."""
        at = np.searchsorted(self.terms, terms)
        known = at < len(self.terms)
        known[known] = self.terms[at[known]] == terms[known]
        at, weights = at[known], weights[known]
        best: list[tuple[int, int]] = []
        waiting: list[tuple] = []

        def keep(place: int, score: int) -> None:
            nonlocal least
            heappush(best, (score, -int(self.doc_ids[place])))
            if len(best) > k:
                heappop(best)
            if len(best) == k:
                least = max(least, best[0][0])

        def add(start: int, end: int, lows: np.ndarray, highs: np.ndarray, weights: np.ndarray) -> None:
            held = highs > lows
            lows, highs, weights = lows[held], highs[held], weights[held]
            if len(lows):
                largest = self._largest(lows, highs)
                shares = (largest >> _PLACE_BITS) * weights
                bound = int(shares.sum())
                if bound >= least:
                    middle = int(largest[shares.argmax()]) & ((1 << _PLACE_BITS) - 1)
                    heappush(waiting, (-bound, start, end, middle, lows, highs, weights))

        add(0, len(self.doc_ids), self.starts[at], self.starts[at + 1], weights)
        while waiting:
            bound, start, end, middle, lows, highs, weights = heappop(waiting)
            if -bound < least:
                break
            if end - start <= LEAF:
                scores = np.zeros(end - start, np.int64)
                for low, high, weight in zip(lows.tolist(), highs.tolist(), weights.tolist()):
                    scores[self.places[low:high] - start] += self.impacts[low:high] * weight
                for place in np.flatnonzero((scores >= least) & (scores > 0)).tolist():
                    if scores[place] >= least:
                        keep(start + place, int(scores[place]))
                continue
            cuts = np.array(
                [low + np.searchsorted(self.places[low:high], middle) for low, high in zip(lows.tolist(), highs.tolist())]
            )
            held = (cuts < highs) & (self.places[np.minimum(cuts, highs - 1)] == middle)
            score = int((self.impacts[cuts[held]] * weights[held]).sum())
            if score >= least:
                keep(middle, score)
            add(start, middle, lows, cuts, weights)
            add(middle + 1, end, cuts + held, highs, weights)
        return best


def _search_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``item_id, doc_id, score`` of the best ``k`` documents for a block's items, found task by task."""
    rows = items.toPandas()
    vocabulary = sorted(rows["term"].unique())
    term_table = _term_table(docs, vocabulary)
    total, length = term_table.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = term_table.select(F.explode("terms").alias("term")).groupBy("term").count()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, df in holders.collect():
        weights[term] = math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1)))
    number = {term: i for i, term in enumerate(vocabulary)}
    wanted = [
        (item_id, terms := group["term"].map(number).to_numpy(np.int64), group["n"].to_numpy(np.int64) * weights[terms])
        for item_id, group in rows.groupby("item_id")
    ]

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list[list[tuple[int, int]]] = [[] for _ in wanted]
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.iloc[start : start + BLOCK]
                places = np.repeat(np.arange(len(part)), part["terms"].map(len).to_numpy(np.int64))
                terms, tf = (np.concatenate(part[name].to_numpy()).astype(np.int64) for name in ("terms", "counts"))
                norms = 25 + 75 * part["n"].to_numpy(np.int64) * total // length
                postings = Postings(
                    part["doc_id"].to_numpy(np.int64), places, terms, 10**9 * tf // (1000 * tf + 8 * norms[places])
                )
                for i, (_, terms, impacts) in enumerate(wanted):
                    least = min(best[i])[0] if len(best[i]) == k else 1
                    best[i] = sorted(best[i] + postings.search(terms, impacts, least, k))[-k:]
        found = [(wanted[i][0], -place, score) for i, top in enumerate(best) for score, place in top]
        yield pd.DataFrame(found, columns=["item_id", "doc_id", "score"])

    return term_table.mapInPandas(look, "item_id bigint, doc_id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that score highest for each item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    """
    texts = items.filter("item_id is not null").select(F.col("item_id").cast("bigint"), "text").distinct()
    terms = texts.select("item_id", F.explode(F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(f"({TERM})"))).alias("term"))
    terms = save(terms.groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("n")), "item-terms")
    blocks = max(1, -(-terms.select("item_id").distinct().count() // ITEMS))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = reduce(
        DataFrame.unionAll, [save(_search_block(docs, terms.filter(block == part), k), "found") for part in range(blocks)]
    )
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
