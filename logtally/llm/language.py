"""Language of a text by multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased and everything but letters becomes a space. The model
is one matrix of log probabilities, a row for each hashed n-gram and a column
for each language; a text's score is the sum of the rows of its n-grams.

Edge cases: null texts and texts without letters are ``und`` with score 0,
as is every text when no labelled row can be learned from; repeated rows
each count; ties go to the language first in code point order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZES = (1, 2, 3)
BITS = 15
BUCKETS = 1 << BITS
#: Labelled documents learned from, picked by a hash of their id.
LABELLED_ROWS = 50_000
#: Characters scored at a time, to bound memory for very long texts.
_BLOCK = 1 << 20


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def grams(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of the n-grams of a text, block by block; nothing if it has no letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letters = _is_letter()[codes]
    if not letters.any():
        return
    codes = np.where(letters, codes, np.uint32(32))
    for start in range(0, len(codes), _BLOCK):
        block = codes[start : start + _BLOCK + max(SIZES) - 1]
        for size in SIZES:
            out = np.full(max(0, min(_BLOCK, len(block) - size + 1)), size, np.uint32)
            for step in range(size):
                out = (out ^ block[step : step + len(out)]) * np.uint32(0x9E3779B1)
            yield out >> np.uint32(32 - BITS)


def learn(labelled: DataFrame, rows: int = LABELLED_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages and log probabilities from ``doc_id``, ``text`` and ``lang``."""
    known = labelled.filter(F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    picked = known.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).distinct()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for found in grams(text):
                    total += np.bincount(found, minlength=BUCKETS)
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "gram": at, "n": total[at]})

    counted = (
        known.join(F.broadcast(picked), "doc_id", "left_semi")
        .select("text", "lang")
        .mapInPandas(count, "lang string, gram int, n bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    # The labelled rows bound the languages, and each has at most BUCKETS rows here.
    found = counted.toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.ones((BUCKETS, len(languages)))
    counts[found["gram"], np.searchsorted(languages, found["lang"])] += found["n"]
    return languages, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def predict(languages: list[str], weights: np.ndarray) -> Callable[[str], Column]:
    """A column function from a text to its ``lang`` and ``score``."""

    @F.pandas_udf("lang string, score double")
    def best(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(text, languages, weights) for text in texts], columns=["lang", "score"])

    return best


def judge(text: str | None, languages: list[str], weights: np.ndarray) -> tuple[str, float]:
    """The likeliest language and its probability."""
    total, seen = np.zeros(len(languages)), False
    for found in grams(text):
        total += weights[found].sum(axis=0, dtype=np.float64)
        seen = True
    if not seen or not languages:
        return "und", 0.0
    odds = np.exp(total - total.max())
    return languages[int(odds.argmax())], float(odds.max() / odds.sum())
