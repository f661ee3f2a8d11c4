"""Words of a text as 64-bit hashes, for the operators that run in numpy.

Cutting follows ``text.words``: runs of anything but the six ASCII
separators, A-Z in lower case.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_BASE = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str | None, strip: bytes = b"") -> np.ndarray:
    """One uint64 for each word; ``strip`` lists characters to cut from both ends of words.

    Words with nothing left are dropped. A null text has no words.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if strip:
        words = [bare for word in words if (bare := word.strip(strip))]
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def running_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The Karp-Rabin hash of every run of ``size`` words, in order.

    With fewer words there is none.
    """
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = words[:count].copy()
    for step in range(1, size):
        out *= _BASE
        out += words[step : step + count]
    # Products only carry upwards; fold the high bits back into the low ones.
    return out ^ (out >> np.uint64(32))
