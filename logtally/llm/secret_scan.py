"""Secrets in texts: known forms, and strings too random to be words.

Three patterns find assigned passwords and tokens, cloud access keys and
long hexadecimal strings. Beyond them, every long unbroken string is read
with a sliding window: the window's Shannon entropy is kept up to date from
character counts, and stretches above the bound of the string's character
class are reported unless an allow-list pattern matches the whole string.

Edge cases: null and empty texts hold no secrets; strings shorter than the
window are left to the patterns; equal texts give equal spans.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGNED = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

WINDOW = 20
#: Lowest suspicious entropy, in bits per character, of the first class that fits a string.
CLASSES = (
    (re.compile(r"[0-9]+"), math.inf),
    (re.compile(r"[0-9a-fA-F]+"), 2.8),
    (re.compile(r"[A-Za-z]+"), 4.0),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.6),
)
#: Random-looking strings that are public by nature, and rows of joined words.
ALLOWED = (
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"[A-Z]?[a-z]+(?:[-_/][A-Z]?[a-z]+)*",
    r"[-_=+/]+",
)

#: What spans are called, in the order that settles equal starts.
KINDS = ("assign", "access", "hex", "entropy")
Span = tuple[str, int, int]

_PART = [0.0] + [n / WINDOW * math.log2(n / WINDOW) for n in range(1, WINDOW + 1)]


def random_stretches(string: str, bound: float) -> list[tuple[int, int]]:
    """Stretches covered by windows whose entropy reaches ``bound``, touching ones joined."""
    counts = Counter(string[:WINDOW])
    entropy = -sum(_PART[n] for n in counts.values())
    found: list[tuple[int, int]] = []
    for start in range(len(string) - WINDOW + 1):
        if start:
            for character, step in ((string[start - 1], -1), (string[start + WINDOW - 1], 1)):
                n = counts[character]
                entropy += _PART[n] - _PART[n + step]
                counts[character] = n + step
        if entropy >= bound - 1e-9:
            if found and found[-1][1] >= start:
                found[-1] = (found[-1][0], start + WINDOW)
            else:
                found.append((start, start + WINDOW))
    return found


def known_secrets(text: str) -> list[Span]:
    """Spans of the three patterns, each leftmost and without overlap in itself."""
    found = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def random_strings(text: str, allowed: Sequence[str] = ALLOWED) -> list[Span]:
    """Spans of suspiciously random stretches."""
    public = re.compile("|".join(f"(?:{pattern})" for pattern in allowed) or r"(?!)")
    found = []
    for m in CANDIDATE.finditer(text):
        if not public.fullmatch(m[0]):
            bound = next(bound for fits, bound in CLASSES if fits.fullmatch(m[0]))
            found += [("entropy", m.start() + a, m.start() + b) for a, b in random_stretches(m[0], bound)]
    return found


def scan(text: str | None, allowed: Sequence[str] = ALLOWED) -> tuple[list[Span], list[Span]]:
    """Spans of known forms and of random strings: ``(kind, start, end)`` in characters."""
    return known_secrets(text or ""), random_strings(text or "", allowed)


def find_secrets(text: Column) -> Column:
    """The spans of a text column: ``known`` and ``random``, arrays of ``kind, start, end``."""
    spans = "array<struct<kind:string,start:bigint,end:bigint>>"

    @F.pandas_udf(f"known {spans}, random {spans}")
    def found(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scan(each) for each in texts], columns=["known", "random"])

    return found(text)
