"""Column expressions for cutting texts into words and lines.

Words are runs of characters other than the six ASCII separators (space,
tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = " \t\n\x0b\f\r"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    The optimizer may copy an expression to every place that uses it, also
    into a loop over an array; a lambda's argument is evaluated once.
    """
    return F.transform(F.array(value), body)[0]


def spaced(text: Column) -> Column:
    """``text`` with every separator turned into a space; null becomes empty."""
    out = F.coalesce(text, F.lit(""))
    for gap in SEPARATORS[1:]:
        out = F.replace(out, F.lit(gap), F.lit(" "))
    return out


def words(text: Column) -> Column:
    """The words of a text in order; null and blank texts have none."""
    return F.array_remove(F.split(spaced(text), " "), "")


def word_count(text: Column) -> Column:
    """How many words a text has (bigint); null has 0."""
    return F.size(words(text)).cast("bigint")


def without(text: Column, characters: str) -> Column:
    """``text`` with every one of ``characters`` taken out."""
    for character in characters:
        text = F.replace(text, F.lit(character))
    return text


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
