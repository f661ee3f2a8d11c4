"""Column expressions that cut text into words.

Words are cut at every single space U+0020 and at nothing else: tabs,
no-break spaces and zero-width spaces stay inside words. Empty words from
a leading space or from two spaces in a row are kept, trailing empty words
are dropped, so an empty line is one empty word and a line of spaces has
none. These are the rules of Java's String.split(" ").
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(line: str | Column = "value") -> Column:
    """Array of the words of a line."""
    line = _col(line)
    kept = F.rtrim(line)  # trailing spaces would only give trailing empty words
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(kept == "", F.array().cast("array<string>"))
        .otherwise(F.split(kept, " ", -1))
    )


def split_lines(text: str | Column) -> Column:
    """Array of the lines of a text cut at every LF; a CR stays in its line."""
    return F.split(_col(text), "\n", -1)
