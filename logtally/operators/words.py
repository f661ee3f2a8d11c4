"""Word counting over lines of text.

Words are cut at single spaces only (see ``logtally.functions.text``); case,
punctuation and Unicode are kept exactly, and the empty word counts as a
word. Tokenising is a generator over each line, so a line of thousands of
words streams through without building anything per group; counting is a
partially-aggregated ``groupBy``, so a very common word costs one row per
partition in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.text import split_lines, split_words
from logtally.operators.ranking import top_k


def tokenize_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row per word of every line: the other columns, ``position`` (1-based), ``word``."""
    keep = [c for c in lines.columns if c != value]
    return lines.select(*keep, F.posexplode(split_words(F.col(value)))).select(
        *keep, (F.col("pos") + 1).cast("bigint").alias("position"), F.col("col").alias("word")
    )


def words(lines: DataFrame, value: str = "value") -> DataFrame:
    """Just the words of every line: ``word``."""
    return lines.select(F.explode(split_words(F.col(value))).alias("word"))


def count_words(word_rows: DataFrame) -> DataFrame:
    """``word, n`` over a table of words."""
    return word_rows.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_counts(lines: DataFrame, value: str = "value") -> DataFrame:
    """``word, n``: occurrences of every word over all lines."""
    return count_words(words(lines, value))


def document_lines(documents: DataFrame, text: str = "text") -> DataFrame:
    """Every line of every document, cut at LF: ``value``."""
    return documents.select(F.explode(split_lines(F.col(text))).alias("value"))


def document_word_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """``word, n`` over all lines of all documents."""
    return word_counts(document_lines(documents, text))


def top_words(lines: DataFrame, k: int = 10, value: str = "value") -> DataFrame:
    """``position, word, n``: the ``k`` most frequent non-empty words."""
    counts = count_words(words(lines, value).filter(F.col("word") != ""))
    return top_k(counts, k, [F.desc("n"), F.desc("word")]).select("position", "word", "n")


def distinct_words(lines: DataFrame, value: str = "value") -> DataFrame:
    """``n_tokens, n_words``: all words, and distinct words (the empty one included)."""
    counts = word_counts(lines, value)
    return counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.count(F.lit(1)).alias("n_words"),
    )


def format_word_counts(counts: DataFrame) -> DataFrame:
    """``value`` lines of the form ``(word,n)`` for a text sink."""
    return counts.select(F.format_string("(%s,%d)", F.col("word"), F.col("n")).alias("value"))
