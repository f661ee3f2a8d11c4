"""The word-count job: text files in, ``(word,count)`` text files out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from logtally.operators.words import format_word_counts, word_counts
from logtally.sources.files import read_lines


def word_count_job(spark: SparkSession, paths: str | Sequence[str], out: str) -> None:
    """Count the words of every line of the matched files and save the counts.

    ``out`` must be a new folder; it receives text part files with one
    ``(word,n)`` line per distinct word. Words are cut at spaces only, so a carriage return
    belongs to its word: read the result with ``lineSep`` set to a line feed.
    """
    counts = word_counts(read_lines(spark, paths, keep_final_cr=True))
    format_word_counts(counts).write.mode("errorifexists").text(out)
