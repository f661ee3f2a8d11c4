"""A text corpus made ready for training, stage by stage.

Each stage takes the documents the stage before it kept and returns those it
keeps; in between they are written as Parquet, so a stage can be rerun alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm import decontamination, lines, mixing, near_duplicates, quality
from logtally.llm.storage import save
from logtally.llm.text import word_count
from logtally.sources.tables import read_table


def _carried(docs: DataFrame, *needed: str) -> DataFrame:
    """Only the ``needed`` columns by name, and the whole row as ``row``.

    No column of the documents can then clash with one that a stage adds.
    """
    return docs.select(*needed, F.struct(*docs.columns).alias("row"))


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break the basic limits or a learned quality rule.

    Null and blank texts have no words and go. Without labels only the basic limits apply.
    """
    rules = quality.learn_rules(quality.labelled_traits(docs, read_table(spark, folder, "labels")))
    return quality.judge(_carried(docs, "doc_id", "text"), rules).filter("kept").select("row.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that an earlier line matches; a document with no word left goes.

    A document that had no word before stays as it was.
    """
    cut = lines.without_repeated_lines(_carried(docs, "doc_id", "text"))
    emptied = F.col("removed").isNotNull() & (word_count(F.col("text")) == 0)
    kept = [F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns]
    return cut.filter(~emptied).select(*kept)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates; texts without words are nobody's duplicate."""
    grouped = near_duplicates.group_near_duplicates(docs.select("doc_id", "text"))
    return docs.join(grouped.filter(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items, also reordered ones; without items all stay."""
    return docs.filter(F.size(decontamination.leaked_items(read_table(spark, folder, "benchmark"))) == 0)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin the documents of each source to reach its share; a null source is one too."""
    return mixing.mix(_carried(docs, "doc_id", "text", "source")).select("row.*")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", reject_low_quality),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents`` table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = save(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
