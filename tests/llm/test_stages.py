"""Pipeline stages: users' own columns, odd rows and empty tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = [
    "measures", "kept", "rule", "base_failed", "removed", "_leaks", "rate", "seed", "target", "copies",
    "source_size", "row", "size", "a", "b", "set_id", "component_id", "n_shingles", "_copy", "_source",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Made-up documents, a few of them odd, with labels and one benchmark item.
    root, rng = str(tmp_path_factory.mktemp("tables")), random.Random(2)
    prose = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60)) for _ in range(8)]
    texts = [*prose, prose[0], None, "", "one", "\n".join([prose[1][:200], "fresh " + prose[2][:200]])]
    docs = spark.createDataFrame(
        [(i, text, "s" if i % 2 else None) for i, text in enumerate(texts)], "doc_id bigint, text string, source string"
    )
    for name in CLASHING:
        docs = docs.withColumn(name, F.concat(F.lit(f"{name}-"), "doc_id"))
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(0, 1, 0), (1, 0, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(0, prose[7])], "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_returns_users_columns_unchanged(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    rows = found.collect()
    assert rows
    for row in rows:
        assert [row[column] for column in CLASHING] == [f"{column}-{row.doc_id}" for column in CLASHING]
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_all_stages_in_turn(spark, folder):
    ids = {row.doc_id for row in corpus_pipeline.run(spark, folder).select("doc_id").collect()}
    assert ids and ids <= {0, 1, 2, 3, 4, 5, 6, 12}
