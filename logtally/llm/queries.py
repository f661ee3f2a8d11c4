"""Each corpus operator over a folder of stored tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm import (
    decontamination,
    hard_negatives,
    language,
    lines,
    mixing,
    near_duplicates,
    personal_data,
    pieces,
    quality,
    search,
    secret_scan,
    spans,
    toxicity,
    url_filter,
)
from logtally.sources.tables import read_table

#: Listed parts of the web, by host and path.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _fold(folds: int) -> Column:
    """A document's part in ``0 .. folds - 1``, by a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by basic limits and by rules learned from the quality labels."""
    docs = read_table(spark, folder, "documents")
    rules = quality.learn_rules(quality.labelled_traits(docs, read_table(spark, folder, "labels")))
    judged = quality.judge(docs.select("doc_id", "text"), rules)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(
        "doc_id", *[F.col(f"measures.{name}") for name in counts], "base_failed", "kept", "rule"
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    sizes = mixing.document_sizes(read_table(spark, folder, "documents"))
    drawn = mixing.with_copies(sizes, mixing.plan_mix(sizes))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return drawn.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def near_duplicates_by_shingles(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose four-word shingles are at least 80% alike; one of each group stays."""
    docs = read_table(spark, folder, "documents")
    return near_duplicates.group_near_duplicates(docs, shingle=4)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    leaks = decontamination.leaked_items(read_table(spark, folder, "benchmark"))
    found = docs.select("doc_id", leaks.alias("leaks"))
    return found.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.col("leaks.item_id").alias("item_ids"),
        F.array_max("leaks.coverage").alias("coverage"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that never saw one document in five."""
    docs = read_table(spark, folder, "documents")
    held_out = _fold(5) == 0
    model = language.learn(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predict(*model)("text").alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and random strings in every document."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", secret_scan.find_secrets(F.col("text")).alias("found"))
    found = found.select("doc_id", F.col("found.known").alias("known"), F.col("found.random").alias("random"))
    return found.select(
        "doc_id",
        *[spans.count_of(F.col("known"), kind).alias(f"n_{kind}") for kind in secret_scan.KINDS[:3]],
        F.sha2(spans.in_words(F.col("known"), secret_scan.KINDS), 256).alias("base_sha256"),
        spans.in_words(F.concat("known", "random"), secret_scan.KINDS).alias("spans"),
        F.size("random").cast("bigint").alias("n_entropy"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Which lines of every document repeat an earlier line of the corpus, word for word or nearly."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    repeated = lines.repeated_lines(docs).groupBy("doc_id").agg(
        F.sort_array(F.collect_list("line_no")).alias("removed_lines")
    )
    removed = F.coalesce("removed_lines", F.array().cast("array<int>"))
    return docs.select("doc_id").join(repeated, "doc_id", "left").select(
        "doc_id", F.size(removed).cast("bigint").alias("n_removed"), removed.alias("removed_lines")
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, by a grammar that never saw one document in four."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = _fold(4) == 2
    grammar = toxicity.learn(docs, read_table(spark, folder, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(grammar)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep every page, by its URL."""
    judged = url_filter.judge(read_table(spark, folder, "pages").select("page_id", "url", "html"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "odds")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, and the words beside it that give it away."""
    found = personal_data.find(read_table(spark, folder, "documents").select("doc_id", "text"))
    known = spans.in_words(F.col("entities"), personal_data.KINDS)
    return found.select(
        "doc_id",
        *[spans.count_of(F.col("entities"), kind).alias(f"n_{kind}") for kind in personal_data.PATTERNS],
        F.sha2(known, 256).alias("base_sha256"),
        spans.in_words(F.concat("entities", "terms"), personal_data.KINDS).alias("spans"),
        F.size("terms").cast("bigint").alias("n_terms"),
    )


def encoded_documents(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Encode every document with a SentencePiece model and decode it again; digests of both.

    ``model`` is the path of the model file, by default ``piece_bpe_32k.model`` in
    the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        content = file.read()
    encoded = pieces.encode(read_table(spark, folder, "documents"), content)
    found = pieces.decode(encoded.select("doc_id", "ids", F.element_at("offsets", -1).alias("n_bytes")), content)
    return found.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.col("n_bytes").cast("bigint").alias("n_bytes"),
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def hard_negatives_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of other labels that are nearly as close to one row in a hundred as its nearest of the same label.

    Components are rounded down to 256ths. One label in seven is moved on by
    one, so that labels are not simply the clusters of the vectors.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = read_table(spark, folder, "embeddings").filter(F.forall("embedding", finite)).select(
        F.col("vec_id").alias("id"),
        F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"),
    )
    return hard_negatives.mine(rows, F.col("id") % 100 == 0)
