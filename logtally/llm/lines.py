"""Lines that repeat across a corpus, found by an exact set-similarity join.

A line is the set of its words (in lower case). It is removed if an
earlier line (by ``doc_id``, then place in the document) has a set with a
Jaccard similarity of at least ``similarity``; the first one stays.

Equal sets are one from the start. Words are ordered from rare to common, so
two similar sets must share some of the first few (the prefix). Sets that do
are candidates unless their sizes, the places of the shared words, or 128-bit
parities of their members show that they differ too much; what is left is
verified on the words themselves.
Each set first meets only the earliest one with the same prefix word, then, if
still open, the earliest of the rest, and so on for ``ROUNDS`` rounds. That settles
most versions of a line without pairing them with each other; the sets still
open then meet all others.

Edge cases: lines without a word stay, as do null and blank texts; with
``min_words`` lines of fewer different words are left alone too. A text is cut at
line feeds only; a very long line is one large set. ids are expected to be
unique. Empty tables give no rows; other columns are passed on unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.storage import broadcast_if_small, save, save_result
from logtally.llm.text import bind, words

#: Places in the table that says how common a word is; words that share one only lose their exact order.
BUCKETS = 1 << 17
#: How often sets meet the earliest one with the same prefix word before they meet all others.
ROUNDS = 3


def _lines(docs: DataFrame) -> DataFrame:
    # The outer form spares a filter on the array's size, which would split each text again.
    return docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line")
    )


def _hashes(line: Column) -> Column:
    return F.array_distinct(F.transform(words(F.lower(line)), lambda word: F.xxhash64(word)))


def _bucket(word: Column) -> Column:
    return word.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def _rarity(docs: DataFrame) -> Column:
    """An array that says for each bucket how common its words are, as the logarithm of a count.

    Every word counts for its bucket. Rare words are spread evenly, so all
    buckets start from much the same level and common words stand out from it,
    however many different words there are. The ``BUCKETS`` small numbers become
    a constant of the plan, which unlike a joined column isn't copied into every row.
    """
    word = docs.filter(F.col("doc_id").isNotNull()).select(F.explode_outer(words(F.lower("text"))).alias("word"))
    counts = word.filter("word is not null").groupBy(_bucket(F.xxhash64("word")).alias("bucket")).agg(
        F.log2(F.count(F.lit(1))).cast("int")
    )
    common = ["0"] * BUCKETS
    for bucket, n in counts.collect():
        common[bucket] = str(n)
    return F.split(F.lit(",".join(common)), ",").cast("array<bigint>")


def _parity(words: Column, half: int) -> Column:
    """One half of a 128-bit parity: for each bit, whether an odd number of words falls on it."""
    one, none = (F.lit(bit).cast("bigint") for bit in (1, 0))
    bit = lambda word: F.call_function("shiftleft", one, word.bitwiseAND(F.lit(63)).cast("int"))
    mine = lambda word: word.bitwiseAND(F.lit(64)) == 64 * half
    return F.aggregate(words, none, lambda parity, word: parity.bitwiseXOR(F.when(mine(word), bit(word)).otherwise(none)))


def _described(docs: DataFrame, similarity: float, min_words: int) -> DataFrame:
    """``doc_id, line_no, set_id, size, parity, parity_2, prefix`` of every line long enough."""
    percent = round(100 * similarity)
    common = _rarity(docs)

    def describe(hashes: Column) -> Column:
        # Rare words first; the hash settles ties alike in every line.
        ranked = F.sort_array(
            F.transform(
                hashes,
                lambda word: F.shiftleft(F.get(common, _bucket(word)), 56).bitwiseOR(F.shiftrightunsigned(word, 8)),
            )
        )
        return bind(
            ranked,
            lambda ids: F.struct(
                F.xxhash64(ids).alias("set_id"),
                F.size(ids).alias("size"),
                _parity(ids, 0).alias("parity"),
                _parity(ids, 1).alias("parity_2"),
                F.transform(
                    F.slice(ids, 1, F.size(ids) - F.floor((F.size(ids) * percent + 99) / 100).cast("int") + 1),
                    # Four bytes of a word do to bring sets together: a clash only adds a candidate.
                    lambda word: F.hash(word),
                ).alias("prefix"),
            ),
        )

    found = _lines(docs).select("doc_id", "line_no", F.inline_outer(F.array(bind(_hashes(F.col("line")), describe))))
    return save(found.filter(F.col("size") >= min_words), "lines")


def _may_match(similarity: float) -> Column:
    """Whether ``a`` comes before ``b``, and parities, sizes and places of the shared word leave room for the similarity.

    For entries ``a`` and ``b``. A word further on in one set than in the
    other, and every bit in which the parities differ, stand for words that
    one side lacks. Parities come first: they rule out most pairs, and a pair
    is tested no further then.
    """
    percent = round(100 * similarity)
    sizes = F.col("a.size") + F.col("b.size")
    smaller, larger = F.least("a.size", "b.size"), F.greatest("a.size", "b.size")
    shared = F.least("a.place", "b.place") + F.least(
        F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place")
    )
    differ = sum(F.bit_count(F.col(f"a.{half}").bitwiseXOR(F.col(f"b.{half}"))) for half in ("parity", "parity_2"))
    same_text = F.col("a.doc_id") == F.col("b.doc_id")
    return (
        (differ * (100 + percent) <= (100 - percent) * sizes)
        & (100 * smaller >= percent * larger)
        & (shared * (100 + percent) >= percent * sizes)
        & ((F.col("a.doc_id") < F.col("b.doc_id")) | (same_text & (F.col("a.line_no") < F.col("b.line_no"))))
    )


def _least_shared(similarity: float) -> Column:
    """How many words the prefixes of two similar sets ``a`` and ``b`` share at least.

    All words that the sets share up to the end of the prefix that ends first
    are in both prefixes, and only so many words of a set can be missing in the other.
    """
    percent = round(100 * similarity)
    needed = F.ceil(percent * (F.col("a.size") + F.col("b.size")) / (100 + percent))
    return needed + 1 - F.ceil(percent * F.greatest("a.size", "b.size") / 100)


def _later_matches(docs: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """``doc_id, line_no`` of the later lines ``b`` of ``pairs`` whose words match line ``a``."""
    pairs = save(pairs, "line-pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("end")).select("end.*")
    wanted = save(ends.groupBy("doc_id").agg(F.collect_set("line_no").alias("wanted")), "line-ends")
    texts = (
        docs.select("doc_id", "text").join(broadcast_if_small(wanted), "doc_id")
        .select("doc_id", "wanted", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .filter(F.array_contains("wanted", F.col("line_no")))
    )
    found = save(texts.select(F.struct("doc_id", "line_no").alias("at"), _hashes(F.col("line")).alias("words")), "line-words")
    both = pairs.join(found.toDF("a", "in_a"), "a").join(found.toDF("b", "in_b"), "b")
    shared = F.size(F.array_intersect("in_a", "in_b"))
    union = F.size("in_a") + F.size("in_b") - F.col("shared")
    matches = both.withColumn("shared", shared).filter(100 * F.col("shared") >= round(100 * similarity) * union)
    return save(matches.select("b.*").distinct(), "later-matches")


def _find_repeated(docs: DataFrame, similarity: float, min_words: int) -> DataFrame:
    described = _described(docs, similarity, min_words)
    fields = ["doc_id", "line_no", "size", "parity", "parity_2"]
    place = ["doc_id", "line_no"]
    firsts = save(
        described.groupBy("set_id").agg(F.min(F.struct(*fields, "prefix")).alias("first")).select("first.*"),
        "first-lines",
    )
    copies = described.select(*place).join(firsts.select(*place), place, "left_anti")

    def entries(lines: DataFrame, *more: str) -> DataFrame:
        return lines.select(F.posexplode("prefix").alias("place", "word"), *fields, *more)

    at = lambda side: F.struct(f"{side}.doc_id", f"{side}.line_no")
    matching = (F.col("a.word") == F.col("b.word")) & _may_match(similarity)
    pair = [at("a").alias("a"), at("b").alias("b")]

    settled, still_open, unused = None, firsts, firsts
    for _ in range(ROUNDS):
        earliest = save(
            entries(unused).groupBy("word").agg(F.min(F.struct(*fields, "place")).alias("first"))
            .select("word", "first.*"),
            "earliest-lines",
        )
        versions = earliest.alias("a").join(entries(still_open).alias("b"), matching).select(*pair).distinct()
        found = _later_matches(docs, versions, similarity)
        settled = found if settled is None else save(settled.unionAll(found), "settled-lines")
        still_open = firsts.join(settled, place, "left_anti")
        # The next round gathers the versions of other lines than these.
        unused = unused.join(found.unionAll(earliest.select(*place)), place, "left_anti")

    # Both sides are the same plan, so Spark shuffles it once; a plain filter on one side would part them.
    is_open = F.coalesce("is_open", F.lit(1)).alias("is_open")
    marked = firsts.join(settled.withColumn("is_open", F.lit(0)), place, "left").select(*firsts.columns, is_open)
    b_is_open = (F.col("a.is_open") + 1) * F.col("b.is_open") > 0
    sharing = (
        entries(marked, "is_open").alias("a").join(entries(marked, "is_open").alias("b"), matching & b_is_open)
        .select(*pair, _least_shared(similarity).alias("least"))
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"), F.max("least").alias("least"))
        .filter("shared >= least").select("a", "b")
    )
    return copies.unionAll(settled).unionAll(_later_matches(docs, sharing, similarity))


def repeated_lines(docs: DataFrame, similarity: float = 0.8, min_words: int = 1) -> DataFrame:
    """``doc_id`` and ``line_no`` (from 0) of every line that an earlier line matches."""
    return save_result(docs.sparkSession, lambda: _find_repeated(docs, similarity, min_words), "repeated-lines")


def without_repeated_lines(docs: DataFrame, similarity: float = 0.8, min_words: int = 1) -> DataFrame:
    """``docs`` with such lines cut from ``text``, and ``removed``, their numbers (null if none)."""
    repeated = repeated_lines(docs, similarity, min_words)
    removed = repeated.groupBy("doc_id").agg(F.sort_array(F.collect_list("line_no")).alias("removed"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("removed", i))
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return docs.drop("removed").join(removed, "doc_id", "left").withColumn("text", text)
