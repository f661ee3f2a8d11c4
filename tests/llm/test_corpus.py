"""Corpus operators on small made-up rows: odd inputs, brute force, planted cases."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logtally.llm import (
    decontamination, language, lines, mixing, near_duplicates, personal_data, quality, secret_scan, toxicity,
    url_filter,
)
from logtally.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _prose(seed: int, size: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(size)]


def _docs(spark, texts, source="s", lang="en"):
    return spark.createDataFrame([(i, text, lang, source, 0) for i, text in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t ", "one", "one", "x" * 200_000, " ".join(_prose(1, 20_000)), "é\x85ß ﬁn \U0001f600 a"]


def test_every_operator_takes_odd_and_empty_tables(spark):
    benchmark = spark.createDataFrame([(1, None), (1, "a b c")], "item_id bigint, text string")
    for texts in (ODD, []):
        docs = _docs(spark, texts, source=None).withColumn("copies", F.lit(1)).withColumn("removed", F.lit("x"))
        size = len(texts)
        assert quality.judge(docs, []).count() == size
        assert near_duplicates.group_near_duplicates(docs).count() == size
        assert lines.without_repeated_lines(docs).count() == size
        assert mixing.mix(docs).columns == docs.columns
        assert personal_data.find(docs).count() == size
        leaks = docs.select(decontamination.leaked_items(benchmark).alias("found")).collect()
        assert [row.found for row in leaks] == [[]] * size
        assert docs.select(secret_scan.find_secrets(F.col("text"))).count() == size
        model = language.learn(docs)
        found = docs.select("doc_id", language.predict(*model)("text").alias("l")).collect()
        assert all(row.l.lang == "und" for row in found if row.doc_id < 3)
        labels = docs.select("doc_id", F.lit(None).cast("int").alias("toxic"))
        assert docs.select(toxicity.score(toxicity.learn(docs, labels))("text").alias("s")).filter("s < 0.1").count() == size


def test_near_duplicates_against_brute_force(spark):
    rng, texts = random.Random(5), []
    for family in range(12):
        base = _prose(family, 120)
        for _ in range(25):
            text = base[:]
            for _ in range(rng.choice([0, 1, 2, 3, 6])):
                text[rng.randrange(len(text))] = f"new{rng.randrange(10**9)}"
            texts.append(" ".join(text))
    sets = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in map(str.split, texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = near_duplicates.group_near_duplicates(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [row.component_id for row in got] == group


def test_copies_are_found_among_documents_of_one_template(spark):
    # All documents are 76% alike, and two of each pair 82%.
    texts = []
    for i in range(1200):
        own = [f"pair{i // 2}x{k}" for k in range(16)] + [f"own{i}x{k}" for k in range(44)]
        texts.append(" ".join([f"template{k}" for k in range(380)] + own))
    got = near_duplicates.group_near_duplicates(_docs(spark, texts), shingle=1).orderBy("doc_id").collect()
    assert [row.component_id for row in got] == [i - i % 2 for i in range(1200)]


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_repeated_lines_against_brute_force(spark):
    rng, pool = random.Random(3), [_prose(seed, 20) for seed in range(15)]
    texts = []
    for _ in range(40):
        chosen = [line[:] for line in rng.choices(pool, k=3)]
        for line in chosen:
            for _ in range(rng.choice([0, 1, 2, 3])):
                line[rng.randrange(20)] = f"new{rng.randrange(10**9)}"
        texts.append("\n".join(["short", *map(" ".join, chosen), ""]))
    want, earlier = set(), []
    for doc_id, text in enumerate(texts):
        for line_no, line in enumerate(text.split("\n")):
            words = set(line.split())
            if words:
                if any(100 * len(words & other) >= 80 * len(words | other) for other in earlier):
                    want.add((doc_id, line_no))
                earlier.append(words)
    assert {tuple(row) for row in lines.repeated_lines(_docs(spark, texts)).collect()} == want


def test_leaks_are_found_whole_reordered_and_edited(spark):
    item, other = _prose(1, 40), _prose(2, 40)
    edited = item[:]
    edited[20] = "changed"
    texts = [
        " ".join(_prose(3, 50) + item + _prose(4, 50)),
        " ".join(item[20:] + _prose(5, 9) + item[:20]).upper(),
        " ".join(edited),
        " ".join(item[:20]),
        " ".join(_prose(6, 300)),
        " ".join(["the"] * 3000),
    ]
    benchmark = spark.createDataFrame(
        [(7, " ".join(item)), (8, " ".join(other)), (9, "the " * 30)], "item_id bigint, text string"
    )
    for block_words in (10**6, 40):
        leaks = decontamination.leaked_items(benchmark, block_words=block_words)
        got = [[x.item_id for x in r.found] for r in _docs(spark, texts).orderBy("doc_id").select(leaks.alias("found")).collect()]
        assert got == [[7], [7], [7], [], [], [9]]


def test_tiles_take_the_longest_match_first():
    seeds = [(i, i) for i in range(4)] + [(i, i - 8) for i in range(10, 16)]
    assert decontamination.tiles(seeds, 3) == [(10, 2, 8)]


def test_mix_meets_its_targets_and_never_exceeds_three_copies(spark):
    sources = [None, "a", "a", "a", "a", "a", "b", "c"]
    rows = [(i, "w " * (1 + i % 9), None, sources[i % 8], 0) for i in range(4000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    sizes = mixing.document_sizes(docs)
    shares = {r.source: r for r in mixing.share_out(sizes).collect()}
    assert sum(r.target for r in shares.values()) == pytest.approx(sum(r.source_size for r in shares.values()))
    assert all(r.target <= 3 * r.source_size for r in shares.values())
    mixed = mixing.mix(docs)
    assert mixed.exceptAll(mixing.mix(docs)).count() == 0
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
    for row in mixing.document_sizes(mixed).groupBy("source").agg(F.sum("size").alias("n")).collect():
        assert row.n == pytest.approx(shares[row.source].target, rel=0.05)


def test_rules_are_learned_from_labels(spark):
    # Every fifth text has symbols stuck to its words.
    rows = [
        (i, " ".join(word + "#$%" * (i % 5 == 0) for word in _prose(i, 60)), None, None, 0) for i in range(300)
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("quality"))
    rules = quality.learn_rules(quality.labelled_traits(docs, labels))
    wrong = quality.judge(docs, rules).join(labels, "doc_id").filter("kept <> (quality = 1)")
    assert rules and wrong.count() == 0


def test_words_that_give_an_entity_away(spark):
    # Made-up address; "zanzibar" never occurs without it, "common" often does.
    texts = [f"common zanzibar x{i} jo@mail.example" for i in range(5)] + [f"common {w}" for w in _prose(1, 200)]
    docs = _docs(spark, texts)
    found = personal_data.find(docs).filter(F.size("terms") > 0)
    assert {t.value for row in found.collect() for t in row.terms} == {"zanzibar"}
    clean = docs.join(found, "doc_id").select(
        personal_data.sanitise(F.col("text"), F.concat("entities", "terms")).alias("clean")
    )
    assert {re.sub(r"x\d", "x", row.clean) for row in clean.collect()} == {"common  x <EMAIL>"}


def test_names_are_found_through_rare_entities_and_marked_everywhere(spark):
    # Made-up addresses, each in one document only; the name stands far from them, twice.
    gap = " ".join(["common"] * 30)
    texts = [f"Zanzibar {gap} jo{i}@mail.example {gap} ZANZIBAR zanzibars" for i in range(5)]
    docs = _docs(spark, texts + [f"common {word}" for word in _prose(1, 200)] + ["zanzibars"] * 9)
    found = personal_data.find(docs).filter(F.size("terms") > 0).join(docs, "doc_id").collect()
    assert len(found) == 5
    for row in found:
        assert [row.text[t.start : t.end] for t in row.terms] == ["Zanzibar", "ZANZIBAR"]


def test_entities_in_every_document_reveal_no_words(spark):
    # Made-up address.
    docs = _docs(spark, [f"common {word} jo@mail.example" for word in _prose(1, 9)])
    assert personal_data.find(docs).filter(F.size("terms") > 0).count() == 0


def test_random_strings_and_the_allow_list():
    # Made-up strings, none of them a real key.
    assert secret_scan.scan("a 9fK2mQ7xL1vB8nR4tY6wZ3 b")[1] == [("entropy", 2, 24)]
    for public in ("123e4567-e89b-12d3-a456-426614174000", "internationalisierungen", "1" * 30, "abababababababababababab1"):
        assert secret_scan.scan(public)[1] == []


def test_grammar_weighs_context():
    grammar = toxicity.Grammar({"fool": 3.0, "blöds*": 3.0})
    plain, negated, reported = (
        grammar.weigh(text) for text in ("you are a fool", "you are not a fool", "he said fool")
    )
    assert plain > reported > 0 and plain > negated > 0
    assert grammar.weigh("blödsinniger") > 0 and grammar.weigh("i will hurt you") > 0 == grammar.weigh("hello you")


def test_urls_are_cut_and_rules_matched(spark):
    assert url_filter.segment("freecasinowin", {"free": 9, "casino": 5, "win": 7, "in": 50}, 71) == ["free", "casino", "win"]
    urls = [None, "x", "http://A.Example.net/en/1?q=/", "http://notexample.net", "http://example.net#a/en/", "s://u:1/p//q"]
    pages = spark.createDataFrame([(i, url, None) for i, url in enumerate(urls)], "page_id long, url string, html string")
    got = url_filter.judge(pages, {"net/": "block", "example.net/en/": "allow"}).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in got] == [
        ("", "", None), ("", "", None), ("a.example.net", "/en/1", "example.net/en/"),
        ("notexample.net", "", None), ("example.net", "", None), ("u:1", "/p//q", None),
    ]


def test_language_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.col("doc_id") % 5 == 0
    model = language.learn(docs.filter(~held_out))
    right = docs.filter(held_out).select((language.predict(*model)("text")["lang"] == F.col("lang")).cast("int").alias("x"))
    assert right.agg(F.avg("x")).first()[0] > 0.97


def test_pipeline_runs_all_stages(spark, data_dir):
    out = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert 0 < out.select("doc_id").distinct().count() < 200


def test_every_word_counts_when_lines_are_ordered(spark):
    # Made-up words, each twice, more than were once ranked.
    docs = spark.range(20_000).selectExpr("id AS doc_id", "concat('w', id, ' w', id) AS text")
    levels = spark.range(1).select(lines._rarity(docs)).first()[0]
    buckets = docs.select(lines._bucket(F.xxhash64(F.split("text", " ")[0]))).distinct().count()
    assert sum(level >= 1 for level in levels) == buckets
