"""The clause grammar, and verdicts it changes. All insults and threats are made up for the test."""

from __future__ import annotations

import random
import zlib

import pytest

from logtally.llm import queries, toxicity


def _grammar() -> toxicity.Grammar:
    return toxicity.Grammar({"fool": 6.0, "blöds*": 6.0}, slope=2.0, offset=-4.0)


@pytest.mark.parametrize("text, toxic", [
    ("you are a fool", True),
    ("fool that you are", True),
    ("you are not a fool", False),
    ("he said you are a fool", False),
    ("you are a fool, he said", False),
    ("he said hello. you are a fool", True),
    ("you are not late, and everyone here thinks that you are a fool", True),
    ("i am going to kill you", True),
    ("i will be destroying your house", True),
    ("je vais te tuer", True),
    ("dich töten wir noch", True),
    ("i will never hurt you", False),
    ("she wrote that he kills them", False),
    ("the frost will kill roses", False),
    ("ein blödsinniger", True),
    ("hello you", False),
    ("", False),
    (None, False),
])
def test_clauses_decide_the_verdict(text, toxic):
    grammar = _grammar()
    assert (grammar.score(grammar.weigh(text)) >= 0.3) == toxic


def test_a_cascade_equals_its_parts_run_one_after_the_other():
    draw = random.Random(3)
    roles = ["insult", "threat", "target", "negation", "report"]
    for cascade in toxicity._cascades():
        for _ in range(200):
            tape = [frozenset(draw.sample(roles, draw.choice([0, 0, 1, 1, 2]))) for _ in range(12)]
            want = tape
            for part in cascade.parts:
                state, written = 0, []
                for symbol in want:
                    state, out = part.step(state, symbol)
                    written.append(out)
                want = written
            assert cascade.read(tape) == want


def test_time_grows_with_the_text_and_repeated_words_count():
    grammar = _grammar()
    assert grammar.weigh("you fool " * 50_000) > grammar.weigh("you fool")


def test_held_out_documents_are_scored_without_their_labels(spark, workdir):
    draw = random.Random(8)
    plain = "meadow river stone cloud garden window paper lamp road bread".split()
    rows, labels = [(0, None), (1, ""), (2, "\n ")], [(0, 0), (1, None), (2, 1)]
    for i in range(3, 600):
        bad = i % 3 == 0
        words = draw.choices(plain, k=20) + (["you", draw.choice(["fool", "moron"])] if bad else [])
        rows.append((i, " ".join(words)))
        labels.append((i, int(bad)))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    held_out = {i for i, _ in rows if zlib.crc32(str(i).encode()) % 4 == 2}

    def scores(marks):
        spark.createDataFrame(marks, "doc_id long, toxic int").write.mode("overwrite").parquet(f"{workdir}/labels.parquet")
        return {row.doc_id: row for row in queries.toxic_documents(spark, workdir).collect()}

    found = scores(labels)
    assert {i for i, row in found.items() if row.held_out} == held_out and len(found) == len(rows)
    assert all(row.predicted == (row.score >= 0.3) for row in found.values())
    assert {i for i, row in found.items() if row.predicted} == {i for i in range(3, 600) if i % 3 == 0}
    # Turning the held-out labels round changes nothing.
    turned = scores([(i, 1 - toxic if i in held_out and toxic is not None else toxic) for i, toxic in labels])
    assert turned == found
