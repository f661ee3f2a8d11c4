"""Cutting lines into words by single spaces."""

from __future__ import annotations

import pytest

from logtally.operators import words

# Made-up lines and the words each must give.
CASES = {
    "a b  ": ["a", "b"],
    " a": ["", "a"],
    "a  b": ["a", "", "b"],
    "": [""],
    "   ": [],
    "A a,": ["A", "a,"],
    "x\ty": ["x\ty"],
    "x y z": ["x y", "z"],
    "​ko ko": ["​ko", "ko"],
    "  lead": ["", "", "lead"],
}


@pytest.fixture(scope="module")
def tokens(spark):
    lines = spark.createDataFrame(
        [("f", i, v) for i, v in enumerate(CASES)], "file_name string, line_no long, value string"
    )
    out = {}
    for r in words.tokenize_lines(lines).orderBy("line_no", "position").collect():
        out.setdefault(r.line_no, []).append(r.word)
    return out


def java_split(line: str) -> list[str]:
    """Brute-force String.split(" "): cut everywhere, then drop trailing empty pieces."""
    if line == "":
        return [""]
    pieces = line.split(" ")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


@pytest.mark.parametrize("i,line", list(enumerate(CASES)))
def test_split(tokens, i, line):
    assert tokens.get(i, []) == CASES[line]
    assert tokens.get(i, []) == java_split(line)


def test_positions_are_one_based(spark):
    lines = spark.createDataFrame([("f", 1, "x y")], "file_name string, line_no long, value string")
    assert [r.position for r in words.tokenize_lines(lines).collect()] == [1, 2]


def test_counts_and_top(spark):
    lines = spark.createDataFrame(
        [("f", 1, "b a b"), ("f", 2, ""), ("f", 3, "a b  c")],
        "file_name string, line_no long, value string",
    )
    counts = {r.word: r.n for r in words.word_counts(lines).collect()}
    assert counts == {"a": 2, "b": 3, "c": 1, "": 2}
    assert [(r.word, r.n) for r in words.top_words(lines, k=2).collect()] == [("b", 3), ("a", 2)]
    d = words.distinct_words(lines).first()
    assert (d.n_tokens, d.n_words) == (8, 4)


def test_documents_cut_at_lf(spark):
    docs = spark.createDataFrame([(1, "a b\nb\r\n\nc ")], "doc_id long, text string")
    counts = {r.word: r.n for r in words.document_word_counts(docs).collect()}
    assert counts == {"a": 1, "b": 1, "b\r": 1, "": 1, "c": 1}
