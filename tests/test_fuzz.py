"""Random lines built from log-line pieces: Spark's parse against the DuckDB reference.

The two sides share no code (Java regular expressions and Spark string
functions against RE2 and DuckDB functions), so agreement on thousands of
odd lines is strong evidence that both follow the stated rules.
"""

from __future__ import annotations

import random

from logtally.operators import words
from logtally.operators.requests import parse_requests
from logtally.reference_sql import reference_sql

from .helpers import bag, duckdb_on_lines

# Made-up fragments; joined at random they form valid, near-valid and junk lines.
PIECES = [
    "h", "10.0.0.1", "HOST.Example", "-", "bob", " ", "  ", "\t", "\r", "\n", "\x0b", "\x0c",
    "[", "]", "[01/Jul/2025:10:11:12 -0400]", "[31/Jun/2025:00:00:00 +0000]", "[x]", "[]",
    '"', '" ', ' "', "GET ", "get ", "PUT ", "POST\t", "/a", "/b c", "/é", "/\u0085", "/ ",
    " ", "�", "?q=1", " HTTP/1.0", " HTTP/1.1", " HTTP/2", "HTTP/1.0", "404", "200",
    "304", "4040", "12", "-1", "+7", "12x", "99999999999999999999", "0",
]


def _line(rng: random.Random) -> str:
    if rng.random() < 0.5:
        # Mostly well-formed, with one random piece spliced in somewhere.
        parts = [rng.choice(["h", "10.0.0.1", "A.B"]), " - - ",
                 rng.choice(["[01/Jul/2025:10:11:12 -0400]", "[31/Jun/2025:00:00:00 +0000]", "[x]"]),
                 ' "', rng.choice(["GET ", "", "PUT ", "get "]), rng.choice(["/a", "/b c", '/q" 404x']),
                 rng.choice([" HTTP/1.0", "", " HTTP/1.1", "  HTTP/2"]), '" ',
                 rng.choice(["404", "200", "304", "40"]), " ", rng.choice(["12", "-", "12x", "0"]),
                 rng.choice(["", " ", "\r", "\t "])]
        at = rng.randrange(len(parts) + 1)
        parts.insert(at, rng.choice(PIECES) if rng.random() < 0.5 else "")
        return "".join(parts)
    return "".join(rng.choice(PIECES) for _ in range(rng.randrange(0, 14)))


def test_parse_agrees_with_reference_on_random_lines(spark):
    rng = random.Random(20250711)
    values = [_line(rng) for _ in range(3000)]
    df = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(values)],
                               "file_name string, line_no long, value string")
    got = parse_requests(df).collect()
    _, want = duckdb_on_lines(values, reference_sql("parse_requests"))
    assert sum(r.is_valid for r in got) > 300  # the mix really has valid lines
    assert bag(got) == bag(want)


def test_words_agree_with_reference_on_random_lines(spark):
    rng = random.Random(7)
    pieces = ["a", "B", " ", "  ", "\t", " ", "​", ",", "ko", "é", ""]
    values = ["".join(rng.choice(pieces) for _ in range(rng.randrange(0, 10))) for _ in range(2000)]
    df = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(values)],
                               "file_name string, line_no long, value string")
    got = words.tokenize_lines(df).collect()
    _, want = duckdb_on_lines(values, reference_sql("tokenize_lines"), table="text_lines")
    assert bag(got) == bag(want)


def test_line_check_agrees_with_parse(spark):
    from pyspark.sql import functions as F

    from logtally.functions.logline import line_is_valid

    rng = random.Random(99)
    values = [_line(rng) for _ in range(2000)]
    df = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(values)],
                               "file_name string, line_no long, value string")
    checked = df.select("line_no", line_is_valid("value").alias("ok"))
    parsed = parse_requests(df).select("line_no", "is_valid")
    assert checked.join(parsed, "line_no").filter(F.col("ok") != F.col("is_valid")).count() == 0
