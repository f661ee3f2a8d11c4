"""Piece encoding, ranked search and hard negatives against libraries and brute force."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from logtally.llm import hard_negatives, pieces, queries, search

FRAGMENTS = [
    "a", "b", " ", "  ", "\n", "é", "é", "ﬁ", "①", "▁", "　", "ｱﾞ", "\U0001f600", "<s>", "<0x41>",
    "the", "\x00", "​", "Å", "한", "x" * 70, "\t", "\x85",
]


def _varint(number: int) -> bytes:
    out = b""
    while number > 127:
        out += bytes([number & 127 | 128])
        number >>= 7
    return out + bytes([number])


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _with_character_map(model: bytes) -> bytes:
    """The model with a map that rewrites characters and with repeated spaces removed.

    A message that occurs twice in the file is merged, so the addition overrides.
    """
    path = os.path.join(os.path.dirname(sentencepiece.__file__), "package_data", "nmt_nfkc.bin")
    with open(path, "rb") as file:
        compiled = file.read()
    added = b"\x12" + _varint(len(compiled)) + compiled + b"\x18\x01\x20\x01"
    return model + b"\x1a" + _varint(len(added)) + added


@pytest.mark.parametrize("change", [lambda model: model, _with_character_map])
def test_pieces_ids_offsets_and_decoding_match_the_library(model, change):
    content, rng = change(model), random.Random(4)
    ours, library = pieces.Model(content), sentencepiece.SentencePieceProcessor(model_proto=content)
    texts = ["", " ", "   ", " a ", "a" * 500, *("".join(rng.choices(FRAGMENTS, k=rng.randrange(1, 25))) for _ in range(1000))]
    for text in texts:
        ids, offsets = ours.encode(text)
        want = library.encode(text, return_type="proto").pieces
        assert ids.tolist() == [piece.id for piece in want], text
        assert list(itertools.pairwise(offsets.tolist())) == [(piece.begin, piece.end) for piece in want], text
        assert ours.decode(ids) == library.decode(ids.tolist())
    for _ in range(300):
        ids = np.array([rng.randrange(3, 300) for _ in range(6)])
        assert ours.decode(ids) == library.decode(ids.tolist())


def test_encoded_tables_keep_every_row(spark, model):
    texts = [None, "", "one", "one", "long " * 200_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("ids", F.lit(1))
    found = pieces.decode(pieces.encode(docs, model), model).orderBy("doc_id").collect()
    assert [row.decoded for row in found] == [text or "" for text in texts]
    assert [row.offsets[-1] for row in found] == [len(text or "") for text in texts]
    assert pieces.encode(docs.limit(0), model).count() == 0


def _best(docs, items, k):
    find = lambda text: re.findall(search.TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counted = [(doc_id, Counter(find(text))) for doc_id, text in docs if find(text)]
    total, length = len(counted), sum(sum(terms.values()) for _, terms in counted)
    df = Counter(term for _, terms in counted for term in terms)
    wanted = defaultdict(Counter)
    for item_id, text in set(items):
        wanted[item_id].update(find(text))
    for item_id, terms in wanted.items():
        scores = []
        for doc_id, found in counted:
            norm = 25 + 75 * sum(found.values()) * total // length
            score = sum(
                n * math.floor(1000 * math.log((2 * total + 2) / (2 * df[term] + 1)))
                * (10**9 * found[term] // (1000 * found[term] + 8 * norm))
                for term, n in terms.items() if term in found
            )
            scores += [(-score, doc_id)] if score else []
        yield from ((item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("block", [7, 5_000])
def test_search_matches_scoring_everything(spark, monkeypatch, block):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(60)] + ["É", "É2", "Az"]
    text = lambda size: " ".join(words[min(int(rng.expovariate(0.1)), len(words) - 1)] for _ in range(size))
    docs = [(i, text(rng.choice([1, 5, 30]))) for i in range(700)]
    docs += [(1000 + i, "w1 w2, w3") for i in range(30)] + [(2000, None), (2001, ""), (2002, "?!"), (2003, "w1 " * 50_000)]
    items = [(i, text(6)) for i in range(12)] + [(12, "w1 w2 w3"), (12, "w1 w2 w3"), (13, None), (14, "nowhere")]
    monkeypatch.setattr(search, "BLOCK", block)
    monkeypatch.setattr(search, "LEAF", 4)
    monkeypatch.setattr(search, "ITEMS", 8)
    table = spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("score", F.lit("x"))
    asked = spark.createDataFrame(items, "item_id bigint, text string")
    found = {tuple(row) for row in search.search(table, asked, k=5).collect()}
    assert found == set(_best(docs, items, 5))
    assert search.search(table.limit(0), asked).count() == search.search(table, asked.limit(0)).count() == 0


@pytest.mark.parametrize("largest", [9, 2**40])
def test_recursive_multiplication_is_exact(largest):
    rng = np.random.default_rng(1)
    a, b = (rng.integers(-largest, largest, shape) for shape in ((97, 65), (65, 131)))
    assert (hard_negatives.multiply(a, b) == a @ b).all()


def test_hard_negatives_match_comparing_everything(spark, monkeypatch):
    rng = random.Random(9)
    rows = [(i, rng.randrange(3), [rng.randrange(-3, 9) for _ in range(5)]) for i in range(300)]
    rows += [(300 + i, i % 2, [4, 4, 4, 4, 4]) for i in range(40)]
    odd = [(400, None, [1] * 5), (401, 1, None), (402, 1, [1, None, 1, 1, 1]), (410, 7, [5] * 5)]
    monkeypatch.setattr(hard_negatives, "BLOCK", 20)
    monkeypatch.setattr(hard_negatives, "TILE", (8, 64))
    table = spark.createDataFrame(rows + odd, "id bigint, label int, vector array<bigint>").withColumn("score", F.lit("x"))
    want, used = set(), rows + odd[3:]
    for anchor, label, vector in used:
        if anchor % 10:
            continue
        scores = sorted((-sum(map(lambda x, y: x * y, vector, other)), i, kind) for i, kind, other in used)
        for goal, positive, _ in [row for row in scores if row[2] == label and row[1] != anchor][:5]:
            near = [row for row in scores if row[2] != label and 80 * -goal <= 100 * -row[0] <= 100 * -goal][:5]
            want |= {(anchor, positive, rank, i, -goal, -score) for rank, (score, i, _) in enumerate(near, 1)}
    assert {tuple(row) for row in hard_negatives.mine(table, F.col("id") % 10 == 0).collect()} == want
    assert hard_negatives.mine(table.limit(0), F.col("id") % 10 == 0).count() == 0


def test_queries_over_odd_tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet").count()
    encoded = queries.encoded_documents(spark, folder)
    assert encoded.count() == encoded.select("doc_id").distinct().count() == docs
    assert queries.benchmark_search(spark, folder).filter("rank > 10 or score <= 0").count() == 0
    pairs = queries.hard_negatives_of_embeddings(spark, folder)
    assert pairs.filter("100 * negative_score < 80 * positive_score or anchor_id % 100 <> 0").count() == 0
