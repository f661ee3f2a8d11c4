"""Toxicity of texts by a weighted finite-state grammar over clauses.

A clause is a tape with one symbol per word: the set of roles the word plays
(insult, threat, target, negation, report). Small transducers read it and mark
the insults and threats they find near a target, after a negation or in
reported speech; each reads what the one before wrote. One cascade reads
from left to right, one from right to left, since "he said" may stand on either
side of what was said. The marks of a match give its weight, and a text's
matches its score: a threat counts only if it has a target, and negated or
reported matches count little.

What insults are is learned: words and word beginnings (for languages that
build long words) that labelled toxic texts have far more often than others.
One part of the labelled rows yields the lexicon, the other the curve from
weight to probability.

Edge cases: null and empty texts match nothing and get the score of a text
without matches; without labels of both kinds nothing is learned and scores
stay near 0; repeated words count each time. A text is read once, whatever its
length.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.storage import save

#: Labelled documents learned from, picked by a hash of their id.
LABELLED_ROWS = 50_000
#: Lengths of word beginnings that can stand for a whole family of words.
STEMS = (5, 6, 7, 8)
#: How many words a target or a negation reaches.
REACH = 3

# English, French, German and Spanish words that set the scene of a clause.
TARGETS = frozenset(
    "you your he she him her they them tu toi te vous ton votre du dich dir ihr euch dein tú ti usted ustedes".split()
)
NEGATIONS = frozenset("not no never isn't aren't don't won't pas jamais nicht nie kein keine nunca jamás".split())
REPORTS = frozenset(
    "said says wrote writes claimed claims called dit écrit sagt sagte schrieb nannte dijo dice escribió llamó".split()
)
# Threatening verbs: a stem, and the endings it takes.
THREATS = {
    "kill": "s ed ing", "hurt": "s ing", "destroy": "s ed ing", "punch": "es ed ing", "shoot": "s ing",
    "tue": "r s z rai ra rons ront", "frappe": "r s z rai ra rons ront", "détrui": "re s t rai ra rons ront",
    "töte": "n t st", "schlage": "n", "schläg": "t st", "vernichte": "n t st",
    "mata": "r ré rá remos rán", "golpea": "r ré rá remos rán", "destrui": "r ré rá remos rán",
}
_THREATS = frozenset(stem + ending for stem, endings in THREATS.items() for ending in ("", *endings.split()))

#: Weight of a threat with a target; insults have learned weights.
THREAT_WEIGHT = 6.0
#: What a mark does to the weight of an insult or threat.
FACTORS = {"aimed": 1.5, "negated": 0.1, "reported": 0.2}

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE = re.compile(r"[.!?;\n]+")

Symbol = frozenset[str]


@dataclass(frozen=True)
class Marker:
    """Transducer that adds ``mark`` to insults and threats after a word of role ``role``.

    Its state is how many more words it marks; without ``reach`` it marks all
    the rest of the clause.
    """

    role: str
    mark: str
    reach: int | None = REACH

    def step(self, state: int, symbol: Symbol) -> tuple[int, Symbol]:
        written = symbol | {self.mark} if state and not symbol.isdisjoint(("insult", "threat")) else symbol
        if self.role in symbol:
            return self.reach or 1, written
        return (max(0, state - 1) if self.reach else state), written


class Cascade:
    """Transducers composed into one, each reading what the one before wrote.

    States and symbols are few, so each transition is worked out only once.
    """

    def __init__(self, *parts: Marker) -> None:
        self.parts = parts
        self.moves: dict[tuple[tuple[int, ...], Symbol], tuple[tuple[int, ...], Symbol]] = {}

    def _move(self, states: tuple[int, ...], symbol: Symbol) -> tuple[tuple[int, ...], Symbol]:
        after = []
        for part, state in zip(self.parts, states):
            state, symbol = part.step(state, symbol)
            after.append(state)
        return tuple(after), symbol

    def read(self, tape: Iterable[Symbol]) -> list[Symbol]:
        states, written = (0,) * len(self.parts), []
        for symbol in tape:
            if (states, symbol) not in self.moves:
                self.moves[states, symbol] = self._move(states, symbol)
            states, out = self.moves[states, symbol]
            written.append(out)
        return written


def _cascades() -> tuple[Cascade, Cascade]:
    """From left to right, and from right to left: a negation only reaches forward."""
    both = (Marker("target", "aimed"), Marker("report", "reported", None))
    return Cascade(Marker("negation", "negated"), *both), Cascade(*both)


_ROLES = {"target": TARGETS, "negation": NEGATIONS, "report": REPORTS, "threat": _THREATS}


@dataclass
class Grammar:
    """The lexicon of insults with their weights, and the curve of the score."""

    insults: dict[str, float] = field(default_factory=dict)
    slope: float = 1.0
    offset: float = -6.0
    known: dict[str, float] = field(default_factory=dict)
    cascades: tuple[Cascade, Cascade] = field(default_factory=_cascades)

    def insult(self, word: str) -> float:
        """Weight of a word by itself or by its beginning."""
        weight = self.known.get(word)
        if weight is None:
            stems = [word[:size] + "*" for size in STEMS if len(word) > size]
            weight = max(self.insults.get(entry, 0.0) for entry in (word, *stems))
            if len(self.known) < 1_000_000:
                self.known[word] = weight
        return weight

    def _symbol(self, word: str) -> Symbol:
        roles = [role for role, words in _ROLES.items() if word in words]
        return frozenset(roles + ["insult"] if self.insult(word) else roles)

    def clause(self, words: list[str]) -> float:
        """Weight of the insults and threats in one clause, by their marks."""
        if _THREATS.isdisjoint(words) and not any(map(self.insult, words)):
            return 0.0
        forward, backward = self.cascades
        tape = backward.read(reversed(forward.read(map(self._symbol, words))))[::-1]
        total = 0.0
        for word, marks in zip(words, tape):
            weight = self.insult(word)
            if "threat" in marks and "aimed" in marks:
                weight += THREAT_WEIGHT
            total += weight * math.prod(factor for mark, factor in FACTORS.items() if mark in marks)
        return total

    def weigh(self, text: str | None) -> float:
        """Weight of all clauses, growing slowly once there are many."""
        lowered = (text or "").lower()
        words = set(_WORD.findall(lowered))
        if words.isdisjoint(_THREATS) and not any(map(self.insult, words)):
            return 0.0
        return math.log1p(sum(self.clause(_WORD.findall(part)) for part in _CLAUSE.split(lowered)))

    def score(self, weight: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * weight + self.offset))))


def _lexicon(labelled: DataFrame) -> dict[str, float]:
    found = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}']+"))
    stems = [F.transform(F.filter(found, _longer(size)), _stem(size)) for size in STEMS]
    entries = F.array_distinct(F.concat(found, *stems))
    counts = labelled.select("toxic", F.explode(entries).alias("entry")).groupBy("entry").agg(
        F.sum("toxic").alias("yes"), F.sum(1 - F.col("toxic")).alias("no")
    )
    totals = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not totals[0] or not totals[1]:
        return {}
    odds = F.log((F.col("yes") + 0.5) / (totals[0] + 1)) - F.log((F.col("no") + 0.5) / (totals[1] + 1))
    strong = counts.filter("yes >= 4 and yes >= 2 * no and entry <> ''").withColumn("odds", odds).filter("odds > 2.5")
    # Entries of the bounded sample of labelled rows only, each in four toxic texts or more.
    return {row["entry"]: row["odds"] for row in strong.collect()}


def _longer(size: int) -> Callable[[Column], Column]:
    return lambda word: F.length(word) > size


def _stem(size: int) -> Callable[[Column], Column]:
    return lambda word: F.concat(F.substring(word, 1, size), F.lit("*"))


def learn(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> Grammar:
    """A grammar from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``)."""
    picked = (
        labels.filter("toxic in (0, 1)").select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows)
    )
    labelled = save(
        docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
        .select("text", "toxic", (F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(3)) == 0).alias("curve")),
        "toxicity-labels",
    )
    grammar = Grammar(_lexicon(labelled.filter("not curve")))
    weighed = labelled.filter("curve").select("toxic", weigh(grammar)("text").alias("weight")).toPandas()
    if weighed["toxic"].nunique() == 2:
        grammar.slope, grammar.offset = _curve(weighed["weight"].to_numpy(), weighed["toxic"].to_numpy())
    return grammar


def _curve(weights: np.ndarray, labels: np.ndarray, ridge: float = 0.01) -> tuple[float, float]:
    """Logistic regression of the label on the weight, by Newton's method."""
    inputs, found = np.column_stack([weights, np.ones(len(weights))]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        slope = inputs.T @ (labels - p) - ridge * found
        found += np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + ridge * np.eye(2), slope)
    return float(found[0]), float(found[1])


def weigh(grammar: Grammar) -> Callable[[str], Column]:
    """A column function from a text to the weight of its clauses."""

    @F.pandas_udf("double")
    def weights(texts: pd.Series) -> pd.Series:
        return texts.map(grammar.weigh).astype(float)

    return weights


def score(grammar: Grammar) -> Callable[[str], Column]:
    """A column function from a text to its probability of being toxic."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: grammar.score(grammar.weigh(text))).astype(float)

    return scores
