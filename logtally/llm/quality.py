"""Quality rules: a decision list learned from labelled documents.

``measure`` turns a text into a few counts. ``learn_rules`` grows an ordered
list of readable rules ("symbols per word above 0.4 and ...") from labelled
documents by sequential covering: each rule is grown condition by condition
on one part of the labelled rows, pruned on the other, and kept only if it
is precise there; then the rows it covers are set aside and the next rule is
grown. ``rejected`` writes the list as one ordered conditional expression,
so judging a document needs no model object and no Python on executors.

Edge cases: a null, empty or blank text has no words and fails the basic
rules; with no usable labels the list is empty and only the basic rules
hold; repeated labels of a document each count; other columns of the inputs
are passed on or ignored.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.storage import save
from logtally.llm.text import bind, spaced, without

SYMBOLS = "#*$%&|<>"
#: Words in a window that counts as repeated text when found twice.
WINDOW = 5
#: Labelled documents used for learning; more add nothing to a list of a few rules.
LABELLED_ROWS = 20_000

#: What a rule may ask about, from the counts of ``measure``.
TRAITS = {
    "words": lambda m: m["n_words"].cast("double"),
    "word_length": lambda m: m["word_chars"] / _least_one(m["n_words"]),
    "symbols_per_word": lambda m: m["n_symbols"] / _least_one(m["n_words"]),
    "repeated_words": lambda m: m["n_repeat_words"] / _least_one(m["n_words"]),
    "distinct_words": lambda m: m["n_distinct_words"] / _least_one(m["n_words"]),
    "repeated_lines": lambda m: m["n_dup_lines"] / _least_one(m["n_lines"]),
}


@dataclass(frozen=True)
class Condition:
    """``trait`` above (or, if not ``above``, at most) ``bound``."""

    trait: str
    above: bool
    bound: float


Rule = tuple[Condition, ...]


def _least_one(count: Column) -> Column:
    return F.greatest(count, F.lit(1))


def _window_hashes(word_hashes: Column) -> Column:
    """One hash for each run of ``WINDOW`` words, in order."""

    def extended(step: int) -> Callable[[Column], Column]:
        size = F.greatest(F.size(word_hashes) - step, F.lit(0))
        return lambda runs: F.zip_with(
            F.slice(runs, 1, size),
            F.slice(word_hashes, step + 1, size),
            lambda run, word: F.xxhash64(run, word),
        )

    out = word_hashes
    for step in range(1, WINDOW):
        out = bind(out, extended(step))
    return out


def _repeated_words(windows: Column) -> Column:
    """Words inside windows that occur twice or more; their windows may overlap."""

    def covered(at: Column) -> Column:
        rest = F.size(at) - 1
        steps = F.zip_with(
            F.slice(at, 2, rest), F.slice(at, 1, rest), lambda b, a: F.least(b - a, F.lit(WINDOW))
        )
        return F.aggregate(steps, F.lit(WINDOW), lambda total, step: total + step)

    def positions(ordered: Column) -> Column:
        same = lambda entry, other: F.coalesce(entry["hash"] == other["hash"], F.lit(False))
        twice = F.filter(
            ordered,
            lambda entry, i: same(entry, F.get(ordered, i - 1)) | same(entry, F.get(ordered, i + 1)),
        )
        return F.sort_array(F.transform(twice, lambda entry: entry["at"]))

    entries = F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        bind(bind(F.sort_array(entries), positions), covered),
    ).otherwise(F.lit(0))


def measure(text: Column) -> Column:
    """The counts of a text as a struct of bigints.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_distinct_words``, ``n_lines`` (lines with a word), ``n_dup_lines``
    (such lines equal to an earlier one) and ``n_repeat_words`` (words in
    five-word windows that occur twice or more). Repeats are found by 64-bit
    hashes of the words.
    """
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.trim(spaced(line)) != "")

    def counts(even: Column, hashes: Column, kept: Column) -> Column:
        fields = {
            "n_words": F.size(hashes),
            "word_chars": F.length(F.replace(even, F.lit(" "))),
            "n_symbols": F.length(even) - F.length(without(even, SYMBOLS)),
            "n_distinct_words": F.size(F.array_distinct(hashes)),
            "n_lines": F.size(kept),
            "n_dup_lines": F.size(kept) - F.size(F.array_distinct(kept)),
            "n_repeat_words": bind(_window_hashes(hashes), _repeated_words),
        }
        return F.struct(*[value.cast("bigint").alias(name) for name, value in fields.items()])

    def hashed(even: Column) -> Column:
        cut = F.array_remove(F.split(even, " "), "")
        return F.transform(cut, lambda word: F.xxhash64(word))

    return bind(
        spaced(text),
        lambda even: bind(
            hashed(even), lambda hashes: bind(lines, lambda kept: counts(even, hashes, kept))
        ),
    )


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``measures``, worked out once per row whatever follows uses it."""
    return docs.select("*", F.inline(F.array(F.struct(measure(F.col("text")).alias("measures")))))


def fails_basics(measures: Column, min_words: int = 10, max_repeated: float = 0.2) -> Column:
    """Too short, or too much of it repeated."""
    return (measures["n_words"] < min_words) | (
        100 * measures["n_repeat_words"] > round(100 * max_repeated) * measures["n_words"]
    )


def labelled_traits(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """Traits and ``bad`` of at most ``rows`` labelled documents, picked by a hash of the id.

    Documents that the basic rules reject anyway are left out.
    """
    picked = (
        labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", (F.col("quality") == 0).alias("bad"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "bad")
        .limit(rows)
    )
    measured = with_measures(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"))
    return save(
        measured.filter(~fails_basics(F.col("measures"))).select(
            "bad",
            (F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(3)) == 0).alias("prune"),
            *[trait(F.col("measures")).alias(name) for name, trait in TRAITS.items()],
        ),
        "labelled-traits",
    )


def learn_rules(
    labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3, precision: float = 0.9,
    min_rows: int = 3, bins: int = 40,
) -> list[Rule]:
    """An ordered list of rules that pick out bad documents.

    ``labelled`` has ``bad``, ``prune`` (which part a row is in) and the
    traits, and no more rows than ``labelled_traits`` takes. Each trait is
    cut at up to ``bins`` quantiles of the bad and of the good rows, and the
    driver searches the counts of the resulting cells. A rule must reach
    ``precision`` on both parts and cover ``min_rows`` bad rows.
    """
    steps = [i / bins for i in range(bins + 1)]
    quantiles = labelled.groupBy("bad").agg(
        *[F.percentile_approx(name, steps, 10_000).alias(name) for name in TRAITS]
    )
    bounds = {name: set() for name in TRAITS}
    for row in quantiles.collect():
        for name in TRAITS:
            bounds[name].update(row[name] or [])
    # Halfway between neighbours, so that a rule keeps its distance from the rows it spares.
    bounds = {
        name: sorted({(a + b) / 2 for a, b in pairwise(sorted(found))}) for name, found in bounds.items()
    }
    cell = [_bounds_below(F.col(name), found).alias(name) for name, found in bounds.items()]
    cells = labelled.select("bad", "prune", *cell).groupBy("bad", "prune", *TRAITS).count().collect()
    grow = [row for row in cells if not row["prune"]]
    prune = [row for row in cells if row["prune"]]

    rules: list[Rule] = []
    while len(rules) < max_rules:
        rule = _pruned(_grown(grow, bounds, max_conditions), prune, bounds)
        if not rule:
            break
        good, bad = _covered(rule, grow, bounds)
        held_good, held_bad = _covered(rule, prune, bounds)
        if bad < min_rows or bad < precision * (good + bad) or held_bad < precision * (held_good + held_bad):
            break
        rules.append(rule)
        grow = [row for row in grow if not _holds(rule, row, bounds)]
        prune = [row for row in prune if not _holds(rule, row, bounds)]
    return rules


def _bounds_below(value: Column, bounds: list[float]) -> Column:
    return F.size(F.filter(F.lit(bounds or [0.0]), lambda bound: bound < value))


def _holds(rule: Rule, row, bounds: dict[str, list[float]]) -> bool:
    # A cell's number is how many bounds lie below the trait, so "above bounds[i]" is "number > i".
    return all(
        (row[c.trait] > bounds[c.trait].index(c.bound)) == c.above for c in rule
    )


def _covered(rule: Rule, rows: list, bounds: dict[str, list[float]]) -> tuple[int, int]:
    found = [0, 0]
    for row in rows:
        if _holds(rule, row, bounds):
            found[row["bad"]] += row["count"]
    return found[0], found[1]


def _grown(rows: list, bounds: dict[str, list[float]], max_conditions: int) -> Rule:
    """Add the condition with the highest information gain until no good row is covered."""
    rule: Rule = ()
    while len(rule) < max_conditions:
        bad = sum(row["count"] for row in rows if row["bad"])
        total = sum(row["count"] for row in rows)
        if not bad or bad == total:
            break
        best, gain = None, 1e-9
        for name, found in bounds.items():
            per_cell = defaultdict(lambda: [0, 0])
            for row in rows:
                per_cell[row[name]][row["bad"]] += row["count"]
            below = [0, 0]
            for i, bound in enumerate(found):
                below = [below[0] + per_cell[i][0], below[1] + per_cell[i][1]]
                for above in (False, True):
                    p = bad - below[1] if above else below[1]
                    n = total - bad - below[0] if above else below[0]
                    if p and (won := p * (math.log2(p / (p + n)) - math.log2(bad / total))) > gain:
                        best, gain = Condition(name, above, bound), won
        if best is None:
            break
        rule += (best,)
        rows = [row for row in rows if _holds((best,), row, bounds)]
    return rule


def _pruned(rule: Rule, rows: list, bounds: dict[str, list[float]]) -> Rule:
    """The leading conditions that do best on rows the rule was not grown on."""

    def worth(size: int) -> float:
        good, bad = _covered(rule[:size], rows, bounds)
        return (bad - good) / (bad + good) if bad + good else -1.0

    return rule[: max(range(1, len(rule) + 1), key=lambda size: (worth(size), -size))] if rule else rule


def rejected(measures: Column, rules: list[Rule]) -> Column:
    """Number of the first rule that holds (1, 2, ...); null if none does."""
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        holds = F.lit(True)
        for c in rule:
            value = TRAITS[c.trait](measures)
            holds &= value > c.bound if c.above else value <= c.bound
        verdict = F.when(holds, F.lit(number)).otherwise(verdict)
    return verdict


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``docs`` with ``measures``, ``base_failed``, ``rule`` and ``kept``."""
    judged = with_measures(docs).withColumns(
        {"base_failed": fails_basics(F.col("measures")), "rule": rejected(F.col("measures"), rules)}
    )
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
