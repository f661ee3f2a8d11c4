"""Personal data in texts, and the words that give it away.

Patterns with checks find email and IP addresses, card and phone numbers
(the protected entities). A word can reveal an entity without being one:
if it hardly occurs without it, masking the entity alone is not enough. How
much a word discloses is measured over the whole corpus, as the pointwise
mutual information of word and entity, as a share of the information that
the entity itself carries: 1 means that the word tells exactly who is meant.
Words and entities meet anywhere in a document. Most entities are too rare to
say anything about words, so they also count together with others of their
class: the same mail domain, network, card issuer or number block, and the
same kind. Words that disclose at least ``generalise`` of an entity or class
are replaced by a placeholder wherever they stand in its documents, those at
``remove`` or more are taken out.

Edge cases: null and empty texts hold nothing; entities and classes in fewer
than ``least_docs`` documents, or in all, say nothing about words; nor do
words that meet a class no more often than some word would by chance; equal
texts give equal spans; other columns are passed on.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.storage import broadcast_if_small, save
from logtally.llm.text import bind

_LOCAL = "[A-Za-z0-9._%+-]"
#: A match can only begin where the one before ended or where a run begins; saying so keeps long runs linear.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a pattern to be worth trying.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
KINDS = (*PATTERNS, "term", "hint")
#: What words consist of; marks belong to the letter before them.
_LETTER = r"\p{L}\p{M}"

_SPANS = "array<struct<kind:string,start:bigint,end:bigint,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = _digits(value)

    def worth(place: Column) -> Column:
        digit = F.substr(digits, -place, F.lit(1)).cast("int")
        twice = digit * 2
        return F.when(place % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)

    places = F.transform(F.sequence(F.lit(1), F.length(digits)), worth)
    return F.aggregate(places, F.lit(0), lambda total, digit: total + digit) % 10 == 0


CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.forall(
        F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False))
    ),
    "card": _luhn,
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
}


#: An entity in one way of writing, and the wider class it belongs to.
CLASSES: dict[str, Callable[[Column], tuple[Column, Column]]] = {
    "email": lambda value: (F.lower(value), F.substring_index(F.lower(value), "@", -1)),
    "ip": lambda value: (value, F.substring_index(value, ".", 3)),
    "card": lambda value: (_digits(value), F.left(_digits(value), F.lit(6))),
    "phone": lambda value: (_digits(value), F.left(_digits(value), F.length(_digits(value)) - 4)),
}


def _matches(text: Column, pattern: Column, kind: Callable[[Column], Column]) -> Column:
    """Places and values of one pattern: what lies between matches tells where they are."""
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap).cast("bigint"))
    values = F.regexp_extract_all(text, pattern, F.lit(0))
    steps = F.zip_with(
        F.slice(gaps, 1, F.size(values)), values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value"))
    )

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + F.length(step["value"])
        span = F.struct(
            kind(step["value"]).alias("kind"), start.alias("start"), end.alias("end"), step["value"].alias("value")
        )
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).cast(_SPANS).alias("found"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(_SPANS).alias("found"))
    return F.aggregate(steps, start, add, lambda state: state["found"])


def _entities_of(text: Column, kind: str) -> Column:
    found = _matches(text, F.lit(PATTERNS[kind]), lambda value: F.lit(kind))
    return F.filter(found, lambda span: CHECKS[kind](span["value"]))


def entities(text: Column) -> Column:
    """Spans (``kind, start, end, value``) of all patterns in a text."""
    whole = F.coalesce(text, F.lit(""))
    none = F.array().cast(_SPANS)
    return F.concat(
        *[
            F.when(whole.contains(HINTS[kind]) & whole.rlike(PATTERNS[kind]), _entities_of(whole, kind)).otherwise(none)
            for kind in PATTERNS
        ]
    )


def _overlaid(text: Column, spans: Column, put: Callable[[Column], Column]) -> Column:
    """``text`` with ``put(span)`` in the place of each span; of overlapping ones the first counts."""
    ordered = F.array_sort(spans, lambda a, b: F.when(a["start"] == b["start"], b["end"] - a["end"]).otherwise(a["start"] - b["start"]).cast("int"))

    def mask(state: Column, span: Column) -> Column:
        before = F.substr(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        return F.when(span["start"] < state["at"], state).otherwise(
            F.struct(span["end"].alias("at"), F.concat(state["out"], before, put(span)).alias("out"))
        )

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))
    return F.aggregate(
        ordered, start, mask,
        lambda state: F.concat(state["out"], F.substr(text, (state["at"] + 1).cast("int"), F.length(text))),
    )


def _terms(text: Column) -> Column:
    return F.filter(F.array_distinct(F.split(F.lower(text), f"[^{_LETTER}]+")), lambda term: F.length(term) >= 4)


def _classes(spans: Column) -> Column:
    """What the entities of a document are known by: themselves, their wider class and their kind."""

    def names(span: Column) -> Column:
        kind, found = span["kind"], F.lit(None)
        for name, classes in CLASSES.items():
            known = [F.concat_ws(" ", kind, F.lit(level), value) for level, value in zip("=<", classes(span["value"]))]
            found = F.when(kind == name, F.array(kind, *known)).otherwise(found)
        return found

    return F.array_distinct(F.flatten(F.transform(spans, names)))


def _located(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``entities`` and, where there are any, the text ``outside`` and terms only ``inside`` them.

    Blanks stand for the entities in ``outside``, so places in it are those in the text.
    """
    text = F.col("text")

    def describe(spans: Column) -> Column:
        blank = _overlaid(text, spans, lambda span: F.repeat(F.lit(" "), (span["end"] - span["start"]).cast("int")))
        return F.struct(spans.alias("entities"), F.when(F.size(spans) > 0, blank).alias("outside"))

    found = docs.select("doc_id", "text", F.inline(F.array(bind(entities(text), describe))))
    inside = F.when(F.col("outside").isNotNull(), F.array_except(_terms(text), _terms(F.col("outside"))))
    return save(found.select("doc_id", "entities", "outside", inside.alias("inside")), "entities")


def revealing_terms(
    docs: DataFrame, located: DataFrame, generalise: float = 0.9, remove: float = 0.99, least_docs: int = 3
) -> DataFrame:
    """``doc_id``, the ``revealing`` terms of each document and those of them to ``remove``.

    ``located`` has the ``entities`` of each document and its text ``outside`` them.
    """
    total = located.count()
    holders = located.filter("outside is not null")
    classes = holders.select(F.explode(_classes(F.col("entities"))).alias("class"))
    of_class = save(
        classes.groupBy("class").agg(F.count(F.lit(1)).alias("with_class"))
        .filter(F.col("with_class").between(least_docs, total - 1)),
        "entity-classes",
    )
    # Terms in entities are no terms of the text, so what all texts count too much is taken off.
    of_term = save(
        docs.select(F.explode(_terms(F.col("text"))).alias("term"), F.lit(1).alias("n"))
        .union(holders.select(F.explode("inside"), F.lit(-1)))
        .groupBy("term").agg(F.sum("n").alias("with_term")).filter(F.col("with_term") >= least_docs),
        "terms",
    )
    met = (
        holders.select("doc_id", "outside", F.explode(_classes(F.col("entities"))).alias("class"))
        .join(broadcast_if_small(of_class), "class")
        .select("doc_id", "class", "with_class", F.explode(_terms(F.col("outside"))).alias("term"))
    )
    together = met.groupBy("class", "with_class", "term").agg(F.count(F.lit(1)).alias("both")).filter(
        F.col("both") >= least_docs
    )
    both, with_term, with_class = F.col("both"), F.col("with_term"), F.col("with_class")
    disclosure = F.log2(total * both / (with_term * with_class)) / F.log2(total / with_class)
    # Bits by which the meetings exceed chance (Chernoff's bound): enough that no term of all would get there.
    apart = with_term - both
    surprise = both * F.log2(total * both / (with_term * with_class)) + F.when(
        apart > 0, apart * F.log2(total * apart / (with_term * (total - with_class)))
    ).otherwise(0)
    revealing = save(
        together.join(of_term, "term")
        .filter((disclosure >= generalise) & (surprise >= F.lit(math.log2(max(1, of_term.count())))))
        .select("class", "term", (disclosure >= remove).alias("tells")),
        "revealing-terms",
    )
    return save(
        met.join(broadcast_if_small(revealing), ["class", "term"]).groupBy("doc_id").agg(
            F.collect_set("term").alias("revealing"), F.collect_set(F.when(F.col("tells"), F.col("term"))).alias("remove")
        ),
        "revealed-documents",
    )


def _marked(text: Column, revealing: Column, remove: Column) -> Column:
    """Spans of every occurrence of the revealing terms in a text."""
    spellings = F.filter(
        F.array_distinct(F.split(text, f"[^{_LETTER}]+")), lambda word: F.array_contains(revealing, F.lower(word))
    )
    pattern = F.concat(F.lit(f"(?<![{_LETTER}])(?:"), F.array_join(spellings, "|"), F.lit(f")(?![{_LETTER}])"))
    return _matches(
        text, pattern, lambda word: F.when(F.array_contains(remove, F.lower(word)), "term").otherwise("hint")
    )


def find(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``entities`` and ``terms`` of every document of ``docs`` (``doc_id, text``)."""
    located = _located(docs)
    marked = F.when(F.col("revealing").isNotNull(), _marked(F.col("outside"), F.col("revealing"), F.col("remove")))
    return located.join(revealing_terms(docs, located), "doc_id", "left").select(
        "doc_id", "entities", F.coalesce(marked, F.array().cast(_SPANS)).alias("terms")
    )


def sanitise(text: Column, spans: Column) -> Column:
    """``text`` with entities and hints replaced by their kind and revealing terms taken out."""
    return _overlaid(
        text, spans,
        lambda span: F.when(span["kind"] == "term", "").otherwise(F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))),
    )
