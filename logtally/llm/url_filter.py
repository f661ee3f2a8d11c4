"""Which URLs to keep: listed rules, and naive Bayes over the words of host and path.

Host names run words together. Each part of a host is cut into the words
that make it likeliest under unigram frequencies (Viterbi), which are counted
over the pages' own text and over the hyphenated parts of host names. A
multinomial naive Bayes model over these words and the path's tokens then
says what unlisted URLs are. It learns from URLs that have a word of a given
list of unwanted subjects, set against all others; words that such URLs share
then tell on others that have none of the listed ones. All counts stay in
tables, so rare words weigh the same however large the corpus is.

Edge cases: a null URL, or one without ``://``, has an empty host and path,
no token, and is allowed; repeated URLs count each time; with no unwanted
URL to learn from every unlisted one is allowed; an empty table stays empty.
Hosts may be of any length: the work grows with it in proportion.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.storage import broadcast_if_small, save
from logtally.llm.text import lower_ascii

LONGEST_WORD = 20
UNWANTED = frozenset("casino bets betting pills spam adult xxx porn ads viagra loans".split())


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule (``host/path``) for this host or one above it; null if none."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule), rule)):
        name, slash, rest = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + name) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def word_frequencies(pages: DataFrame) -> DataFrame:
    """``word, n`` of all words in the pages' text and in hyphenated host parts."""
    visible = F.regexp_replace(F.coalesce("html", F.lit("")), r"<[^>]*>", " ")
    cut = lambda text: F.split(F.lower(text), "[^a-z]+")
    hosts = F.filter(F.split(host_of(F.col("url")), r"\."), lambda part: part.contains("-"))
    every = F.concat(cut(visible), F.flatten(F.transform(hosts, cut)))
    words = pages.select(F.explode(every).alias("word")).filter(F.length("word").between(1, LONGEST_WORD))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def segment(name: str, frequencies: dict[str, int], total: int) -> list[str]:
    """The likeliest cut of ``name`` into words; unknown ones get less likely with length."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            count = frequencies.get(name[start:end])
            cost = math.log(count / total) if count else -math.log(total) - 3.0 * (end - start)
            options.append((best[start][0] + cost, start))
        best.append(max(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def _pieces(host: Column) -> Column:
    """All different runs of up to ``LONGEST_WORD`` letters in a host."""
    starts = F.sequence(F.lit(1), F.length(host))
    sizes = F.sequence(F.lit(1), F.lit(LONGEST_WORD))
    found = F.flatten(F.transform(starts, lambda start: F.transform(sizes, lambda size: F.substr(host, start, size))))
    return F.filter(F.array_distinct(found), lambda piece: piece.rlike(r"^[a-z]+\z"))


def host_words(hosts: DataFrame, frequencies: DataFrame) -> DataFrame:
    """``host, words``: the words of each different host, its last part left out.

    Each host meets the counts of the words it may hold, so no table of
    counts travels to the workers whole.
    """
    total = frequencies.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] + 1
    named = hosts.select("host").distinct()
    known = (
        named.select("host", F.explode(_pieces(F.col("host"))).alias("word"))
        .join(frequencies, "word").groupBy("host")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("known"))
    )

    @F.pandas_udf("array<string>")
    def cut(names: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([
            [
                word
                for part in re.findall(r"[a-z]+", name.rpartition(".")[0])
                for word in segment(part, dict(found or {}), total)
            ]
            for name, found in zip(names, counts)
        ])

    return named.join(known, "host", "left").select("host", cut("host", "known").alias("words"))


def path_tokens(path: Column) -> Column:
    """The words of a path, marked with a slash; every number becomes ``0``."""
    words = F.regexp_extract_all(F.lower(path), F.lit(r"[\p{L}\p{N}_]+"), F.lit(0))
    return F.transform(words, lambda word: F.concat(F.lit("/"), F.regexp_replace(word, r"\p{N}+", "0")))


def token_odds(urls: DataFrame, unwanted: frozenset[str] = UNWANTED) -> tuple[DataFrame, float]:
    """Log odds of unwanted for each token (``token, odds``) and at the outset.

    ``urls`` has ``tokens`` and how many URLs have them, ``n``.
    """
    bad = F.when(F.arrays_overlap("tokens", F.array(*[F.lit(word) for word in sorted(unwanted)])), F.col("n")).otherwise(0)
    labelled = urls.select("tokens", "n", bad.alias("bad"))
    counts = save(
        labelled.select(F.explode("tokens").alias("token"), "n", "bad").groupBy("token")
        .agg(F.sum("bad").alias("bad"), F.sum(F.col("n") - F.col("bad")).alias("good")),
        "url-tokens",
    )
    bad_urls, n_urls = labelled.agg(F.sum("bad"), F.sum("n")).first()
    if not bad_urls:
        return counts.select("token", F.lit(0.0).alias("odds")), -math.inf
    all_bad, all_good, n_tokens = counts.agg(F.sum("bad"), F.sum("good"), F.count(F.lit(1))).first()
    odds = F.log((F.col("bad") + 1) / (all_bad + n_tokens)) - F.log((F.col("good") + 1) / (all_good + n_tokens))
    return counts.select("token", odds.alias("odds")), math.log(bad_urls / (n_urls - bad_urls + 1))


def judge(pages: DataFrame, rules: dict[str, str], unwanted: frozenset[str] = UNWANTED) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``odds`` and ``verdict``.

    ``rules`` maps ``host/path`` to ``block`` or ``allow``. Columns of ``pages``
    with one of these names are replaced. URLs of one host whose paths have the
    same tokens are judged once.
    """
    added = ("host", "path", "rule", "odds", "verdict")
    located = pages.select(
        *[name for name in pages.columns if name not in added],
        host_of(F.col("url")).alias("host"),
        path_of(F.col("url")).alias("path"),
    )
    kinds = save(
        located.groupBy("host", path_tokens(F.col("path")).alias("shape")).agg(F.count(F.lit(1)).alias("n")), "url-kinds"
    )
    words = save(host_words(kinds, save(word_frequencies(pages), "url-words")), "url-hosts")
    urls = save(
        kinds.join(broadcast_if_small(words), "host")
        .select("host", "shape", "n", F.concat("words", "shape").alias("tokens")),
        "url-tokens-of-kinds",
    )
    odds, prior = token_odds(urls, unwanted)
    judged = save(
        urls.select("host", "shape", F.explode("tokens").alias("token")).join(odds, "token")
        .groupBy("host", "shape").agg((F.sum("odds") + F.lit(prior)).alias("odds")),
        "url-odds",
    )
    judged = broadcast_if_small(judged)
    same = (located["host"] == judged["host"]) & (path_tokens(located["path"]) == judged["shape"])
    rule = matching_rule(F.col("host"), F.col("path"), list(rules)).alias("rule")
    listed = F.lit(None).cast("string")
    for name, verdict in rules.items():
        listed = F.when(F.col("rule") == name, F.lit(verdict)).otherwise(listed)
    learned = F.when(F.col("odds") > 0, F.lit("block")).otherwise(F.lit("allow"))
    return (
        located.join(judged, same, "left").select(*[located[name] for name in located.columns], judged["odds"])
        .select("*", rule).withColumn("verdict", F.coalesce(listed, learned))
    )
