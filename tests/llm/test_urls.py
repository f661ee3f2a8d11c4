"""URL verdicts: plain Python as reference, and what the model learns from shared words."""

from __future__ import annotations

import math
import re
from collections import Counter

from logtally.llm import queries, url_filter

SCHEMA = "page_id long, url string, html string, shape string, odds string, word string"

# Made-up addresses.
URLS = [
    None, "", "no scheme", "http://", "http:///casino/1", "HTTP://WWW.Free-Casino.example.com/Win/12?x=1#y",
    "http://freebets.example.org/win/3", "http://freewin.example.org/win/4", "http://garden.example.org/en/5",
    "http://garden.example.org/en/5", "http://gardenwin.example.org/es/é٣", "http://a.net/", "http://b.example.net/en/x",
    "http://example.com/de/", "http://notexample.com/de/", "http://x.org/fr/1", "http://x.org/fr", "ftp://" + "ab" * 2000 + ".org/" + "c/" * 500,
] + [f"http://{name}.example.org/en/{i}" for i, name in enumerate(["meadow", "garden", "meadowgarden", "river"] * 5)]


def _pages(spark, urls):
    html = "<p class='casino'>free casino win bets garden meadow river free win garden</p>"
    return spark.createDataFrame([(i, url, html if i % 3 else None, "s", "o", "w") for i, url in enumerate(urls)], SCHEMA)


def _expected(urls, htmls, unwanted=url_filter.UNWANTED):
    """Whether naive Bayes blocks each URL, computed on plain lists."""
    places = [re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "") for url in urls]
    hosts = [place.group(1).lower() if place else "" for place in places]
    paths = [place.group(2) if place else "" for place in places]
    counts = Counter()
    for host, html in zip(hosts, htmls):
        text = re.sub(r"<[^>]*>", " ", html or "").lower()
        text += " " + " ".join(part for part in host.split(".") if "-" in part)
        counts.update(word for word in re.findall("[a-z]+", text) if len(word) <= url_filter.LONGEST_WORD)
    total = sum(counts.values()) + 1
    tokens = [
        [w for part in re.findall("[a-z]+", host.rpartition(".")[0]) for w in url_filter.segment(part, counts, total)]
        + ["/" + re.sub(r"\d+", "0", word) for word in re.findall(r"\w+", path.lower())]
        for host, path in zip(hosts, paths)
    ]
    sides = [not unwanted.isdisjoint(found) for found in tokens]
    good, bad = Counter(), Counter()
    for side, found in zip(sides, tokens):
        (bad if side else good).update(found)
    size = len(good | bad)
    odds = lambda t: math.log((bad[t] + 1) / (bad.total() + size)) - math.log((good[t] + 1) / (good.total() + size))
    prior = math.log(sum(sides) / (len(sides) - sum(sides) + 1))
    return [bool(found) and prior + sum(map(odds, found)) > 0 for found in tokens]


def test_verdicts_equal_a_plain_model_and_other_columns_stay(spark):
    pages = _pages(spark, URLS)
    found = url_filter.judge(pages, {}).orderBy("page_id").collect()
    assert [row.verdict == "block" for row in found] == _expected(URLS, [row.html for row in found])
    assert {(row["shape"], row.word) for row in found} == {("s", "w")} and len(found) == len(URLS)
    assert url_filter.judge(pages.limit(0), {"net/": "block"}).count() == 0
    nothing = url_filter.judge(pages, {}, frozenset(["absent"]))
    assert {row.verdict for row in nothing.collect()} == {"allow"}


def test_hosts_are_blocked_through_words_they_share_with_unwanted_ones(spark):
    subjects = "casino bets pills spam adult ads viagra loans".split()
    urls = [f"http://{a}{b}.example.org/" for a in ("free", "best") for b in subjects]
    urls += [f"http://{a}{b}.example.org/" for a in ("green", "quiet") for b in ("garden", "river", "meadow", "casinos")] * 4
    html = " ".join(["free best green quiet garden river meadow casinos", *subjects] * 9)
    pages = spark.createDataFrame([(i, url, html) for i, url in enumerate(urls)], "page_id long, url string, html string")
    for left_out in ("casino", "loans"):
        judged = url_filter.judge(pages, {}, url_filter.UNWANTED - {left_out})
        blocked = {row.url for row in judged.filter("verdict = 'block'").collect()}
        assert blocked == set(urls[:16])


def test_registered_rules_decide_listed_urls(spark, workdir):
    _pages(spark, URLS).write.parquet(f"{workdir}/pages.parquet")
    found = {row.page_id: row for row in queries.url_verdicts(spark, workdir).collect()}
    assert len(found) == len(URLS)
    rules = {URLS[i]: (found[i].rule, found[i].verdict) for i in range(11, 17)}
    assert rules == {
        "http://a.net/": ("net/", "block"),
        "http://b.example.net/en/x": ("example.net/en/", "allow"),
        "http://example.com/de/": ("example.com/de/", "block"),
        "http://notexample.com/de/": (None, found[14].verdict),
        "http://x.org/fr/1": ("org/fr/", "allow"),
        "http://x.org/fr": (None, found[16].verdict),
    }
