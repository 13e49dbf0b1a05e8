"""URL rules against plain Python that tests every rule on every address. All addresses are made up."""

import re
from collections import Counter

import pytest

from innledger.llm.urls import SITE_RULES, judge_urls, rule_index, rule_table, url_report

URLS = [
    "http://example.net/en/1", "https://A.Example.NET/en/1?x#y", "https://a.example.net/EN/1", "http://example.net/english",
    "http://net", "http://net/", "http://x.net?q=/en/", "http://notnet/", "http://x.internet/a", "http://example.com/de/#", "http://www.example.com/de",
    "http://example.org/fr/", "http://org/fr/a/b", "http://org.fr/", "ftp://h:80/p://q", "no scheme", "", None, "://", "http:///path", "http://É.net/é\nx",
    "http://cheap-pills.example.com/en/", "http://shop.example.com/pills/", "http://spam_farm.example.com/", "http://x.net/en/" + "long/" * 20_000,
]


def fits(rule: str, host: str, path: str) -> bool:
    site, _, begin = rule.partition("/")
    return (host == site or host.endswith("." + site)) and path.startswith("/" + begin)


def split(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), re.match(r"[^?#]*", rest[len(host) :])[0]


def test_longest_site_rule_decides(spark):
    pages = spark.createDataFrame([*enumerate(URLS), *enumerate(URLS[:9])], "page_id int, url string")
    expected = []
    for i, url in [*enumerate(URLS), *enumerate(URLS[:9])]:
        host, path = split(url)
        expected.append((i, host, path, max((r for r in SITE_RULES if fits(r, host, path)), key=len, default=None)))
    rows = url_report(spark, pages).collect()
    assert Counter((r.page_id, r.host, r.path, r.rule) for r in rows) == Counter(expected)
    assert all(r.verdict == SITE_RULES[r.rule] for r in rows if r.rule)
    # A word rule looks at whole words of the host only.
    assert {URLS[r.page_id] for r in rows if r.word_rule} == {"http://cheap-pills.example.com/en/"}
    assert {r.verdict for r in rows if r.rule is None and r.word_rule is None} == {"allow"}


@pytest.mark.parametrize("rule, hits", [
    ("example.net", [0, 1, 2, 3]), ("example.net/en", [0, 1, 3]), ("*/en/", [0, 1, 21]), ("*^en^", []), ("*/*^en^", [0, 1, 21]), ("*^farm", []), ("*^spam*m.", [23]), ("EXAMPLE.net/en/", [0, 1]),
    (r"a.b\E/", []), ("*", [i for i, u in enumerate(URLS[:24]) if any(split(u))]), ("", []),
])
def test_rule_syntax(spark, rule, hits):
    """Rules without a whole word are tested on every address."""
    pages = spark.createDataFrame([*enumerate(URLS[:24])], "page_id int, url string").filter("url is null or url not like 'http://x.net?%'")
    found = judge_urls(spark, pages, rule_table(spark, {rule: "block"}))
    hits = [i for i in hits if not (URLS[i] or "").startswith("http://x.net?")]
    assert sorted(r.page_id for r in found.filter("verdict = 'block'").collect()) == hits


def test_rules_are_filed_under_their_rarest_word(spark):
    words = spark.createDataFrame([("net",)] * 3 + [("example",)] * 2 + [("en",)] * 4, "word string")
    index = rule_index(rule_table(spark, {"example.net/en/": "allow", "net/": "block", "*part": "block"}), words)
    assert {r.rule: r.word for r in index.collect()} == {"example.net/en/": "example", "net/": "net", "*part": ""}


def test_clashing_columns_and_empty_tables(spark):
    pages = spark.createDataFrame([("http://net/", "old", "old", 7)], "url string, host string, verdict string, word int")
    rules = rule_table(spark, SITE_RULES)
    row = judge_urls(spark, pages, rules).first()
    assert (row.host, row.verdict, row.word, row.rule) == ("net", "block", 7, "net/")
    assert judge_urls(spark, pages.limit(0), rules).count() == 0
    assert judge_urls(spark, pages, rules.limit(0)).first().verdict == "allow"
