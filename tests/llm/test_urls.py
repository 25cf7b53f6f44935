"""URL rules against a search through all of them."""

from __future__ import annotations

import random
import re

import pytest

from aisle.llm import urls

SITES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("a-b.test/", "block"), ("a-b.test/", "allow")]
PATTERNS = [("^ads^", "block"), ("/tag/*/page", "block"), ("^ads^keep^", "allow"), ("ünï^", "block"), ("*", "allow"), ("shop*cart", "block")]
URLS = [
    "http://example.org/es/1?x=http://other.com/fr/", "https://www.Example.ORG/en/12#top", "http://notexample.org/en/1",
    "http://example.org", "http://example.org?en/1", "http://b.org/ADS/x", "http://b.test/ADS/x", "http://ads-keep.test/",
    "http://ads-keepsake.test/", "http://x.test/tag/1/2/pages", "http://a-b.test/x", "http://xa-b.test/x", "http://u:p@a.test:80/ünï-code",
    "no scheme/ads/", "", None, None, "://", "http:///ads", "http://x.test/shop/my\ncart", "http://x.test/ＡDS/ads", "http://t.test/" + "a/" * 5000,
]


def _verdict(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for rule, verdict in SITES:
        site, slash, start = rule.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith(slash + start):
            fits.append((True, len(rule), verdict, rule))
    for rule, verdict in PATTERNS:
        text = "".join({"*": ".*", "^": "(^|$|[^0-9A-Za-z])"}.get(c) or re.escape(c) for c in rule)
        if re.search(text, host + path, re.DOTALL | re.IGNORECASE | re.ASCII):
            fits.append((False, len(rule), verdict, rule))
    site, _, verdict, rule = max(fits, default=(False, 0, "allow", None))
    return host, path, rule if site else None, verdict


def test_verdicts_match_a_search_through_all_rules(spark):
    rng = random.Random(1)
    words = ["ads", "keep", "example.org", "es", "en", "1", "tag", "page", "shop", "cart", "b"]
    made = ["http://" + "".join(rng.choice(words) + rng.choice("/.-?") for _ in range(6)) for _ in range(300)]
    table = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS + made)], "id long, url string, `Host` string")
    out = urls.judge_urls(table, SITES, PATTERNS)
    assert out.columns == ["id", "url", "host", "path", "rule", "verdict"]
    rows = {r["id"]: r for r in out.collect()}
    assert len(rows) == len(URLS + made)
    for i, url in enumerate(URLS + made):
        assert tuple(rows[i])[2:] == _verdict(url), url


@pytest.mark.parametrize(
    ("rule", "site", "tokens"),
    [
        ("example.org/en/1", True, ["en", "example", "org"]),
        ("org/", True, ["org"]),
        ("^Ads^", False, ["ads"]),
        ("ads", False, []),
        ("^shop*cart^1^", False, ["1"]),
    ],
)
def test_whole_tokens(rule, site, tokens):
    assert urls.whole_tokens(rule, site) == tokens


def test_a_rule_without_use_and_no_rows(spark):
    table = spark.createDataFrame([("http://a.test/x",)] * 3, "url string")
    assert [r["verdict"] for r in urls.judge_urls(table, [("b.test/", "block")], []).collect()] == ["allow"] * 3
    assert urls.judge_urls(table.limit(0), SITES, PATTERNS).collect() == []
    with pytest.raises(ValueError):
        urls.judge_urls(table, [("b.test", "block")])
