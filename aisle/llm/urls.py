"""URL filters: lists of rules that allow or block pages by host, path and words in the address.

A site rule such as ``example.org/en/`` fits its host with all subdomains, and
the paths that start as its own.  A pattern rule such as ``^casino^`` fits
anywhere in host and path, in any case: ``*`` stands for any text, ``^`` for one
character other than an ASCII letter or digit, or for an end of the address.  The longest
site rule that fits decides; a URL that no site rule fits is judged by the
longest pattern, and allowed if there is none.

Long lists are not tried one by one.  Every rule is filed under the rarest of
the whole tokens (ASCII letters and digits) that an address must have to fit,
counted over all URLs.  The tokens of a URL fetch its few candidates, and only
those run their regular expressions.  A rule without a whole token is filed
under the empty token, which every URL has.

Defined cases: a null URL, or one without ``://``, has an empty host and path,
which no site rule fits; of rules with equal text, a blocking one wins; repeated
rows are judged each; an empty table gives an empty result; columns named
``host``, ``path``, ``rule`` or ``verdict`` are replaced.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.functions.sizing import broadcast_if_small
from aisle.llm.tables import KEY, saved

ALLOW, BLOCK = "allow", "block"
_TOKEN = re.compile(r"[0-9A-Za-z]+")
_RULE_TYPE = "array<struct<place:int,rule:string,verdict:string,site:boolean,regex:string,tokens:array<string>>>"
_UPPER, _LOWER = string.ascii_uppercase, string.ascii_lowercase

# Words that mark advertising, tracking, gambling, adult and spam pages.
UNWANTED_WORDS = (
    *("ad", "ads", "adserver", "adult", "bet", "betting", "casino", "escort", "gambling", "jackpot", "payday"),
    *("pharma", "pills", "poker", "porn", "replica", "sex", "slots", "spam", "tracker", "viagra", "warez", "xxx"),
)
UNWANTED = tuple((f"^{word}^", BLOCK) for word in UNWANTED_WORDS)


def site_regex(site: str) -> str:
    """The regular expression of a site rule, for a host followed by its path."""
    host, _, path = site.partition("/")
    return rf"(?s)^(?:[^/]*\.)?{_quoted(host.lower())}/{_quoted(path)}"


def pattern_regex(pattern: str) -> str:
    """The regular expression of a pattern rule."""
    signs = {"*": ".*", "^": "(?:^|$|[^0-9A-Za-z])"}
    return "(?is)" + "".join(signs.get(part) or _quoted(part) for part in re.split(r"([*^])", pattern) if part)


def _quoted(text: str) -> str:
    return re.sub(r"([\x00-/:-@\[-`{-\x7f])", r"\\\1", text)


def whole_tokens(rule: str, site: bool) -> list[str]:
    """The tokens that any address has if the rule fits it: those that the rule bounds on both sides."""
    found = []
    if site:
        host, _, path = rule.partition("/")
        rule = f"^{host.lower()}/{path}"
    for token in _TOKEN.finditer(rule):
        before, after = rule[: token.start()][-1:], rule[token.end() :][:1]
        if before not in ("", "*") and after not in ("", "*"):
            found.append(token[0].lower())
    return sorted(set(found))


def _rule_table(spark: SparkSession, sites: Iterable[tuple[str, str]], patterns: Iterable[tuple[str, str]]) -> DataFrame:
    """One row per rule, each text once; where several fit, the one with the greatest ``place`` decides."""
    chosen: dict[tuple[str, bool], str] = {}
    for site, rules in ((True, sites), (False, patterns)):
        for rule, verdict in rules:
            if verdict not in (ALLOW, BLOCK) or (site and "/" not in rule):
                raise ValueError(f"not a rule: {rule!r}, {verdict!r}")
            chosen[rule, site] = max(verdict, chosen.get((rule, site), ""))
    order = sorted(chosen, key=lambda c: (c[1], len(c[0]), chosen[c], c[0]))
    rows = [
        {
            "place": place,
            "rule": rule,
            "verdict": chosen[rule, site],
            "site": site,
            "regex": site_regex(rule) if site else pattern_regex(rule),
            "tokens": whole_tokens(rule, site),
        }
        for place, (rule, site) in enumerate(order)
    ]
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), _RULE_TYPE)))


def host_of(url: Column) -> Column:
    """The host of a URL, A to Z lower-cased, with any user name and port; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The path of a URL, without query and fragment; empty if there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _tokens(address: Column) -> Column:
    """The distinct tokens of an address in lower case, the empty one among them."""
    return F.array_distinct(F.concat(F.array(F.lit("")), F.split(F.translate(address, _UPPER, _LOWER), "[^0-9a-z]+")))


def _filed(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """``rules`` with the ``token`` each is filed under: the rarest in ``addresses``."""
    needed = broadcast_if_small(rules.select(F.explode("tokens").alias("token")).distinct())
    tokens = addresses.select(F.explode(_tokens(F.col("address"))).alias("token"))
    counts = tokens.join(needed, "token").groupBy("token").count()
    places = rules.select("place", F.explode("tokens").alias("token")).join(counts, "token", "left")
    order = F.struct(F.coalesce("count", F.lit(0)), "token")
    rarest = places.groupBy("place").agg(F.min_by("token", order).alias("token"))
    return rules.drop("tokens").join(rarest, "place", "left").fillna("", ["token"])


def judge_urls(
    pages: DataFrame,
    sites: Sequence[tuple[str, str]],
    patterns: Sequence[tuple[str, str]] = UNWANTED,
    url_col: str = "url",
) -> DataFrame:
    """``pages`` with ``host``, ``path``, the site ``rule`` that fits, and the ``verdict``: allow or block.

    Each rule is its text with its verdict.  All columns of ``pages`` are
    shuffled once, so leave out those that are not needed.
    """
    url = F.col(url_col)
    read = pages.select(
        *[F.col(f"`{c}`").alias(f"{KEY}_{i}") for i, c in enumerate(pages.columns)],
        host_of(url).alias("host"),
        path_of(url).alias("path"),
        F.monotonically_increasing_id().alias(KEY),
    )
    address = F.concat("host", "path").alias("address")
    rules = saved(_filed(_rule_table(pages.sparkSession, sites, patterns), read.select(address)), "url-rules")
    asked = read.select("*", address).withColumn("token", F.explode(_tokens(F.col("address"))))
    candidates = asked.join(broadcast_if_small(rules), "token", "left")
    # The rows of a URL lie in one task, so that they become one again before the shuffle.
    best = F.max(F.when(F.expr("address RLIKE regex"), F.col("place"))).alias("place")
    judged = candidates.groupBy(*read.columns).agg(best)
    judged = judged.join(broadcast_if_small(rules.select("place", "rule", "verdict", "site")), "place", "left")
    own = [(i, c) for i, c in enumerate(pages.columns) if c.lower() not in ("host", "path", "rule", "verdict")]
    return judged.select(
        *[F.col(f"{KEY}_{i}").alias(c) for i, c in own],
        "host",
        "path",
        F.when(F.col("site"), F.col("rule")).alias("rule"),
        F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"),
    )


# Site rules of the crawl that `pages` holds.
PAGE_SITES = (
    ("org/", ALLOW),
    ("example.org/es/", BLOCK),
    ("example.org/en/1", BLOCK),
    ("com/fr/", ALLOW),
    ("com/de/", BLOCK),
)


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, site rule and verdict of every row of ``pages``."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, PAGE_SITES).select("page_id", "host", "path", "rule", "verdict")
