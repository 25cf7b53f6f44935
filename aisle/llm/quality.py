"""Quality rules for documents, with a verdict on the host each comes from.

Every text is measured and held against a few rules; one that fails any of them
is rejected.  Failures are also counted per host.  The rates of all other hosts
give a beta prior for a host's own rate, which shrinks it the more the fewer
documents the host has.  All documents of a host are rejected if its shrunk rate
is one that the prior all but rules out, so a few failures condemn no small host.
All of it runs as DataFrame expressions.

Defined cases: a null text has no words and is rejected as too short; a null
host gets no verdict; repeated rows are judged each on its own; an empty table
gives an empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aisle.llm.tables import KEY, let, row_key, saved

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; shares are between 0 and 1.

    ``host_chance`` bounds the chance that any host is rejected if all are alike.
    """

    min_words: int = 10
    max_repeated_percent: int = 20
    max_symbols_per_word: float = 0.5
    max_duplicate_line_share: float = 0.5
    host_chance: float = 0.01


def _window_hashes(words: str) -> Column:
    """One hash for every five consecutive words."""
    hashes = F.transform(
        F.col(words),
        lambda w, i: F.xxhash64(w, *[F.get(F.col(words), i + k) for k in range(1, 5)]),
    )
    return F.slice(hashes, 1, F.greatest(F.size(words) - 4, F.lit(0)))


def _covered_words(hashes: str) -> Column:
    """Words covered by the windows whose hash occurs twice or more."""
    by_hash = F.array_sort(F.transform(F.col(hashes), lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda s, i, k: F.coalesce(F.get(s, i + k)["h"] == s[i]["h"], F.lit(False))
    repeated = let(
        by_hash,
        lambda s: F.transform(
            F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda i: ((i > 0) & same(s, i, -1)) | same(s, i, 1)),
            lambda i: s[i]["i"],
        ),
    )
    return let(
        F.array_sort(repeated),
        lambda p: F.aggregate(
            F.transform(p, lambda start, i: F.least(F.lit(5), F.coalesce(F.get(p, i + 1) - start, F.lit(5)))),
            F.lit(0),
            lambda total, n: total + n,
        ),
    )


def measure(docs: DataFrame, rules: QualityRules, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """One row per document with its measures and the rules' outcome, without its text."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    read = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(host_col).alias("host"),
        row_key(id_col, text_col).alias("row_key"),
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD)).alias("lines"),
    )
    hashed = read.select(
        "doc_id",
        "host",
        "row_key",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _window_hashes("words").alias("hashes"),
    )
    measured = hashed.select(
        *[c for c in hashed.columns if c != "hashes"],
        F.when(F.size(F.array_distinct("hashes")) == F.size("hashes"), F.lit(0))
        .otherwise(_covered_words("hashes"))
        .cast("long")
        .alias("n_repeat_words"),
    )
    base = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeated_percent * F.col("n_words")
    )
    return measured.withColumn("base_failed", base).withColumn(
        "rule_failed",
        F.col("base_failed")
        | (F.col("n_symbols") > rules.max_symbols_per_word * F.col("n_words"))
        | (F.col("n_dup_lines") > rules.max_duplicate_line_share * F.col("n_lines")),
    )


def _prior(docs: int, failures: int, squares: float, hosts: int) -> tuple[Column, Column]:
    """Mean and strength of a beta distribution fitted to the rates of all hosts but the row's own.

    The arguments are sums over all hosts, ``squares`` that of failures squared
    by documents.  Leaving the host itself out keeps it from widening the
    distribution that it is held against.
    """
    n, failed = F.col("host_docs"), F.col("host_failures")
    others = F.lit(docs) - n
    mean = (F.lit(failures) - failed + 0.5) / (others + 1)
    # What the rates vary by beyond the chance of few documents, as the correlation within a host.
    variance = (F.lit(squares) - failed * failed / n) / others - F.pow((F.lit(failures) - failed) / others, 2)
    by_chance = F.lit(hosts - 1) / others
    alike = F.when(
        (others > 0) & (by_chance < 1), (variance / (mean * (1 - mean)) - by_chance) / (1 - by_chance)
    ).otherwise(1.0)
    # However alike the others are, they say as much about a host as 99 of its own documents at most.
    return mean, 1 / F.least(F.greatest(alike, F.lit(0.01)), F.lit(1.0)) - 1


def host_rates(measured: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Documents, failures, the shrunk failure rate and the verdict ``host_failed`` of each host.

    The shrunk rate is the mean of the beta posterior.  The host fails if the
    prior gives such a rate or a higher one less than ``rules.host_chance``,
    shared among all hosts, by Chernoff's bound.
    """
    hosts = saved(
        measured.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("host_docs"), F.sum(F.col("rule_failed").cast("long")).alias("host_failures")),
        "quality-hosts",
    )
    squares = F.sum(F.col("host_failures") * F.col("host_failures") / F.col("host_docs"))
    docs, failures, squared, count = hosts.agg(F.sum("host_docs"), F.sum("host_failures"), squares, F.count("*")).first()
    mean, strength = _prior(docs or 0, failures or 0, squared or 0.0, count)
    fitted = hosts.select("*", mean.alias("mean"), strength.alias("strength"))
    shrunk = (F.col("mean") * F.col("strength") + F.col("host_failures")) / (F.col("strength") + F.col("host_docs"))
    judged = fitted.withColumn("host_failure_rate", shrunk)
    prior, rate = F.col("mean"), F.col("host_failure_rate")
    surprise = F.col("strength") * (prior * F.log(prior / rate) + (1 - prior) * F.log((1 - prior) / (1 - rate)))
    # A rate of exactly 1 is possible only where the prior has no strength, and then it rules out nothing.
    ruled_out = (rate > prior) & (rate < 1) & (surprise > math.log(max(count, 1) / rules.host_chance))
    return judged.select("host", "host_docs", "host_failures", "host_failure_rate", ruled_out.alias("host_failed"))


def judge(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Measures and verdict of every document: ``kept`` is false if any rule or its host fails."""
    measured = saved(measure(docs, rules, id_col, text_col, host_col), "quality-measures")
    rates = host_rates(measured, rules).select("host", "host_failure_rate", "host_failed")
    bad_host = F.coalesce("host_failed", F.lit(False))
    return measured.join(rates, "host", "left").withColumn("kept", ~F.col("rule_failed") & ~bad_host).drop("host_failed")


def keep_good(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    judged = judge(docs, rules, id_col, text_col, host_col)
    rejected = judged.filter(~F.col("kept")).select(F.col("row_key").alias(KEY)).distinct()
    return docs.withColumn(KEY, row_key(id_col, text_col)).join(rejected, KEY, "left_anti").drop(KEY)


def quality_rules(spark, base_dir: str) -> DataFrame:
    """Quality measures and verdict of every row of ``documents``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "host_failure_rate",
    )
