"""Judging URLs by a list of host and path rules.

A rule covers its host, all subdomains, and the paths that start with its
path. Each URL is expanded into the expressions that such a rule could have
been filed under (suffixes of its host times prefixes of its path that end in
a slash). Expressions and rules meet in an equi-join on the first digits of
their hashes; the full digest and the whole rule path then confirm a match,
and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Hex digits of a hash that the join compares first.
SHORT_HASH = 8


def url_host(url: Column) -> Column:
    """What follows ``://`` up to the path, query or fragment, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The path of a URL, without query and fragment; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _slashes(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))


def _folder(path: Column, depth: Column) -> Column:
    """The path up to and including its slash number ``depth``; empty for 0."""
    return F.when(depth == 0, "").otherwise(
        F.concat(F.call_function("substring_index", path, F.lit("/"), depth), F.lit("/")))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The rule that decides each URL, and its verdict.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). The rule
    with the longest host and path wins, then the one with the longer host; if
    one host and path is listed with both verdicts, block wins. Rules with a
    null in any column are ignored.

    Returns one row per page: ``page_id, host, path, rule, verdict``. ``rule``
    is the winning rule's host and path, or null, and ``verdict`` is then
    ``default``. A null URL or one without ``://`` has an empty host and path
    and fits no rule. Other columns are ignored.
    """
    rules = rules.select(F.translate("host", _UPPER, _LOWER).alias("rule_host"),
                         F.col("path").alias("rule_path"), F.col("verdict")).dropna()
    filed = F.concat("rule_host", _folder(F.col("rule_path"), _slashes(F.col("rule_path"))))
    rules = rules.withColumn("rule_digest", F.sha2(filed, 256)).withColumn(
        "short", F.substring("rule_digest", 1, SHORT_HASH))
    # No URL expression deeper than the deepest rule can match.
    most = rules.agg(F.max(_labels(F.col("rule_host"))), F.max(_slashes(F.col("rule_path")))).first()
    labels, slashes = F.lit(most[0] or 0), F.lit(most[1] or 0)

    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    suffixes = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(labels, _labels(F.col("host"))))),
                           lambda k: F.call_function("substring_index", F.col("host"), F.lit("."), -k))
    folders = F.transform(F.sequence(F.lit(0), F.least(slashes, _slashes(F.col("path")))),
                          lambda d: _folder(F.col("path"), d))
    expressions = F.flatten(F.transform(suffixes, lambda h: F.transform(folders, lambda p: F.concat(h, p))))

    # The verdict depends on host and path alone, so each pair is looked up once.
    places = judged.select("host", "path").filter("host != ''").distinct()
    asked = (places.select("host", "path", F.explode(expressions).alias("expression"))
             .select("host", "path", F.sha2("expression", 256).alias("digest"))
             .withColumn("short", F.substring("digest", 1, SHORT_HASH)))
    length = F.length("rule_host") + F.length("rule_path")
    best = (asked.join(rules, "short")
            .filter((F.col("digest") == F.col("rule_digest")) & F.expr("startswith(path, rule_path)"))
            .groupBy("host", "path")
            .agg(F.max(F.struct(length.alias("length"), F.length("rule_host").alias("host_length"), "verdict",
                                F.concat("rule_host", "rule_path").alias("rule"))).alias("best")))
    return (judged.join(best, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
