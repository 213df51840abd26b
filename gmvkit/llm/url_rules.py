"""Judging URLs by pattern rules that are indexed by their rarest literal token.

A URL is matched as ``host + path``.  A rule is a plain-text pattern:

* ``host/path`` (a *site* rule) fits the host and its subdomains where the path
  starts with the rule's path;
* ``*word*`` (a *word* rule) fits wherever the words between the stars stand as
  whole tokens (runs of a-z and 0-9), in that order, joined by one separator.

Each rule is filed under one of its tokens, the one that is rarest among all
judged URLs.  A URL fetches the rules filed under its own tokens, and only
those run their regular expressions.  Site rules outrank word rules; among the
fitting rules of a kind the longest wins, then the alphabetically first.

Null URLs and those without ``://`` have an empty host and path and are allowed.
Repeated URLs are judged once and all get the same verdict.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gmvkit.llm.tables import read_table

#: Sites with a fixed verdict.
SITE_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
              ("net/es/", "block"), ("net/fr/", "block")]
#: Words of gambling, adult, drug-selling, link-farm and advertising addresses.
WORD_RULES = [(f"*{words}*", "block") for words in (
    "casino", "poker", "bets", "betting", "slots", "jackpot", "adult", "porn", "xxx", "escort",
    "cheap pills", "viagra", "cialis", "spam", "link farm", "spam farm", "warez", "torrent",
    "ads track", "ad server", "doubleclick", "payday loan")]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, query or fragment, in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What stands between the host and the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(/[^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Parse ``(rule, verdict)`` pairs into regular expressions and whole literal tokens."""
    rows = []
    for rule, verdict in rules:
        if rule.startswith("*"):
            words = re.findall("[a-z0-9]+", rule)
            regex = "(?i)(?<![a-z0-9])" + "[^a-z0-9]".join(words) + "(?![a-z0-9])"
        else:
            host, _, path = rule.partition("/")
            regex = r"^(?:[^/]*\.)?" + re.escape(host) + "/" + re.escape(path)
            # the last run of letters may go on in the URL, so it is no whole token
            words = re.findall(r"[a-z0-9]+(?=[^a-z0-9])", f"{host}/{path}".lower())
        rows.append(F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"),
                             F.lit(not rule.startswith("*")).alias("is_site"), F.lit(regex).alias("regex"),
                             F.array(*map(F.lit, words or [""])).alias("tokens")))
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add host, path, rule, verdict and word_rule to ``pages`` by its column ``url``.

    ``rules`` has the columns of :func:`rule_table`.
    """
    named = pages.drop("host", "path", "rule", "verdict", "word_rule") \
        .withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    # one row per address and token; a rule without whole tokens is filed under ''
    address = named.select(F.concat("host", "path").alias("address")).where("address != ''").distinct()
    tokens = address.select("address", F.explode(F.array_distinct(F.concat(
        F.split(F.lower("address"), "[^a-z0-9]+"), F.array(F.lit(""))))).alias("token"))
    filed = rules.select("rule", "verdict", "is_site", "regex", F.explode("tokens").alias("token"))
    frequency = tokens.join(filed.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("n"))
    index = filed.join(frequency, "token", "left").groupBy("rule", "verdict", "is_site", "regex") \
        .agg(F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), "token")).alias("token"))
    rank = F.struct(F.when(F.col("is_site"), 0).otherwise(1), -F.length("rule"), "rule")
    judged = tokens.join(index, "token").where("address rlike regex").groupBy("address").agg(
        F.min_by(F.struct("rule", "verdict", "is_site"), rank).alias("best"))
    found = named.join(judged, F.concat("host", "path") == F.col("address"), "left")
    return found.select(*(named[c] for c in named.columns),
                        F.expr("if(best.is_site, best.rule, null)").alias("rule"),
                        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
                        F.expr("if(best.is_site, null, best.rule)").alias("word_rule"))


def page_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL, with the rule that decided."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, SITE_RULES + WORD_RULES)).drop("url")
