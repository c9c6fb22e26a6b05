"""Block or allow URLs by many pattern rules without running every pattern on every URL.

Each rule is filed under one literal token that every URL it fits must contain:
of the rule's tokens the one that is rarest in the URLs at hand. A URL's tokens
fetch the rules filed under them, and only those run their regular expression.
A fitting site rule decides before any word rule, and of each kind the longest. Everything is
DataFrame and SQL expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chillwatch.operators.joins import bounded_broadcast

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Site rules (verdict, host, path): they fit the host and its subdomains below that path.
SITE_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
              ("allow", "org", "/fr/")]

# Words in a host name or path that mark unwanted sites: (verdict, tokens that must stand there in this order).
WORD_RULES = [("block", "cheap-pills"), ("block", "spam-farm"), ("block", "casino"), ("block", "free-money"),
              ("block", "xxx"), ("block", "porn"), ("block", "torrent"), ("block", "online-pharmacy")]


def site_rule(verdict: str, host: str, path: str) -> tuple[str, str, str, str, int]:
    """(name, verdict, pattern, literal text, turn) of a rule for a site and what lies below a path."""
    return f"{host}{path}", verdict, rf"^([^/]*\.)?{re.escape(host)}\n{re.escape(path)}", f"{host}{path}", 1


def word_rule(verdict: str, words: str) -> tuple[str, str, str, str, int]:
    """(name, verdict, pattern, literal text, turn) of a rule for whole words anywhere in host or path."""
    return f"*{words}*", verdict, rf"(?i)(^|[^a-z0-9]){re.escape(words)}($|[^a-z0-9])", words, 2


def host_of(url: Column) -> Column:
    """Lower-case host: from the first ``://`` to the next ``/``, ``?``, ``#`` or the end (else empty)."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end (else empty)."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.translate(text, _UPPER, _LOWER), "[^a-z0-9]+"), lambda t: t != ""))


def rule_index(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``rules`` with ``token``: the literal token of each that the fewest ``urls`` (column ``tokens``) contain."""
    literal = rules.withColumn("token", F.explode(_tokens(F.col("literal"))))
    wanted = literal.select("token").distinct()
    seen = (urls.select(F.explode("tokens").alias("token")).join(bounded_broadcast(wanted), "token")
            .groupBy("token").agg(F.count("*").alias("seen")))
    rarest = F.min_by("token", F.struct(F.coalesce("seen", F.lit(0)), -F.length("token"), "token"))
    return (literal.join(seen, "token", "left").groupBy("name", "verdict", "pattern", "literal", "turn")
            .agg(rarest.alias("token")))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each URL.

    ``rules`` has ``name``, ``verdict``, ``pattern`` (run on host, line feed,
    path; the host in lower case), ``literal``, text of whole tokens that any
    fitting URL contains in either case, and ``turn``. Of the rules that fit,
    those of the least turn count, and of these the one with the longest
    literal (ties: the name that sorts first); without one the verdict is ``default`` and the rule null. A
    null URL or one without ``://`` has an empty host and path. Rows are kept
    one for one, repeated ones too; input columns of the four names are
    replaced.
    """
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    parts = pages.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("page"), host_of(F.col(url)).alias("host"),
                         path_of(F.col(url)).alias("path"))
    # The judged text is a function of host and path alone, so each distinct pair is judged once.
    sites = parts.select("host", "path").distinct().withColumn("tokens", _tokens(F.concat_ws("\n", "host", "path")))
    index = rule_index(sites, rules)
    target = F.concat_ws("\n", "host", "path")
    fits = (sites.select("host", "path", F.explode("tokens").alias("token")).join(bounded_broadcast(index), "token")
            .where(F.regexp(target, F.col("pattern")))
            .groupBy("host", "path")
            .agg(F.min_by(F.struct("name", "verdict"), F.struct("turn", -F.length("literal"), "name")).alias("best")))
    return (parts.join(fits, ["host", "path"], "left")
            .select("page.*", "host", "path", F.col("best.name").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def rules_table(spark, site_rules=SITE_RULES, word_rules=WORD_RULES) -> DataFrame:
    """The rules as a table for :func:`judge_urls`."""
    rows = [site_rule(*r) for r in site_rules] + [word_rule(*r) for r in word_rules]
    return spark.createDataFrame(rows, "name string, verdict string, pattern string, literal string, turn int")
