"""URL filters: block and allow rules for hosts and paths.

A rule names a host, which stands for all its subdomains too, and the start of a
path.  Every URL is expanded into the expressions that a rule for it could have:
each suffix of its host with each start of its path.  Expressions and rules meet
on a short prefix of their SHA-256 digest, which keeps the join key small; the full
digest then confirms the match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a ? or #; empty for a null url or one without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _expressions(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every (host suffix, path start), for path starts of the lengths that rules have."""
    labels = F.split(host, r"\.", -1)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    cuts = F.filter(F.array(*(F.lit(n) for n in lengths)), lambda n: n <= F.length(path))
    return F.flatten(F.transform(suffixes, lambda h: F.transform(cuts, lambda n: F.concat(h, F.lit("\n"), F.substring(path, F.lit(1), n)))))


def apply_rules(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """The input with host, path, rule and verdict added, replacing columns of those names.

    rules: host, path, verdict (`allow` or `block`).  A rule fits its host and all
    subdomains where the url's path starts with the rule's; the longest rule (host and
    path together) wins, and between equally long or repeated ones `allow`.  Urls that
    no rule fits, null and malformed ones get a null rule and the default verdict.
    Rules with a null in any column are ignored; repeated pages stay repeated.
    """
    rules = rules.select(
        F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"), "path", "verdict"
    ).dropna()
    # Distinct lengths of rule paths: as many numbers as a URL has characters, at most.
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())
    digest = F.sha2(F.concat("host", F.lit("\n"), "path"), 256)
    rules = rules.select(
        digest.substr(1, PREFIX_DIGITS).alias("prefix"), digest.alias("digest"),
        F.struct(F.length(F.concat("host", "path")).alias("size"), (F.col("verdict") == "allow").alias("first"),
                 F.concat("host", "path").alias("rule"), "verdict").alias("found"),
    )
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    url = F.col(url_col).cast("string")
    pages = pages.select(*(c for c in pages.columns if c in kept or c == url_col), host_of(url).alias("_host"), path_of(url).alias("_path"))
    if not lengths:
        pages = pages.withColumn("_found", F.lit(None).cast("struct<rule: string, verdict: string>"))
    else:
        places = pages.select("_host", "_path").distinct()
        sought = places.select("_host", "_path", F.explode(_expressions(F.col("_host"), F.col("_path"), lengths)).alias("e"))
        sought = sought.select("_host", "_path", F.sha2("e", 256).alias("sought"))
        met = sought.withColumn("prefix", F.substring("sought", 1, PREFIX_DIGITS)).join(rules, "prefix").where("sought = digest")
        best = met.groupBy("_host", "_path").agg(F.max("found").alias("_found"))
        pages = pages.join(best, ["_host", "_path"], "left")
    return pages.select(
        *kept, F.col("_host").alias("host"), F.col("_path").alias("path"),
        F.col("_found.rule").alias("rule"), F.coalesce("_found.verdict", F.lit(default)).alias("verdict"),
    )
