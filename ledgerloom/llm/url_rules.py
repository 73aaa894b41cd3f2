"""URL filters: rules on hosts and paths, found by hashed expressions.

A URL is expanded into every host suffix joined with every path prefix. Rules
are looked up by the first bytes of an expression's digest, so the lookup table
is small; the whole digest then confirms a hit, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.row_sets import free_name

PREFIX = 8  # hexadecimal digits of a digest that are joined on


def host(url: Column) -> Column:
    """What follows the first :// up to / ? or #, with A-Z in lower case; empty without ://."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to ? or #."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _head(path_: Column) -> Column:
    """A path up to its last slash."""
    return F.regexp_extract(path_, r"(?s)^(.*/)?", 0)


def _expressions(deepest: int, labels: int) -> Column:
    """Digests of the host suffixes of up to `labels` labels with the path prefixes of up to `deepest` slashes."""
    names, steps = F.split("host", r"\."), F.split(_head(F.col("path")), "/")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))),
        lambda n: F.array_join(F.slice(names, F.size(names) - n + 1, n), "."),
    )
    prefixes = F.transform(
        F.sequence(F.lit(0), F.least(F.size(steps) - 1, F.lit(deepest))),
        lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(steps, 1, n), "/"), F.lit("/"))),
    )
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.sha2(F.concat(s, F.lit("\n"), p), 256))))


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Adds host, path, rule and verdict to every row of urls.

    rules: (host, path, verdict). A rule fits its host and all subdomains of it
    if the path of the url starts with its path; of several the longest wins,
    then the alphabetically last. `rule` is its host and path, null if none
    fits; the verdict is then `default`. No url is expanded further than the
    longest rule reaches. Null urls and those without :// have an empty host
    and path. Columns of urls named like a new one are replaced.
    """
    limits = rules.agg(
        F.max(F.size(F.split("host", r"\."))).alias("labels"), F.max(F.size(F.split("path", "/")) - 1).alias("slashes")
    ).first()
    rows = urls.withColumns({"host": host(F.col(url)), "path": path(F.col(url))})
    known = rules.select(
        F.sha2(F.concat("host", F.lit("\n"), _head(F.col("path"))), 256).alias("digest"),
        F.col("path").alias("rule_path"), F.concat("host", "path").alias("rule"), F.col("verdict"),
    ).withColumn("short", F.substring("digest", 1, PREFIX))
    asked = rows.select("host", "path").distinct()
    expanded = asked.withColumn("full", F.explode(_expressions(limits["slashes"] or 0, limits["labels"] or 1)))
    expanded = expanded.withColumn("short", F.substring("full", 1, PREFIX))
    fits = (F.col("full") == F.col("digest")) & F.col("path").startswith(F.col("rule_path"))
    name = free_name(urls, "best")
    best = F.max(F.struct(F.length("rule").alias("size"), "rule", "verdict")).alias(name)
    judged = expanded.join(known, "short").where(fits).groupBy("host", "path").agg(best)
    return rows.drop("rule", "verdict").join(judged, ["host", "path"], "left").select(
        *[c for c in urls.columns if c not in ("host", "path", "rule", "verdict")], "host", "path",
        F.col(name)["rule"].alias("rule"), F.coalesce(F.col(name)["verdict"], F.lit(default)).alias("verdict"),
    )
