"""Allow and block URLs by host and path rules.

A URL is expanded into every (host suffix, path prefix) it falls under, and a
rule into the one it is kept under.  The two sides meet in an equi-join on a
short hash of that expression; the full digest, the rest of the rule's path and
the order of precedence are checked on the few rows that meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``,
    A-Z lower-cased; empty for a null URL or one without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, UPPER, UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty like the host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _expression_keys(df: DataFrame) -> DataFrame:
    """Adds the full digest of ``expression`` and the short prefix joined on."""
    digest = F.sha2("expression", 256)
    return df.withColumn("digest", digest).withColumn("short", F.substring(digest, 1, 8))


def _host_suffixes(host: Column, most: int) -> Column:
    """The host's endings of up to ``most`` labels."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.greatest(F.lit(1), F.size(labels) - most + 1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def _path_prefixes(path: Column, most: int) -> Column:
    """The empty path and the path's beginnings that end in one of its first ``most`` slashes."""
    parts = F.split(path, "/", most + 1)
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1),
                       lambda i: F.when(i == 0, F.lit("")).otherwise(
                           F.concat(F.array_join(F.slice(parts, F.lit(1), i), "/"), F.lit("/"))))


def best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of each distinct (``host``, ``path``) that has one.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains, for paths that start with the rule's.  Of fitting rules the
    longest wins; of two equally long or repeated ones ``block`` wins over
    ``allow``.  Rules with a null host, path or verdict never fit.
    """
    kept = rules.select(
        F.translate("host", UPPER, UPPER.lower()).alias("rule_host"), F.col("path").alias("rule_path"),
        F.col("verdict").alias("rule_verdict")).dropna().distinct()
    kept = _expression_keys(kept.withColumn("expression", F.concat(
        "rule_host", F.lit(" "), F.regexp_extract("rule_path", r"(?s)^(.*/)?", 0))))
    # No rule lies deeper than the deepest one, however long a URL is.
    deepest = kept.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max(F.regexp_count("rule_path", F.lit("/")))).first()
    labels, slashes = (n or 0 for n in deepest)
    places = (urls.select("host", "path").distinct()
              .withColumn("suffix", F.explode(_host_suffixes(F.col("host"), max(labels, 1))))
              .withColumn("prefix", F.explode(_path_prefixes(F.col("path"), slashes)))
              .withColumn("expression", F.concat("suffix", F.lit(" "), "prefix")))
    places = _expression_keys(places).select("host", "path", "short", F.col("digest").alias("place_digest"))
    met = (places.join(kept, "short")
           .where((F.col("digest") == F.col("place_digest")) & F.col("path").startswith(F.col("rule_path"))))
    rule = F.concat("rule_host", "rule_path")
    rank = F.struct(F.length(rule).alias("length"), F.col("rule_verdict").alias("verdict"), rule.alias("rule"))
    return (met.groupBy("host", "path").agg(F.max(rank).alias("best"))
            .select("host", "path", "best.rule", "best.verdict"))


def judge_urls(df: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule`` (null where none fits) and ``verdict``.

    Every row stays, repeated and null URLs included; columns of ``df`` with
    one of the four names give way to the new ones.
    """
    placed = df.drop("rule", "verdict").withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    best = best_rules(placed, rules)
    return (placed.join(best, ["host", "path"], "left")
            .select(*placed.columns, "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")))
