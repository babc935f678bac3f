"""Allow and block rules for URLs, looked up by hashes of host suffixes and path prefixes.

A URL is expanded into every expression ``suffix of the host + prefix of the
path`` that a rule could have.  Expressions meet rules by the first 32 bits of
their SHA-256 digest; the full digest then confirms the match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
         ("org", "/fr/", "allow")]
SMALL = 100_000


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z folded; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``pages`` with host, path, the rule that holds (or null) and its verdict.

    ``rules(host, path, verdict)``: a rule fits its host and all subdomains
    where the path starts with the rule's.  The longest rule wins, of equally
    long ones the one with the longer host, then ``allow`` before ``block``.
    URLs that are null or have no ``://`` have an empty host and path, fit no
    rule and get ``otherwise``.  Repeated rows are judged each on their own.
    """
    rules = rules.where("host is not null and path is not null and verdict is not null").select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), F.length("path").alias("reach"),
        "verdict")
    # Lengths of rule paths: no more values than a URL has characters.
    reaches = sorted(r[0] for r in rules.select("reach").distinct().collect())
    rules = rules.select(F.sha2("rule", 256).alias("digest"), "rule", "host_length", "verdict") \
        .withColumn("short", F.substring("digest", 1, 8))
    if rules.count() <= SMALL:
        rules = F.broadcast(rules)
    parts = F.split("__host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(parts)),
                           lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    prefixes = F.transform(F.filter(F.array(*map(F.lit, reaches)).cast("array<int>"), lambda n: n <= F.length("__path")),
                           lambda n: F.substring("__path", F.lit(1), n))
    expressions = F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    judged = pages.withColumns({"__host": host_of(F.col("url")), "__path": path_of(F.col("url"))}) \
        .select(F.monotonically_increasing_id().alias("__row"), "__host", "__path", *kept)
    digests = judged.withColumn("__digest", F.explode_outer(F.transform(expressions, lambda e: F.sha2(e, 256)))) \
        .withColumn("__short", F.substring("__digest", 1, 8))
    found = digests.join(rules, (F.col("__short") == F.col("short")) & (F.col("__digest") == F.col("digest")), "left")
    rank = F.when(F.col("rule").isNotNull(), F.struct(
        F.length("rule").alias("length"), "host_length", (F.col("verdict") == "allow").alias("allow"), "rule", "verdict"))
    return found.groupBy("__row").agg(
        *(F.first(c).alias(c) for c in kept), F.first("__host").alias("host"), F.first("__path").alias("path"),
        F.max(rank).alias("__best")) \
        .select(*kept, "host", "path", F.col("__best.rule").alias("rule"),
                F.coalesce("__best.verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by the rules of this module."""
    values = ", ".join(f"('{host}', '{path}', '{verdict}')" for host, path, verdict in RULES)
    rules = spark.sql(f"select * from values {values} as rules(host, path, verdict)")
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url")
    return judge(pages, rules).select("page_id", "host", "path", "rule", "verdict")
