"""Moderation-queue analytics over each review's latest state (highest ``_seq``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmarts.functions.text import normalize_label
from docmarts.functions.times import micros_between, parse_utc
from docmarts.operators.cleaning import dedup_latest
from docmarts.plans.common import raw


def latest_reviews(reviews_raw: DataFrame) -> DataFrame:
    """One row per review id, its latest document, time parsed and language normalised."""
    latest = dedup_latest(reviews_raw, ["review_id"], ["_seq"])
    return latest.withColumns({
        "submitted_at": parse_utc("submitted_at"),
        "lang": normalize_label("lang", ""),
    })


def moderation_flag_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews per UTC day, language and flag (flags trimmed, lower-cased, once per review)."""
    r = latest_reviews(raw(spark, source_dir, "moderation_queue")).where(F.col("submitted_at").isNotNull())
    flags = F.array_distinct(F.filter(F.transform("flags", lambda f: F.lower(F.trim(f))),
                                      lambda f: f.isNotNull()))
    per_flag = r.select("review_id", F.to_date("submitted_at").alias("day"), "lang",
                        F.explode(flags).alias("flag"))
    return per_flag.groupBy("day", "lang", "flag").agg(F.count(F.lit(1)).alias("reviews"))


def moderation_backlog_age(spark: SparkSession, source_dir: str, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Unreviewed reviews by language and age bucket at ``as_of`` (UTC)."""
    r = latest_reviews(raw(spark, source_dir, "moderation_queue")).where(F.col("flags").isNull())
    age = F.floor(micros_between("submitted_at", F.lit(as_of).cast("timestamp_ntz")) / F.lit(86_400_000_000))
    bucket = (F.when(F.col("submitted_at").isNull(), "unknown")
              .when(age <= 1, "0-1").when(age <= 7, "2-7").when(age <= 30, "8-30").otherwise("31+"))
    return r.groupBy("lang", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("reviews"), F.min("submitted_at").alias("oldest"))


def near_duplicate_reviews(spark: SparkSession, source_dir: str, threshold: float = 0.7) -> DataFrame:
    """Pairs of different reviews whose 3-word shingle sets have Jaccard index >= ``threshold``."""
    from docmarts.operators.cleaning import dedup_first
    from docmarts.operators.similarity import near_duplicates, shingle_sets, words
    from docmarts.session import shared_dir
    shared_dir(spark)
    r = dedup_first(raw(spark, source_dir, "moderation_queue"), ["review_id"])
    tokens = r.select("review_id", words(F.coalesce("content", F.lit(""))).alias("w"))
    sets = shingle_sets(tokens, "review_id", "w")
    pairs = near_duplicates(sets, "review_id", "shingles", threshold)
    return pairs.select(F.col("a").alias("review_a"), F.col("b").alias("review_b"), "jaccard")
