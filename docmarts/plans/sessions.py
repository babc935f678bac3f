"""Analytics over staged sessions: sampling, duration quantiles and page transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmarts.functions.times import micros_between
from docmarts.operators.cleaning import dedup_first
from docmarts.plans.common import raw, staged_rows


def sample_rows(df: DataFrame, fraction: float, seed: int, key: str) -> DataFrame:
    """Bernoulli sample: each row drawn independently with probability ``fraction``.

    The draw is a hash of the row's ``key`` and the seed, so the same seed
    gives the same sample however the data is partitioned or ordered.  Equal
    fractions per stratum make this a stratified sample of every stratum.
    """
    scale = 1 << 30
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(scale))
    return df.where(draw < F.lit(int(fraction * scale)))


def sample_sessions_by_device(spark: SparkSession, source_dir: str, fraction: float = 0.1,
                              seed: int = 17) -> DataFrame:
    """About ``fraction`` of the staged sessions of every device, drawn independently per row."""
    return sample_rows(staged_rows(spark, source_dir, "user_sessions"), fraction, seed, "_seq")


def approx_session_duration_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per device: session count and approximate p50, p90, p99 of duration in minutes.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    partial sketches map-side; its rank error is at most 1/accuracy.
    """
    s = staged_rows(spark, source_dir, "user_sessions")
    minutes = (micros_between("start_time", "end_time") / F.lit(60_000_000.0))
    d = s.select("device", minutes.alias("m")).where(F.col("m").isNotNull())
    q = F.percentile_approx("m", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("device").agg(F.count(F.lit(1)).alias("sessions"), q.alias("__q")).select(
        "device", "sessions", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
        F.col("__q")[2].alias("p99"))


def page_transitions(sessions_raw: DataFrame) -> DataFrame:
    """(session_id, from_page, to_page) for adjacent non-null pages of each session's first document."""
    first = dedup_first(sessions_raw.where(F.col("session_id").isNotNull() & (F.col("session_id") != "")),
                        ["session_id"])
    pages = F.col("pages_visited")
    n = F.size(pages)
    pairs = F.when(n >= 2, F.arrays_zip(F.slice(pages, 1, n - 1).alias("f"), F.slice(pages, 2, n - 1).alias("t")))
    return first.select("session_id", F.explode(pairs).alias("p")) \
        .select("session_id", F.col("p.f").alias("from_page"), F.col("p.t").alias("to_page")) \
        .where(F.col("from_page").isNotNull() & F.col("to_page").isNotNull())


def page_transition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moves from one page to the next: occurrences and sessions holding them."""
    t = page_transitions(raw(spark, source_dir, "user_sessions"))
    per_session = t.groupBy("from_page", "to_page", "session_id").agg(F.count(F.lit(1)).alias("n"))
    return per_session.groupBy("from_page", "to_page").agg(
        F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("sessions"))
