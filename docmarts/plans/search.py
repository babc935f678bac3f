"""Search analytics over the query log.

Queries are deduplicated by ``query_id`` (lowest ``_seq``); the search term is
the query text in NFKC form, lower-cased, trimmed, with white-space runs made
one space, so case, spacing and Unicode form do not split a term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmarts.functions.details import parse_details
from docmarts.functions.numbers import ratio_half_up
from docmarts.functions.text import with_term
from docmarts.functions.times import micros_between, parse_utc
from docmarts.operators.cleaning import dedup_first
from docmarts.operators.ordered import with_next
from docmarts.plans.common import raw
from docmarts.plans.reference_sql import CLEAN_EVENTS_SQL, CLEAN_QUERIES_SQL, json_field
from docmarts.session import saved


def clean_queries(queries_raw: DataFrame) -> DataFrame:
    """One row per query id with ``query_time`` (UTC) and the normalised ``term``."""
    first = dedup_first(queries_raw, ["query_id"])
    return with_term(first.select(
        "query_id", "user_id", "results_count", "locale", "query_text",
        parse_utc("timestamp").alias("query_time"),
    ), "query_text").drop("query_text")


def search_queries(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_queries(raw(spark, source_dir, "search_queries"))


def _term_daily(q: DataFrame) -> DataFrame:
    return q.where(F.col("term").isNotNull() & F.col("query_time").isNotNull()) \
        .withColumn("day", F.to_date("query_time"))


def search_term_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Queries, distinct users and zero-result queries per UTC day and term."""
    q = _term_daily(search_queries(spark, source_dir))
    return q.groupBy("day", "term").agg(
        F.count(F.lit(1)).alias("queries"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("results_count") == 0).alias("zero_results"),
    )


def top_search_terms_daily(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` most frequent terms of each day (ties by term, code-point order).

    The rank filter becomes a WindowGroupLimit, so each task keeps at most
    ``top`` terms per day before the shuffle.
    """
    q = _term_daily(search_queries(spark, source_dir))
    counts = q.groupBy("day", "term").agg(F.count(F.lit(1)).alias("queries"))
    w = Window.partitionBy("day").orderBy(F.col("queries").desc(), F.col("term").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top) \
        .select("day", "rank", "term", "queries")


def search_zero_result_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily share of searches with zero results, per locale ('' when missing)."""
    q = search_queries(spark, source_dir).where(
        F.col("query_time").isNotNull() & F.col("results_count").isNotNull())
    out = q.groupBy(F.to_date("query_time").alias("day"),
                    F.coalesce(F.col("locale"), F.lit("")).alias("locale")).agg(
        F.count(F.lit(1)).alias("queries"),
        F.count_if(F.col("results_count") == 0).alias("zero_results"),
    )
    return out.withColumn("zero_rate", ratio_half_up("zero_results", "queries", 4))


def search_to_purchase_conversion(spark: SparkSession, source_dir: str, window_minutes: int = 30) -> DataFrame:
    """Per term: queries, those followed by the same user's purchase within the window, and the rate.

    A range condition on time is an expensive join.  Time is cut into
    buckets as long as the window: a purchase in [t, t + window] lies in the
    query's bucket or the next one, so each query probes two (user, bucket)
    keys with an equi-join and an exact time check.  Bucketing also splits a
    heavy user's rows over many join keys.
    """
    from docmarts.plans.events import events
    width = window_minutes * 60_000_000
    q = search_queries(spark, source_dir).where(
        F.col("term").isNotNull() & F.col("query_time").isNotNull() & F.col("user_id").isNotNull())
    p = events(spark, source_dir).where(
        (F.col("event_type") == "purchase") & F.col("event_time").isNotNull() & F.col("user_id").isNotNull())

    def bucket(ts):
        return F.floor(F.unix_micros(F.col(ts).cast("timestamp")) / F.lit(width)).cast("long")

    # Without the condition on the term, the texts aren't normalised a second time.
    asked = search_queries(spark, source_dir).where(F.col("query_time").isNotNull() & F.col("user_id").isNotNull())
    probes = asked.select("query_id", "user_id", "query_time",
                          F.explode(F.array(bucket("query_time"), bucket("query_time") + 1)).alias("__b"))
    buys = p.select(F.col("user_id").alias("__u"), F.col("event_time").alias("__t"),
                    bucket("event_time").alias("__pb")).distinct()
    hit = probes.join(
        buys,
        (probes["user_id"] == buys["__u"]) & (probes["__b"] == buys["__pb"])
        & (buys["__t"] >= probes["query_time"])
        & (buys["__t"] <= probes["query_time"] + F.expr(f"INTERVAL {window_minutes} MINUTES")),
        "left_semi",
    ).select("query_id").distinct().withColumn("__converted", F.lit(True))
    out = q.join(hit, "query_id", "left").groupBy("term").agg(
        F.count(F.lit(1)).alias("queries"),
        F.count("__converted").alias("converted"),
    )
    return out.withColumn("rate", ratio_half_up("converted", "queries", 4))


def approx_heavy_search_terms(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Terms making up at least ``share`` of all searches, with their counts and shares.

    Counting per term aggregates map-side, so even a term holding a tenth of
    all searches costs one partial row per task; the counts are exact, which
    satisfies any approximation bound.  The total is one scalar aggregate.
    """
    q = search_queries(spark, source_dir).where(F.col("term").isNotNull())
    counts = q.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= F.lit(share * total)).select(
        "term",
        F.col("n").cast("double").alias("estimated_count"),
        (F.col("n") / F.lit(float(total) if total else None)).alias("share"),
    )


def reformulations(queries: DataFrame, minutes: int = 10) -> DataFrame:
    """Terms that users tried right after a search without results, and that had some.

    ``queries`` are cleaned.  Only the user's very next query counts, if it
    comes within ``minutes``; one with an unknown number of results stands
    between its neighbours but counts for nothing.
    """
    asked = queries.where(F.col("user_id").isNotNull() & F.col("query_time").isNotNull() & F.col("term").isNotNull())
    asked = saved(asked.select("user_id", "query_time", "query_id", "term", "results_count"), "reformulation-queries")
    followed = with_next(asked, "user_id", ["query_time", "query_id"], ["term", "results_count"], F.to_date("query_time"))
    soon = micros_between("query_time", F.col("next.query_time")) <= minutes * 60_000_000
    found = followed.where((F.col("results_count") == 0) & soon & (F.col("next.results_count") > 0) & (F.col("next.term") != F.col("term")))
    return found.groupBy("term", F.col("next.term").alias("next_term"), "user_id").agg(F.count("*").alias("times")) \
        .groupBy("term", "next_term").agg(F.sum("times").alias("reformulations"), F.count("*").alias("users"))


def search_reformulations(spark: SparkSession, source_dir: str) -> DataFrame:
    """What users search for right after a search without results."""
    return reformulations(search_queries(spark, source_dir))


SEARCH_REFORMULATIONS_SQL = f"""
WITH q AS (
    SELECT *, lead((query_time, term, results_count)) OVER (PARTITION BY user_id ORDER BY query_time, query_id) AS n
    FROM ({CLEAN_QUERIES_SQL}) WHERE user_id IS NOT NULL AND query_time IS NOT NULL AND term IS NOT NULL)
SELECT term, n[2] AS next_term, count(*) AS reformulations, count(DISTINCT user_id) AS users
FROM q WHERE results_count = 0 AND n[3] > 0 AND n[2] <> term AND n[1] <= query_time + INTERVAL 10 MINUTES GROUP BY ALL
"""


def with_latest_query(actions: DataFrame, queries: DataFrame, minutes: int) -> DataFrame:
    """Add ``query`` (query_time, query_id, term) to each action: its user's latest query so far, if at most ``minutes`` old.

    Time is cut into buckets of that length and each query stands in its own
    bucket and the next.  So one pass over a bucket finds the query, and a
    busy user is spread over many tasks.
    """
    width = minutes * 60_000_000

    def bucket(time):
        return F.floor(F.unix_micros(F.col(time).cast("timestamp")) / width)

    asked = queries.select("user_id", F.explode(F.array(bucket("query_time"), bucket("query_time") + 1)).alias("__bucket"),
                           F.col("query_time").alias("__time"), F.struct("query_time", "query_id", "term").alias("query"))
    done = actions.withColumns({"__bucket": bucket("event_time"), "__time": F.col("event_time"), "__action": F.lit(True)})
    # Queries come before actions of the same moment, since nulls sort first.
    so_far = Window.partitionBy("user_id", "__bucket").orderBy("__time", "__action").rowsBetween(Window.unboundedPreceding, 0)
    found = done.unionByName(asked, allowMissingColumns=True).withColumn("query", F.max("query").over(so_far)).where("__action")
    fresh = micros_between(F.col("query.query_time"), "event_time") <= width
    return found.withColumn("query", F.when(fresh, F.col("query"))).drop("__bucket", "__time", "__action")


def rank_results(actions: DataFrame, queries: DataFrame, minutes: int = 30, top: int = 10) -> DataFrame:
    """The ``top`` products of each term by the number of users who went on to them within ``minutes``.

    ``actions`` are user_id, event_time and product_id; ``queries`` are cleaned.
    An action counts for its user's latest query only, so one without a term hides those before it.
    """
    known = lambda time: F.col("user_id").isNotNull() & F.col(time).isNotNull()
    led = with_latest_query(actions.where(known("event_time")), queries.where(known("query_time")), minutes)
    users = led.where("query.term is not null").select("query.term", "product_id", "user_id").distinct() \
        .groupBy("term", "product_id").agg(F.count("*").alias("users"))
    place = Window.partitionBy("term").orderBy(F.col("users").desc(), "product_id")
    return users.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top).select("term", "rank", "product_id", "users")


def search_result_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per search term, the ten products that most users opened, put in the cart or bought after it."""
    from docmarts.plans.events import ENGAGEMENT_TYPES, events
    actions = events(spark, source_dir).where(F.col("event_type").isin(*ENGAGEMENT_TYPES)) \
        .select("user_id", "event_time", parse_details("details")["product_id"].alias("product_id")).where("product_id is not null")
    return rank_results(actions, search_queries(spark, source_dir))


SEARCH_RESULT_RANKING_SQL = f"""
WITH q AS (
    SELECT user_id, query_time, term FROM ({CLEAN_QUERIES_SQL}) WHERE user_id IS NOT NULL AND query_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, query_time ORDER BY query_id DESC) = 1),
e AS (
    SELECT user_id, event_time, {json_field('details', 'product_id', 'bigint')} AS product_id
    FROM ({CLEAN_EVENTS_SQL}) WHERE event_type IN ('view', 'add_to_cart', 'purchase'))
SELECT term, row_number() OVER (PARTITION BY term ORDER BY count(DISTINCT e.user_id) DESC, product_id)::INTEGER AS rank,
       product_id, count(DISTINCT e.user_id) AS users
FROM e ASOF JOIN q ON e.user_id = q.user_id AND e.event_time >= q.query_time
WHERE product_id IS NOT NULL AND term IS NOT NULL AND event_time <= query_time + INTERVAL 30 MINUTES
GROUP BY term, product_id QUALIFY rank <= 10
"""
