"""Recommendation analytics: catalog coverage, hit rate and distinct products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmarts.functions.numbers import ratio_half_up
from docmarts.operators.cleaning import dedup_latest, distinct_documents
from docmarts.operators.pairs import pair_counts
from docmarts.plans.common import raw
from docmarts.plans.events import ENGAGEMENT_TYPES, events, with_details
from docmarts.plans.reference_sql import CLEAN_EVENTS_SQL, json_field
from docmarts.session import saved


def _pairs(docs: DataFrame) -> DataFrame:
    return docs.select("model_version", "user_id", F.explode("recommended_products").alias("product_id")) \
        .where(F.col("product_id").isNotNull())


def recommendation_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per model version: users served, distinct products, those in the catalog, catalog share."""
    docs = distinct_documents(raw(spark, source_dir, "user_recommendations"))
    catalog = raw(spark, source_dir, "product_price_history").select("product_id").distinct()
    catalog_size = catalog.count()
    users = docs.groupBy("model_version").agg(
        F.count_distinct(F.when(F.size("recommended_products") > 0, F.col("user_id"))).alias("users"))
    products = _pairs(docs).select("model_version", "product_id").distinct()
    flagged = products.join(catalog.withColumn("__in", F.lit(True)), "product_id", "left")
    counts = flagged.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("products"), F.count("__in").alias("in_catalog"))
    out = users.join(counts, users["model_version"].eqNullSafe(counts["model_version"]), "left") \
        .select(users["model_version"], "users",
                F.coalesce("products", F.lit(0)).alias("products"),
                F.coalesce("in_catalog", F.lit(0)).alias("in_catalog"))
    return out.withColumn("coverage", ratio_half_up("in_catalog", F.lit(catalog_size), 4))


def recommendation_hit_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per model version of users' latest lists: recommended pairs later engaged with."""
    from docmarts.plans.events import ENGAGEMENT_TYPES, events
    from docmarts.functions.details import parse_details
    latest = dedup_latest(raw(spark, source_dir, "user_recommendations"), ["user_id"], ["generated_at", "_seq"])
    pairs = _pairs(latest).distinct()
    engaged = events(spark, source_dir).where(
        F.col("event_type").isin(*ENGAGEMENT_TYPES) & F.col("user_id").isNotNull()) \
        .select("user_id", parse_details("details")["product_id"].alias("product_id")) \
        .where(F.col("product_id").isNotNull()).distinct().withColumn("__hit", F.lit(True))
    scored = pairs.join(engaged, ["user_id", "product_id"], "left")
    per_version = scored.groupBy("model_version").agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("pairs"),
        F.count("__hit").alias("hits"),
    )
    versions = latest.select("model_version").distinct()
    out = versions.join(per_version, versions["model_version"].eqNullSafe(per_version["model_version"]), "left") \
        .select(versions["model_version"],
                *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("users", "pairs", "hits")])
    return out.withColumn("hit_rate", ratio_half_up("hits", "pairs", 4))


def approx_distinct_products_recommended(spark: SparkSession, source_dir: str, rsd: float = 0.005) -> DataFrame:
    """Per model version: documents (exact) and a HyperLogLog++ estimate of distinct products."""
    docs = distinct_documents(raw(spark, source_dir, "user_recommendations"))
    # Counted apart: beside a distinct count Spark would keep a sketch of 50 kB for each document, not for each version.
    documents = docs.groupBy("model_version").agg(F.count("_id").alias("documents"))
    products = docs.select("model_version", F.explode("recommended_products").alias("p")) \
        .groupBy("model_version").agg(F.approx_count_distinct("p", rsd).alias("approx_products"))
    return documents.unionByName(products, allowMissingColumns=True).groupBy("model_version").agg(
        F.max("documents").alias("documents"),
        F.coalesce(F.max("approx_products"), F.lit(0)).cast("double").alias("approx_products"))


def viewed_together(events: DataFrame, top: int = 10) -> DataFrame:
    """For each product the ``top`` others found in most of the same sessions, ties by lower id.

    ``events`` are cleaned events with typed details.  A session holds each
    product once that it viewed, put in the cart or bought.
    """
    held = events.where(F.col("event_type").isin(*ENGAGEMENT_TYPES) & F.col("product_id").isNotNull() & (F.col("session_id") != "")) \
        .select("session_id", "product_id").distinct()
    held = saved(held, "session-products")
    pairs = pair_counts(held, "session_id", "product_id")
    both = pairs.withColumn("ends", F.explode(F.array(
        F.struct(F.col("item").alias("product_id"), F.col("other").alias("other_product_id")),
        F.struct(F.col("other").alias("product_id"), F.col("item").alias("other_product_id"))))).select("ends.*", "together")
    order = Window.partitionBy("product_id").orderBy(F.desc("together"), "other_product_id")
    best = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(held.groupBy("product_id").agg(F.count("*").alias("sessions")), "product_id") \
        .select("product_id", "rank", "other_product_id", F.col("together").alias("sessions_together"), "sessions")


def products_viewed_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products most often found in the same sessions as each product."""
    return viewed_together(with_details(events(spark, source_dir)))


PRODUCTS_VIEWED_TOGETHER_SQL = f"""
WITH e AS ({CLEAN_EVENTS_SQL}),
held AS (
    SELECT DISTINCT session_id, {json_field('details', 'product_id', 'bigint')} AS product_id
    FROM e WHERE event_type IN ('view', 'add_to_cart', 'purchase') AND session_id <> ''),
n AS (SELECT product_id, count(*) AS sessions FROM held GROUP BY 1)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS sessions_together, any_value(n.sessions) AS sessions,
       row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INTEGER AS rank
FROM held a JOIN held b ON a.session_id = b.session_id AND a.product_id <> b.product_id JOIN n ON n.product_id = a.product_id
GROUP BY a.product_id, b.product_id QUALIFY rank <= 10
"""
