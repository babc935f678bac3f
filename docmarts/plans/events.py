"""Event-log analytics.

Every job starts from ``clean_events``: one row per ``event_id`` (lowest
``_seq``), the time parsed to UTC and the event type trimmed and lower-cased.
That dedup is the one unavoidable shuffle of the raw log; everything after it
aggregates with map-side partial aggregation.  Distinct-user counts are
planned by Spark as a two-level aggregate (first on the group and user, then
on the group), so a single heavy user never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmarts.functions.details import parse_details
from docmarts.functions.numbers import ratio_half_up
from docmarts.functions.text import normalize_label
from docmarts.functions.times import parse_utc
from docmarts.operators.cleaning import dedup_first
from docmarts.plans.common import raw

ENGAGEMENT_TYPES = ("view", "add_to_cart", "purchase")


def clean_events(events_raw: DataFrame) -> DataFrame:
    """One row per event id (lowest ``_seq``) with ``event_time`` (UTC) and a normalised type."""
    first = dedup_first(events_raw, ["event_id"])
    return first.select(
        "event_id", "_seq", "user_id", "session_id", "details",
        parse_utc("timestamp").alias("event_time"),
        normalize_label("event_type").alias("event_type"),
    )


def events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned events of the raw event log in ``source_dir``."""
    return clean_events(raw(spark, source_dir, "event_logs"))


def with_details(df: DataFrame) -> DataFrame:
    """Add the typed fields of the JSON details as columns."""
    d = parse_details("details")
    return df.withColumn("__d", d).select("*", "__d.*").drop("__d")


def daily_active_users_of(ev: DataFrame) -> DataFrame:
    timed = ev.where(F.col("event_time").isNotNull())
    return timed.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("active_users"),
        F.count_if(F.col("user_id").isNull()).alias("anonymous_events"),
    )


def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct active users, events and anonymous events per UTC day."""
    return daily_active_users_of(events(spark, source_dir))


def approx_daily_distinct_users(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per day: HyperLogLog++ estimate of distinct users (relative error ``rsd``), exact events."""
    timed = events(spark, source_dir).where(F.col("event_time").isNotNull())
    return timed.groupBy(F.to_date("event_time").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"),
        F.count(F.lit(1)).alias("events"),
    )


def event_type_hourly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events and distinct users per UTC hour and event type ('unknown' when missing)."""
    ev = events(spark, source_dir).where(F.col("event_time").isNotNull())
    etype = F.when(F.coalesce(F.col("event_type"), F.lit("")) == "", F.lit("unknown")) \
        .otherwise(F.col("event_type"))
    return ev.groupBy(
        F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("hour"),
        etype.alias("event_type"),
    ).agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))


def product_daily_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Views, cart additions, purchases and distinct users per product and UTC day."""
    ev = events(spark, source_dir).where(
        F.col("event_time").isNotNull() & F.col("event_type").isin(*ENGAGEMENT_TYPES))
    ev = ev.withColumn("product_id", parse_details("details")["product_id"]) \
        .where(F.col("product_id").isNotNull())
    return ev.groupBy("product_id", F.to_date("event_time").alias("day")).agg(
        F.count_if(F.col("event_type") == "view").alias("views"),
        F.count_if(F.col("event_type") == "add_to_cart").alias("carts"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        F.count_distinct("user_id").alias("users"),
    )


def purchases(ev: DataFrame) -> DataFrame:
    """Purchase events with a time, a numeric amount and a currency (trimmed, upper-cased)."""
    p = with_details(ev.where((F.col("event_type") == "purchase") & F.col("event_time").isNotNull()))
    return p.where(F.col("amount").isNotNull() & F.col("currency").isNotNull()) \
        .withColumn("currency", F.upper(F.trim("currency")))


def purchase_revenue_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases, buyers and exact revenue (2 decimals) per UTC day and currency."""
    p = purchases(events(spark, source_dir))
    return p.groupBy(F.to_date("event_time").alias("day"), "currency").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("user_id").alias("buyers"),
        F.round(F.sum(F.col("amount").cast("decimal(38,10)")), 2).cast("double").alias("revenue"),
    )


def session_flags(ev: DataFrame) -> DataFrame:
    """Per logged session id: its day (UTC date of the earliest event) and step flags."""
    counted = ev.where(F.col("event_time").isNotNull() & F.col("session_id").isNotNull()
                       & (F.col("session_id") != ""))
    return counted.groupBy("session_id").agg(
        F.to_date(F.min("event_time")).alias("day"),
        F.max(F.col("event_type") == "view").alias("has_view"),
        F.max(F.col("event_type") == "add_to_cart").alias("has_cart"),
        F.max(F.col("event_type") == "purchase").alias("has_purchase"),
    )


def session_funnel_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions per day with a view, with view and cart, and with all three steps."""
    s = session_flags(events(spark, source_dir))
    view = F.coalesce(F.col("has_view"), F.lit(False))
    cart = view & F.coalesce(F.col("has_cart"), F.lit(False))
    bought = cart & F.coalesce(F.col("has_purchase"), F.lit(False))
    return s.groupBy("day").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(view).alias("viewed"),
        F.count_if(cart).alias("carted"),
        F.count_if(bought).alias("purchased"),
    )


def cart_abandonment_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: sessions with a cart addition, those without purchase, and their rate."""
    s = session_flags(events(spark, source_dir)).where(F.col("has_cart"))
    out = s.groupBy("day").agg(
        F.count(F.lit(1)).alias("carted"),
        F.count_if(~F.coalesce(F.col("has_purchase"), F.lit(False))).alias("abandoned"),
    )
    return out.withColumn("abandon_rate", ratio_half_up("abandoned", "carted", 4))


def event_details_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per event id with its JSON details as typed columns."""
    first = dedup_first(raw(spark, source_dir, "event_logs"), ["event_id"])
    d = parse_details("details")
    return first.select("event_id", *[d[n].alias(n) for n in
                                      ("product_id", "qty", "amount", "currency", "page", "query", "retry")])


def sessions_from_events_of(ev: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    from docmarts.operators.ordered import sessionize
    return sessionize(ev, "user_id", "event_time", gap_minutes).select(
        "user_id", "session_index", "session_start", "session_end", "events")


def sessions_from_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions rebuilt from the event log per user with a 30-minute inactivity gap."""
    return sessions_from_events_of(events(spark, source_dir))


def user_retention_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly cohorts (week of first event) and how many are active each later week."""
    from docmarts.operators.ordered import week_start
    ev = events(spark, source_dir).where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    user_weeks = ev.select("user_id", week_start("event_time").alias("week")).distinct()
    cohorts = user_weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    active = user_weeks.join(cohorts, "user_id").groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    ).agg(F.count(F.lit(1)).alias("active_users"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "active_users", "cohort_size")


def late_arrival_report(spark: SparkSession, source_dir: str, late_minutes: float = 60.0) -> DataFrame:
    """Per UTC day: events, those arriving over an hour behind earlier-arrived events, max lateness."""
    from docmarts.functions.numbers import minutes_half_up
    from docmarts.functions.times import micros_between
    from docmarts.operators.cleaning import distinct_documents
    from docmarts.operators.ordered import max_before
    docs = distinct_documents(raw(spark, source_dir, "event_logs")) \
        .select("_seq", parse_utc("timestamp").alias("event_time")) \
        .where(F.col("event_time").isNotNull())
    ordered = max_before(docs, "_seq", "event_time", alias="seen_max")
    shortfall = micros_between("event_time", "seen_max")
    late = shortfall > int(late_minutes * 60_000_000)
    return ordered.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(late).alias("late"),
        F.max(F.when(late, shortfall)).alias("__max_us"),
    ).withColumn("max_lateness_minutes", minutes_half_up("__max_us")).drop("__max_us")
