"""Reports across collections: user profiles, key skew, replays and raw data quality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmarts.functions.numbers import exact_decimal, ratio_half_up
from docmarts.functions.times import bad_time_text, parse_utc
from docmarts.operators.cleaning import distinct_documents
from docmarts.operators.ordered import with_lower_count
from docmarts.plans.common import raw, raw_path
from docmarts.plans.events import events, purchases
from docmarts.plans.reference_sql import CLEAN_EVENTS_SQL, json_field
from docmarts.session import saved
from docmarts.sources.collections import COLLECTIONS

USER_TABLES = ["event_logs", "user_sessions", "search_queries", "support_tickets",
               "moderation_queue", "user_recommendations"]

# Business key of each collection.
BUSINESS_KEYS = {
    "event_logs": "event_id",
    "user_sessions": "session_id",
    "search_queries": "query_id",
    "support_tickets": "ticket_id",
    "moderation_queue": "review_id",
    "product_price_history": "product_id",
    "user_recommendations": "user_id",
}

# Columns holding ISO 8601 time text.
TIME_TEXT_COLUMNS = {"timestamp", "start_time", "end_time", "created_at", "updated_at", "submitted_at"}


def _activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """(user_id, kind, item, t_first, t_last) for every user-owned item of every table."""
    def rows(name, kind, item, times):
        df = raw(spark, source_dir, name).where(F.col("user_id").isNotNull())
        parsed = [parse_utc(t) for t in times]
        lo = F.least(*parsed) if len(parsed) > 1 else (parsed[0] if parsed else F.lit(None))
        hi = F.greatest(*parsed) if len(parsed) > 1 else (parsed[0] if parsed else F.lit(None))
        return df.select("user_id", F.lit(kind).alias("kind"), item.cast("string").alias("item"),
                         lo.cast("timestamp_ntz").alias("t_first"), hi.cast("timestamp_ntz").alias("t_last"))

    session = F.when(F.col("session_id") != "", F.col("session_id"))
    parts = [
        rows("event_logs", "events", F.col("event_id"), ["timestamp"]),
        rows("user_sessions", "sessions", session, ["start_time", "end_time"]),
        rows("search_queries", "queries", F.col("query_id"), ["timestamp"]),
        rows("support_tickets", "tickets", F.col("ticket_id"), ["created_at", "updated_at"]),
        rows("moderation_queue", "reviews", F.col("review_id"), ["submitted_at"]),
    ]
    recs = raw(spark, source_dir, "user_recommendations").where(F.col("user_id").isNotNull()) \
        .select("user_id", F.lit("recommended").alias("kind"),
                F.explode_outer(F.transform("recommended_products", lambda x: x.cast("string"))).alias("item"),
                F.lit(None).cast("timestamp_ntz").alias("t_first"),
                F.lit(None).cast("timestamp_ntz").alias("t_last"))
    out = parts[0]
    for p in parts[1:] + [recs]:
        out = out.unionByName(p)
    return out


def user_360_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per user across all collections: distinct items per kind, first and last seen.

    Items are first reduced per (user, kind, item), which removes repeats and
    spreads a heavy user over many tasks; the per-user grouping then combines
    partial rows map-side.
    """
    kinds = ["sessions", "events", "queries", "tickets", "reviews", "recommended"]
    items = _activity(spark, source_dir).groupBy("user_id", "kind", "item").agg(
        F.min("t_first").alias("t_first"), F.max("t_last").alias("t_last"))
    return items.groupBy("user_id").agg(
        *[F.count(F.when(F.col("kind") == k, F.col("item"))).alias(k) for k in kinds],
        F.min("t_first").alias("first_seen"),
        F.max("t_last").alias("last_seen"),
    )


def hot_key_report(spark: SparkSession, source_dir: str, top: int = 5) -> DataFrame:
    """Per table, the ``top`` user ids by share of raw rows (ties by lower id)."""
    counts = None
    for name in USER_TABLES:
        c = raw(spark, source_dir, name).where(F.col("user_id").isNotNull()) \
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("rows")) \
            .withColumn("table_name", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    # One row per table: small by construction, so it is broadcast.
    totals = counts.groupBy("table_name").agg(F.sum("rows").alias("__total"))
    w = Window.partitionBy("table_name").orderBy(F.col("rows").desc(), F.col("user_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "table_name").select(
        "table_name", F.col("rank").cast("int").alias("rank"), "user_id", "rows",
        ratio_half_up("rows", "__total", 4).alias("share"))


def conflicting_replays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business keys that arrive as several differing documents, per collection.

    Documents differ when any field other than ``_id`` and ``_seq`` differs;
    the content is compared by two 64-bit digests of its JSON text, and a key
    has differing documents when the least and greatest digest differ, so no
    distinct count is needed.
    """
    out = None
    for name, key in BUSINESS_KEYS.items():
        docs = distinct_documents(raw(spark, source_dir, name)).where(F.col(key).isNotNull())
        fields = [c for c in docs.columns if c not in ("_id", "_seq")]
        content = F.to_json(F.struct(*[F.col(f"`{c}`") for c in fields]),
                            {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
        digests = [F.xxhash64(content), F.xxhash64(F.lit(1), content)]
        per_key = docs.groupBy(F.col(key).cast("string").alias("key_value")).agg(
            F.count(F.lit(1)).alias("documents"),
            F.min("_seq").alias("first_seq"),
            F.max("_seq").alias("last_seq"),
            *[F.min(d).alias(f"__lo{i}") for i, d in enumerate(digests)],
            *[F.max(d).alias(f"__hi{i}") for i, d in enumerate(digests)],
        ).where("__lo0 <> __hi0 or __lo1 <> __hi1").select(
            F.lit(name).alias("table_name"), "key_value", "documents", "first_seq", "last_seq")
        out = per_key if out is None else out.unionByName(per_key)
    return out


# Added to four times the number of a cell's column.
EMPTY, BAD_TIME = 1, 2


def _quality_cells(c: Column, f: T.StructField, number: int) -> list[Column]:
    """A raw cell as two numbers: its column's with whether it is empty or a bad time, and its value's digest."""
    if isinstance(f.dataType, T.StringType):
        text, empty = c, (c == "")
    elif isinstance(f.dataType, (T.ArrayType, T.MapType)):
        text, empty = F.to_json(c), (F.size(c) == 0)
    elif isinstance(f.dataType, T.StructType):
        text, empty = F.to_json(c), F.lit(False)
    else:
        text, empty = c.cast("string"), F.lit(False)
    bad = bad_time_text(c) if (f.name in TIME_TEXT_COLUMNS and isinstance(f.dataType, T.StringType)) else F.lit(False)
    kind = F.lit(4 * number) + F.when(empty, EMPTY).otherwise(0) + F.when(bad, BAD_TIME).otherwise(0)
    return [kind.alias("kind"), F.when(text.isNotNull(), F.xxhash64(text)).alias("value")]


def raw_quality_report_of(spark: SparkSession, source_dir: str) -> DataFrame:
    names, cells = [], []
    for name in COLLECTIONS:
        # As it lies there: no declared column added, no value cast.
        df = spark.read.option("mergeSchema", True).parquet(raw_path(source_dir, name))
        for f in df.schema.fields:
            # A task reads one column, so it holds the distinct values of that one, not of all.
            cells.append(df.select(*_quality_cells(F.col(f"`{f.name}`"), f, len(names))))
            names.append(F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name")))
    # Grouping on the value first counts distinct values without an Expand
    # and bounds a frequent value to one partial row per task.
    per_value = reduce(DataFrame.union, cells).groupBy("kind", "value").agg(F.count(F.lit(1)).alias("n"))
    having = lambda flag: F.sum(F.when(F.col("kind").bitwiseAND(flag) != 0, F.col("n")).otherwise(0))
    return per_value.groupBy(F.shiftright("kind", 2).alias("number")).agg(
        F.sum("n").alias("total_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        having(EMPTY).alias("empty_count"),
        having(BAD_TIME).alias("bad_time_count"),
        F.count("value").alias("distinct_count"),
    ).withColumn("name", F.get(F.array(*names), F.col("number"))).select("name.table_name", "name.column_name",
             *[F.col(c).cast("bigint").alias(c) for c in
               ("total_rows", "null_count", "empty_count", "bad_time_count", "distinct_count")])


def raw_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per collection and field: rows, nulls, empties, bad time text, distinct values; stored as a table."""
    from docmarts.session import run_dir
    from docmarts.sinks.tables import replace_table
    from docmarts.sources.collections import read_table
    path = f"{run_dir(spark, 'quality')}/raw_quality_report"
    replace_table(raw_quality_report_of(spark, source_dir), path)
    return read_table(spark, path)


def value_scores(bought: DataFrame, levels: int = 5) -> DataFrame:
    """Customers scored 1 to ``levels`` by how recently, how often and for how much they bought, per currency.

    ``bought`` has user_id, currency, event_time and amount, none of them null.
    A score tells which share of the currency's customers has a lower value.
    """
    customers = saved(bought.groupBy("user_id", "currency").agg(
        F.max("event_time").alias("last_purchase"), F.count("*").alias("purchases"),
        F.round(F.sum(exact_decimal("amount")), 2).alias("spent")), "customers")
    sizes = customers.groupBy("currency").agg(F.count("*").alias("__size"))
    scored = customers.join(sizes, "currency")
    for value, score in (("last_purchase", "recency"), ("purchases", "frequency"), ("spent", "money")):
        scored = saved(with_lower_count(scored, "currency", value, "__lower").withColumn(
            score, (1 + F.floor(F.col("__lower") * levels / F.col("__size"))).cast("int")).drop("__lower"), "scores")
    return scored.select("user_id", "currency", "last_purchase", "purchases", F.col("spent").cast("double").alias("spent"),
                         "recency", "frequency", "money")


def customer_value_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer's value scores, from the purchases of the event log."""
    return value_scores(purchases(events(spark, source_dir)).where(F.col("user_id").isNotNull()))


CUSTOMER_VALUE_SCORES_SQL = f"""
WITH e AS ({CLEAN_EVENTS_SQL}),
p AS (
    SELECT user_id, event_time, {json_field('details', 'amount', 'double')} AS amount,
           upper(trim({json_field('details', 'currency', 'string')})) AS currency
    FROM e WHERE event_type = 'purchase' AND event_time IS NOT NULL AND user_id IS NOT NULL),
c AS (
    SELECT user_id, currency, max(event_time) AS last_purchase, count(*) AS purchases,
           round(sum(CAST(amount AS DECIMAL(38, 10))), 2) AS spent
    FROM p WHERE amount IS NOT NULL AND currency IS NOT NULL GROUP BY ALL)
SELECT user_id, currency, last_purchase, purchases, spent::DOUBLE AS spent,
       (1 + 5 * (rank() OVER (PARTITION BY currency ORDER BY last_purchase) - 1) // count(*) OVER g)::INTEGER AS recency,
       (1 + 5 * (rank() OVER (PARTITION BY currency ORDER BY purchases) - 1) // count(*) OVER g)::INTEGER AS frequency,
       (1 + 5 * (rank() OVER (PARTITION BY currency ORDER BY c.spent) - 1) // count(*) OVER g)::INTEGER AS money
FROM c WINDOW g AS (PARTITION BY currency)
"""
