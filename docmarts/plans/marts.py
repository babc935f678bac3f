"""The marts, built from staged tables.

Support efficiency: daily ticket counts by status and mean resolution time per
issue type, each row carrying its month's totals.  One partial/final
aggregate, then a window over the (small) daily rows, then a sort.

User activity: one row per user with sessions.  The published mart is
defined as an aggregate over three one-to-many left joins, which repeats every session
``m = max(q,1) * max(t,1) * max(r,1)`` times (q, t, r: the user's query,
ticket and recommendation rows).  Counts and sums grow by ``m``; min, max,
mean and distinct counts do not.  So each side is reduced to one row per user
first (eager aggregation) and the multiplicity is applied arithmetically:
the joined rows are never built.  The per-user rows of the four sides are
combined by a union and one grouping on ``user_id`` instead of three joins.

Product activity: one row per product with its demand, reviews and last price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docmarts.functions.details import parse_details
from docmarts.functions.numbers import minutes_half_up
from docmarts.functions.text import normalize_label
from docmarts.functions.times import format_day_first, format_month, micros_between
from docmarts.plans.reference_sql import STAGED_EVENT_LOGS_SQL, STAGED_MODERATION_QUEUE_SQL, STAGED_PRICE_HISTORY_SQL, json_field

DEC = "decimal(38,0)"

SUPPORT_EFFICIENCY_COLUMNS = [
    "created_date", "created_month", "issue_type", "total_tickets", "open_tickets",
    "pending_tickets", "closed_tickets", "avg_resolution_time_minutes",
    "monthly_total_tickets", "monthly_open_tickets", "monthly_pending_tickets",
    "monthly_closed_tickets",
]

USER_ACTIVITY_COLUMNS = [
    "user_id", "total_sessions", "first_session_start_time", "last_session_end_time",
    "avg_session_duration_minutes", "total_session_duration_minutes",
    "search_queries_count", "support_tickets_count", "recommended_products_count",
]


def support_efficiency_daily(tickets: DataFrame) -> DataFrame:
    """Daily counts per (created_date, issue_type), before the monthly window."""
    closed = F.col("status") == "closed"
    us = micros_between("created_at", "updated_at")
    return (
        tickets
        .groupBy(F.to_date("created_at").alias("created_date"),
                 format_month("created_at").alias("created_month"),
                 F.col("issue_type"))
        .agg(
            F.count("ticket_id").alias("total_tickets"),
            F.count_if(F.col("status") == "open").alias("open_tickets"),
            F.count_if(F.col("status") == "pending").alias("pending_tickets"),
            F.count_if(closed).alias("closed_tickets"),
            F.sum(F.when(closed, us).cast(DEC)).alias("__closed_us"),
            F.count(F.when(closed, us)).alias("__closed_n"),
        )
        .withColumn("avg_resolution_time_minutes", minutes_half_up("__closed_us", "__closed_n"))
        .drop("__closed_us", "__closed_n")
    )


def support_efficiency(tickets: DataFrame) -> DataFrame:
    """The support efficiency mart from staged tickets, sorted by day (nulls last)."""
    daily = support_efficiency_daily(tickets)
    month = Window.partitionBy("created_month", "issue_type")
    counts = ["total_tickets", "open_tickets", "pending_tickets", "closed_tickets"]
    out = daily.withColumns({f"monthly_{c}": F.sum(c).over(month).cast("bigint") for c in counts})
    return out.select(*SUPPORT_EFFICIENCY_COLUMNS).orderBy(F.col("created_date").asc_nulls_last())


def _distinct_per_user(df: DataFrame, id_col: str, prefix: str) -> DataFrame:
    """Per non-null user: row count and distinct non-null ids.

    Grouping on (user, id) first spreads a heavy user over many tasks; the
    second grouping then sees at most one partial row per task and user.
    """
    pairs = (df.where(F.col("user_id").isNotNull())
             .groupBy("user_id", id_col).agg(F.count(F.lit(1)).alias("__rows")))
    return pairs.groupBy("user_id").agg(
        F.sum("__rows").alias(f"{prefix}_rows"),
        F.count(id_col).alias(f"{prefix}_ids"),
    )


def user_activity(sessions: DataFrame, queries: DataFrame, tickets: DataFrame,
                  recommendations: DataFrame, multiply: bool = True) -> DataFrame:
    """The user activity mart from staged tables.

    ``multiply=True`` gives the join-then-aggregate definition, session count and
    total duration multiplied by the other sides' row counts; ``False`` gives
    true per-user totals.  Null ``user_id`` is one row and matches nothing.
    """
    us = micros_between("start_time", "end_time")
    s = sessions.groupBy("user_id").agg(
        F.count("session_id").alias("s_rows"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"),
        F.sum(us.cast(DEC)).alias("dur_us"),
        F.count(us).alias("dur_n"),
    )
    q = _distinct_per_user(queries, "query_id", "q")
    t = _distinct_per_user(tickets, "ticket_id", "t")
    r = _distinct_per_user(recommendations, "recommended_product", "r")

    sides = {
        "s": (s, ["s_rows", "first_start", "last_end", "dur_us", "dur_n"]),
        "q": (q, ["q_rows", "q_ids"]),
        "t": (t, ["t_rows", "t_ids"]),
        "r": (r, ["r_rows", "r_ids"]),
    }
    types = {}
    for frame, cols in sides.values():
        for f in frame.schema.fields:
            types[f.name] = f.dataType
    parts = []
    for name, (frame, cols) in sides.items():
        sel = [F.col("user_id"), F.lit(name == "s").alias("__has_s")]
        for _, (_, other_cols) in sides.items():
            for c in other_cols:
                sel.append(F.col(c) if c in cols else F.lit(None).cast(types[c]).alias(c))
        parts.append(frame.select(*sel))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    # Null user ids occur only in the session part (the others filter them),
    # so the null group holds that user's sessions alone.
    per_user = stacked.groupBy("user_id").agg(
        F.max("__has_s").alias("__has_s"),
        *[F.max(c).alias(c) for c in ["s_rows", "first_start", "last_end", "dur_us", "dur_n",
                                      "q_rows", "q_ids", "t_rows", "t_ids", "r_rows", "r_ids"]],
    ).where(F.col("__has_s"))

    def at_least_one(c: str):
        return F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(1)).cast(DEC)

    m = (at_least_one("q_rows") * at_least_one("t_rows") * at_least_one("r_rows")) if multiply else F.lit(1).cast(DEC)
    return per_user.select(
        F.col("user_id"),
        (F.col("s_rows").cast(DEC) * m).cast("bigint").alias("total_sessions"),
        format_day_first("first_start").alias("first_session_start_time"),
        format_day_first("last_end").alias("last_session_end_time"),
        minutes_half_up("dur_us", "dur_n").alias("avg_session_duration_minutes"),
        minutes_half_up(F.col("dur_us") * m).alias("total_session_duration_minutes"),
        F.coalesce(F.col("q_ids"), F.lit(0)).cast("bigint").alias("search_queries_count"),
        F.coalesce(F.col("t_ids"), F.lit(0)).cast("bigint").alias("support_tickets_count"),
        F.coalesce(F.col("r_ids"), F.lit(0)).cast("bigint").alias("recommended_products_count"),
    )


def mart_support_efficiency(spark, source_dir: str) -> DataFrame:
    """Support efficiency mart over the cleaned tickets of ``source_dir``."""
    from docmarts.plans.common import staged_rows
    return support_efficiency(staged_rows(spark, source_dir, "support_tickets"))


def _user_activity_job(spark, source_dir: str, multiply: bool) -> DataFrame:
    from docmarts.plans.common import staged_rows
    return user_activity(
        staged_rows(spark, source_dir, "user_sessions"),
        staged_rows(spark, source_dir, "search_queries"),
        staged_rows(spark, source_dir, "support_tickets"),
        staged_rows(spark, source_dir, "user_recommendations"),
        multiply=multiply,
    )


def mart_user_activity(spark, source_dir: str) -> DataFrame:
    """User activity mart by its join-then-aggregate definition (session totals multiplied)."""
    return _user_activity_job(spark, source_dir, True)


def mart_user_activity_corrected(spark, source_dir: str) -> DataFrame:
    """User activity mart with true per-user session totals."""
    return _user_activity_job(spark, source_dir, False)


def product_activity(events: DataFrame, reviews: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per product: views, cart additions, purchases, buyers, reviews and the last listed price.

    Takes the staged tables.  Prices may be there several times, since their
    loads append.  Events are counted per product, type and user before they
    meet the other tables, which spreads a bestseller over many tasks.
    """
    kind = normalize_label("event_type")
    acts = events.select(parse_details("details")["product_id"].alias("product_id"), kind.alias("kind"), "user_id") \
        .where(F.col("kind").isin("view", "add_to_cart", "purchase")).groupBy("product_id", "kind", "user_id").agg(F.count("*").alias("number"))
    written = reviews.groupBy("product_id", F.when(F.col("flags") != "", "flagged").otherwise("clean").alias("kind")) \
        .agg(F.count("*").alias("number"))
    # The least of these is the latest price, the lowest of its day, and then the first currency.
    listed = prices.groupBy("product_id").agg(F.min(F.struct(
        (-F.unix_micros(F.col("date").cast("timestamp"))).alias("age"), "price", "currency")).alias("last"))
    parts = acts.unionByName(written, allowMissingColumns=True).unionByName(listed, allowMissingColumns=True)

    def number(*kinds):
        return F.coalesce(F.sum(F.when(F.col("kind").isin(*kinds), F.col("number"))), F.lit(0))

    return parts.where("product_id is not null").groupBy("product_id").agg(
        number("view").alias("views"), number("add_to_cart").alias("carts"), number("purchase").alias("purchases"),
        F.count(F.when(F.col("kind") == "purchase", F.col("user_id"))).alias("buyers"),
        number("flagged", "clean").alias("reviews"), number("flagged").alias("flagged_reviews"), F.min("last").alias("last"),
    ).select("*", F.col("last.price").alias("last_price"), F.col("last.currency").alias("currency")).drop("last")


PRODUCT_MART_SQL = f"""
WITH e AS (
    SELECT {json_field('details', 'product_id', 'bigint')} AS product_id, lower(trim(event_type)) AS kind, user_id
    FROM ({STAGED_EVENT_LOGS_SQL}) WHERE kind IN ('view', 'add_to_cart', 'purchase')),
r AS (SELECT product_id, flags FROM ({STAGED_MODERATION_QUEUE_SQL})),
p AS (
    SELECT product_id, price, currency FROM ({STAGED_PRICE_HISTORY_SQL})
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY date DESC, price, currency) = 1)
SELECT product_id, coalesce(views, 0) AS views, coalesce(carts, 0) AS carts, coalesce(purchases, 0) AS purchases,
       coalesce(buyers, 0) AS buyers, coalesce(reviews, 0) AS reviews, coalesce(flagged_reviews, 0) AS flagged_reviews,
       price AS last_price, currency
FROM (SELECT product_id, count(*) FILTER (WHERE kind = 'view') AS views, count(*) FILTER (WHERE kind = 'add_to_cart') AS carts,
             count(*) FILTER (WHERE kind = 'purchase') AS purchases, count(DISTINCT user_id) FILTER (WHERE kind = 'purchase') AS buyers
      FROM e GROUP BY ALL)
FULL JOIN (SELECT product_id, count(*) AS reviews, count(*) FILTER (WHERE flags <> '') AS flagged_reviews FROM r GROUP BY ALL) USING (product_id)
FULL JOIN p USING (product_id) WHERE product_id IS NOT NULL
"""
