"""Each building block of the loads and marts as a job of its own.

Every function applies one step to the whole of a raw table (or to the
staged rows derived from it), so a step can be run, inspected and timed in
isolation.  The loads and marts compose the same functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmarts.functions.numbers import minutes_half_up
from docmarts.functions.text import array_to_text
from docmarts.functions.times import format_day_first, format_month, micros_between, parse_utc_strict
from docmarts.operators.cleaning import (
    conform, dedup_first, drop_incomplete, explode_with_position, fill_blanks, flatten_struct,
)
from docmarts.plans.common import raw, raw_path, staged_rows
from docmarts.plans.marts import support_efficiency_daily
from docmarts.plans.staging import SPECS, replicate
from docmarts.plans.warehouse import build_mart, load
from docmarts.session import run_dir, saved
from docmarts.sinks.tables import Layout, replace_table
from docmarts.sinks.warehouse import Warehouse
from docmarts.sources.collections import read_collection, read_table


def scan_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All session documents, nesting intact, declared types applied."""
    return raw(spark, source_dir, "user_sessions")


def infer_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket documents exported as JSON Lines and read back with an inferred schema.

    The union of the documents' fields becomes the columns; declared fields
    keep their declared types.
    """
    path = f"{run_dir(spark, 'json_export')}/support_tickets"
    raw(spark, source_dir, "support_tickets").write.json(path)
    return read_collection(spark, path, "support_tickets", fmt="json")


def scan_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged ticket table, written by its load and read back by layer and name."""
    warehouse = Warehouse(spark, run_dir(spark, "warehouse"))
    load(warehouse, raw(spark, source_dir, "support_tickets"), "support_tickets")
    return warehouse.read("source", "support_tickets")


def sink_replace(spark: SparkSession, source_dir: str) -> DataFrame:
    """The event table after the same load replaced it twice (same rows as once)."""
    path = f"{run_dir(spark, 'staged')}/event_logs"
    for _ in range(2):
        replicate(spark, raw_path(source_dir, "event_logs"), path, "event_logs")
    return read_table(spark, path)


def sink_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """The price table after the same load appended twice (every row twice), with load ids."""
    path = f"{run_dir(spark, 'staged')}/product_price_history"
    for _ in range(2):
        replicate(spark, raw_path(source_dir, "product_price_history"), path, "product_price_history")
    return read_table(spark, path)


def sink_skip_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    """The session table after a load of no documents: the earlier load's rows, unchanged."""
    path = f"{run_dir(spark, 'staged')}/user_sessions"
    docs = raw(spark, source_dir, "user_sessions")
    replicate(spark, raw_path(source_dir, "user_sessions"), path, "user_sessions", raw=docs)
    result = replicate(spark, raw_path(source_dir, "user_sessions"), path, "user_sessions", raw=docs.limit(0))
    return result.table


def materialize_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The support efficiency mart built from its source table, stored in layer ``mart`` and read back in day order."""
    warehouse = Warehouse(spark, run_dir(spark, "warehouse"))
    load(warehouse, raw(spark, source_dir, "support_tickets"), "support_tickets")
    build_mart(warehouse, "support_efficiency_mart")
    return warehouse.read("mart", "support_efficiency_mart").orderBy(F.col("created_date").asc_nulls_last())


def layout_for_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corrected user mart stored range-partitioned and sorted by user id, read back."""
    from docmarts.plans.marts import mart_user_activity_corrected
    path = f"{run_dir(spark, 'mart')}/user_activity_mart"
    replace_table(mart_user_activity_corrected(spark, source_dir), path, Layout(cluster_by=("user_id",)))
    return read_table(spark, path)


def drop_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Session documents without the storage id."""
    return raw(spark, source_dir, "user_sessions").drop("_id")


def rename_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recommendation elements with the list column renamed to its element name."""
    df = raw(spark, source_dir, "user_recommendations").drop("_id")
    return explode_with_position(df, "recommended_products", "recommended_product").drop("__pos")


def conform_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket documents projected to the staged column list, absent columns as nulls."""
    spec = SPECS["support_tickets"]
    docs = raw(spark, source_dir, "support_tickets")
    return conform(docs.withColumns({c: parse_utc_strict(c, c) for c in spec.times}), spec.columns)


def dedup_keep_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first document (lowest ``_seq``) of every event id, whole."""
    return dedup_first(raw(spark, source_dir, "event_logs"), ["event_id"])


def fill_blanks_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """Session documents with null text replaced by ''."""
    return fill_blanks(raw(spark, source_dir, "user_sessions").drop("_id"))


def drop_incomplete_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price elements, one row each, without rows holding a null or NaN."""
    df = raw(spark, source_dir, "product_price_history").drop("_id")
    rows = flatten_struct(explode_with_position(df, "price_changes", "change"), "change")
    return drop_incomplete(rows)


def array_to_text_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """Session lists joined as text ('' for null or empty lists)."""
    df = raw(spark, source_dir, "user_sessions")
    return df.select("_seq", "session_id", array_to_text("pages_visited").alias("pages_visited"),
                     array_to_text("actions").alias("actions"))


def explode_array(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per recommended product with its position; empty lists give one null row."""
    df = raw(spark, source_dir, "user_recommendations").select("_seq", "user_id", "recommended_products")
    return explode_with_position(df, "recommended_products", "recommended_product", "position")


def flatten_struct_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price elements with their date and price lifted to columns."""
    df = raw(spark, source_dir, "product_price_history").select("_seq", "product_id", "price_changes")
    return flatten_struct(explode_with_position(df, "price_changes", "change", "position"), "change")


def parse_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event time text parsed to UTC timestamps ('' and null give null, malformed text fails)."""
    return raw(spark, source_dir, "event_logs").select(
        "_seq", "event_id", "timestamp", parse_utc_strict("timestamp", "timestamp").alias("event_time"))


def to_date_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar day of each staged ticket's creation."""
    return staged_rows(spark, source_dir, "support_tickets").select(
        "ticket_id", "created_at", F.to_date("created_at").alias("created_date"))


def format_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month label and day-first label of each staged session's start."""
    return staged_rows(spark, source_dir, "user_sessions").select(
        "_seq", "start_time", format_month("start_time").alias("month"),
        format_day_first("start_time").alias("label"))


def duration_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signed fractional minutes of each staged session (null without both ends)."""
    return staged_rows(spark, source_dir, "user_sessions").select(
        "_seq", "start_time", "end_time",
        (micros_between("start_time", "end_time") / F.lit(60_000_000.0)).alias("minutes"))


def round_half_up(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean session minutes per user, rounded to 2 decimals half away from zero (exactly)."""
    s = staged_rows(spark, source_dir, "user_sessions")
    us = micros_between("start_time", "end_time")
    return s.groupBy("user_id").agg(F.sum(us.cast("decimal(38,0)")).alias("__us"), F.count(us).alias("__n")) \
        .select("user_id", minutes_half_up("__us", "__n").alias("avg_minutes"))


def join_left(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged sessions left-joined to their user's query count; unmatched sessions stay.

    The counts are stored first: Spark can then split the sessions of a heavy user over tasks.
    """
    s = staged_rows(spark, source_dir, "user_sessions").select("_seq", "session_id", "user_id")
    q = staged_rows(spark, source_dir, "search_queries").groupBy("user_id").agg(F.count(F.lit(1)).alias("queries"))
    return s.join(saved(q, "query-counts"), "user_id", "left")


def join_left_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per session user: each side's row count and the rows the three left joins would give.

    The chained join repeats each session once per combination of the user's
    other rows; the count is computed from per-user counts, not by joining.
    """
    def per_user(name: str, alias: str) -> DataFrame:
        return staged_rows(spark, source_dir, name).where(F.col("user_id").isNotNull()) \
            .groupBy("user_id").agg(F.count(F.lit(1)).alias(alias))
    s = staged_rows(spark, source_dir, "user_sessions").groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"))
    out = s
    for name, alias in [("search_queries", "queries"), ("support_tickets", "tickets"),
                        ("user_recommendations", "recommendations")]:
        out = out.join(per_user(name, alias), "user_id", "left")
    m = F.lit(1).cast("decimal(38,0)")
    for c in ("queries", "tickets", "recommendations"):
        m = m * F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(1))
    return out.select("user_id", "sessions",
                      *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("queries", "tickets", "recommendations")],
                      (F.col("sessions") * m).cast("decimal(38,0)").alias("joined_rows"))


def agg_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-null ticket ids per issue type."""
    return staged_rows(spark, source_dir, "support_tickets").groupBy("issue_type").agg(
        F.count("ticket_id").alias("tickets"))


def agg_by_expressions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket counts grouped by computed day, month and issue type (null is a group)."""
    return staged_rows(spark, source_dir, "support_tickets").groupBy(
        F.to_date("created_at").alias("created_date"), format_month("created_at").alias("created_month"),
        "issue_type").agg(F.count("ticket_id").alias("tickets"))


def agg_count_if(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per issue type: tickets whose status is exactly open, pending, closed."""
    t = staged_rows(spark, source_dir, "support_tickets")
    return t.groupBy("issue_type").agg(*[F.count_if(F.col("status") == s).alias(s) for s in
                                         ("open", "pending", "closed")])


def agg_count_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: distinct search queries (exact)."""
    return staged_rows(spark, source_dir, "search_queries").groupBy("user_id").agg(
        F.count_distinct("query_id").alias("queries"))


def agg_min_max(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: earliest session start and latest session end."""
    return staged_rows(spark, source_dir, "user_sessions").groupBy("user_id").agg(
        F.min("start_time").alias("first_start"), F.max("end_time").alias("last_end"))


def agg_sum_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: sum and mean of session minutes (nulls skipped)."""
    us = micros_between("start_time", "end_time")
    sums = staged_rows(spark, source_dir, "user_sessions").groupBy("user_id").agg(
        F.sum(us.cast("decimal(38,0)")).cast("double").alias("us"), F.count(us).alias("n"))
    minutes = F.col("us") / 60_000_000.0
    return sums.select("user_id", minutes.alias("total_minutes"), (minutes / F.nullif("n", F.lit(0))).alias("avg_minutes"))


def agg_avg_if(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per issue type: mean resolution minutes over closed tickets (null when none)."""
    t = staged_rows(spark, source_dir, "support_tickets")
    us = micros_between("created_at", "updated_at")
    closed = F.col("status") == "closed"
    return t.groupBy("issue_type").agg(F.sum(F.when(closed, us).cast("decimal(38,0)")).alias("__us"),
                                       F.count(F.when(closed, us)).alias("__n")) \
        .select("issue_type", minutes_half_up("__us", "__n").alias("avg_resolution_minutes"))


def audit_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows extracted, transformed and loaded by each of the seven loads."""
    from docmarts.plans.refresh import replicate_all_collections
    return replicate_all_collections(spark, source_dir)


def window_partition_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily ticket counts, each row carrying its month and issue type's total."""
    daily = support_efficiency_daily(staged_rows(spark, source_dir, "support_tickets"))
    return daily.withColumn("monthly_total_tickets",
                            F.sum("total_tickets").over(Window.partitionBy("created_month", "issue_type")))


def sort_nulls_last(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily ticket rows sorted by day ascending, rows without a day last."""
    daily = support_efficiency_daily(staged_rows(spark, source_dir, "support_tickets"))
    return daily.orderBy(F.col("created_date").asc_nulls_last())
