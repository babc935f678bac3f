"""Support-ticket analytics, version history and the current-ticket table.

A ticket is exported once per version.  "First" (lowest ``_seq``) is what the
staged table keeps; "current" is the version with the latest ``updated_at``
(null lowest), ties broken by higher ``_seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmarts.functions.numbers import minutes_half_up, ratio_half_up
from docmarts.functions.text import normalize_label
from docmarts.functions.times import format_month, micros_between, parse_utc
from docmarts.operators.cleaning import dedup_first, dedup_latest, distinct_documents
from docmarts.operators.text_search import most_similar, word_vectors
from docmarts.plans.common import raw, staged_rows
from docmarts.session import saved

TICKET_COLUMNS = ["ticket_id", "user_id", "issue_type", "status", "created_at", "updated_at", "messages"]
DEC = "decimal(38,0)"


def ticket_versions(tickets_raw: DataFrame) -> DataFrame:
    """Ticket documents with parsed times (repeated deliveries kept)."""
    return tickets_raw.withColumns({
        "created_at": parse_utc("created_at"),
        "updated_at": parse_utc("updated_at"),
    })


def current_tickets(versions: DataFrame) -> DataFrame:
    """The current version of each ticket, null text as ''."""
    latest = dedup_latest(versions, ["ticket_id"], ["updated_at", "_seq"])
    return latest.withColumns({
        "issue_type": F.coalesce("issue_type", F.lit("")),
        "status": F.coalesce("status", F.lit("")),
    })


def merge_current(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge ticket versions into a current-ticket table (which keeps ``_seq``).

    A row is replaced only by a newer version: later ``updated_at`` (null
    lowest), ties by higher ``_seq``.  Merging the same versions again, or in
    another order or split, gives the same table.
    """
    cols = TICKET_COLUMNS + ["_seq"]
    incoming = current_tickets(batch.select(*cols))
    if existing is None:
        return incoming.select(*cols)
    both = existing.select(*cols).unionByName(incoming.select(*cols))
    return dedup_latest(both, ["ticket_id"], ["updated_at", "_seq"]).select(*cols)


def ticket_latest_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge all ticket documents into a stored current-ticket table, twice, and return it.

    The second merge of the same documents changes nothing.
    """
    from docmarts.session import run_dir
    from docmarts.sinks.tables import replace_table, table_exists
    from docmarts.sources.collections import read_table
    table = f"{run_dir(spark, 'tickets')}/current_tickets"
    versions = ticket_versions(raw(spark, source_dir, "support_tickets"))
    for _ in range(2):
        existing = read_table(spark, table) if table_exists(spark, table) else None
        replace_table(merge_current(existing, versions), table)
    return read_table(spark, table).select(*TICKET_COLUMNS)


def ticket_version_history_of(tickets_raw: DataFrame) -> DataFrame:
    docs = ticket_versions(distinct_documents(tickets_raw))
    w = Window.partitionBy("ticket_id").orderBy(F.col("updated_at").asc_nulls_first(), F.col("_seq").asc())
    whole = Window.partitionBy("ticket_id")
    return docs.select(
        "ticket_id",
        F.row_number().over(w).cast("int").alias("version"),
        F.coalesce("status", F.lit("")).alias("status"),
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to"),
        F.count(F.lit(1)).over(whole).alias("__n"),
    ).withColumn("is_current", F.col("version") == F.col("__n")).drop("__n")


def ticket_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions of every ticket with validity intervals; written as a table and read back."""
    from docmarts.session import run_dir
    from docmarts.sinks.tables import replace_table
    from docmarts.sources.collections import read_table
    table = f"{run_dir(spark, 'tickets')}/ticket_version_history"
    replace_table(ticket_version_history_of(raw(spark, source_dir, "support_tickets")), table)
    return read_table(spark, table)


def issue_type_monthly_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets, closed tickets and mean resolution per month and issue, with subtotals and a total."""
    t = staged_rows(spark, source_dir, "support_tickets").select(
        format_month("created_at").alias("created_month"),
        normalize_label("issue_type").alias("issue"),
        (normalize_label("status") == "closed").alias("closed"),
        micros_between("created_at", "updated_at").alias("us"),
    )
    closed = F.col("closed")
    out = t.rollup("created_month", "issue").agg(
        F.grouping_id().alias("__g"),
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(closed).alias("closed"),
        F.sum(F.when(closed, F.col("us")).cast(DEC)).alias("__us"),
        F.count(F.when(closed, F.col("us"))).alias("__n"),
    )
    level = F.when(F.col("__g") == 0, "type").when(F.col("__g") == 1, "month").otherwise("all")
    return out.select(
        level.alias("level"), "created_month", "issue", "tickets", "closed",
        minutes_half_up("__us", "__n").alias("avg_resolution_minutes"),
    )


def ticket_sla_breaches(spark: SparkSession, source_dir: str, hours: int = 24) -> DataFrame:
    """Per month and issue: closed current tickets and the share taking more than ``hours``."""
    cur = dedup_latest(ticket_versions(raw(spark, source_dir, "support_tickets")),
                       ["ticket_id"], ["updated_at", "_seq"])
    counted = cur.where((normalize_label("status") == "closed")
                        & F.col("created_at").isNotNull() & F.col("updated_at").isNotNull())
    breached = micros_between("created_at", "updated_at") > hours * 3_600_000_000
    out = counted.groupBy(format_month("created_at").alias("created_month"),
                          normalize_label("issue_type", "").alias("issue")).agg(
        F.count(F.lit(1)).alias("closed"),
        F.count_if(breached).alias("breached"),
    )
    return out.withColumn("breach_rate", ratio_half_up("breached", "closed", 4))


def support_backlog_daily(spark: SparkSession, source_dir: str,
                          first_day: str = "2025-01-01", last_day: str = "2025-12-31") -> DataFrame:
    """Open backlog at the end of each day of the period, per issue.

    A ticket is in the backlog at the end of day D when it was created by then
    and its last version updated by then is not closed (or there is none).
    Membership changes only on creation and update days, so each ticket gives
    a few +1/-1 changes; per issue the changes are summed by day and the
    running total is spread over the days until the next change.  Nothing
    is produced per ticket and day.
    """
    docs = ticket_versions(raw(spark, source_dir, "support_tickets"))
    first = dedup_first(docs, ["ticket_id"]).where(F.col("created_at").isNotNull()).select(
        "ticket_id", F.to_date("created_at").alias("created_day"),
        normalize_label("issue_type", "").alias("issue"))
    versions = docs.where(F.col("updated_at").isNotNull()).select(
        "ticket_id", F.to_date("updated_at").alias("day"), "updated_at", "_seq",
        (normalize_label("status") == "closed").alias("closed"))
    # The state at the end of a day is that of the day's last version.
    day_last = dedup_latest(versions, ["ticket_id", "day"], ["updated_at", "_seq"]).select(
        "ticket_id", "day", F.coalesce("closed", F.lit(False)).alias("closed"))
    points = day_last.join(first, "ticket_id").select("ticket_id", "issue", "created_day", "day", "closed") \
        .unionByName(first.select("ticket_id", "issue", "created_day", F.col("created_day").alias("day"),
                                  F.lit(None).cast("boolean").alias("closed")))
    per_day = points.groupBy("ticket_id", "issue", "created_day", "day").agg(
        F.max("closed").alias("closed"))
    w = Window.partitionBy("ticket_id").orderBy("day")
    state = per_day.withColumn(
        "__closed", F.last("closed", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    member = ((F.col("day") >= F.col("created_day"))
              & ~F.coalesce(F.col("__closed"), F.lit(False))).cast("int")
    state = state.withColumn("__m", member)
    changes = state.withColumn("delta", F.col("__m") - F.coalesce(F.lag("__m").over(w), F.lit(0))) \
        .where(F.col("delta") != 0)
    daily = changes.groupBy("issue", "day").agg(F.sum("delta").alias("delta"))
    wi = Window.partitionBy("issue").orderBy("day")
    level = daily.withColumn("backlog", F.sum("delta").over(wi.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("__next", F.lead("day").over(wi))
    lo, hi = F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))
    start = F.greatest(F.col("day"), lo)
    end = F.least(F.coalesce(F.date_sub("__next", 1), hi), hi)
    spans = level.where((F.col("backlog") > 0) & (start <= end))
    return spans.select(F.explode(F.sequence(start, end)).alias("day"), "issue",
                        F.col("backlog").cast("bigint").alias("backlog"))


def similar_resolved(tickets: DataFrame, k: int = 5, block: int = 32_768) -> DataFrame:
    """For each unresolved ticket the k closed ones with the most similar messages.

    ``tickets`` has ticket_id, status and messages, one row per ticket.  Tickets
    with the same words, in any order, are compared once: of closed ones, k are
    enough.  Tickets without words, or only with words that all have, get none.
    """
    words = F.filter(F.split(F.lower(F.array_join("messages", " ")), r"\s+"), lambda w: w != "")
    tickets = tickets.select("ticket_id", F.coalesce(normalize_label("status") == "closed", F.lit(False)).alias("closed"),
                             F.array_sort(F.coalesce(words, F.array().cast("array<string>"))).alias("words"))
    tickets = saved(tickets.withColumn("id", F.xxhash64("words")).where(F.size("words") > 0), "ticket-words")
    texts = tickets.groupBy("id").agg(F.count("*").alias("copies"), F.first("words").alias("words"),
                                      F.bool_or("closed").alias("closed"), F.bool_and("closed").alias("all_closed"))
    texts = saved(texts, "ticket-texts")
    vectors = saved(word_vectors(texts).join(texts.select("id", "closed", "all_closed"), "id"), "ticket-vectors")
    columns = ["id", "words", "weights"]
    found = most_similar(vectors.where("closed").select(columns), vectors.where("not all_closed").select(columns), k, block)
    nth = F.row_number().over(Window.partitionBy("id").orderBy("ticket_id"))
    answers = tickets.where("closed").select("id", "ticket_id").withColumn("nth", nth).where(F.col("nth") <= k) \
        .select(F.col("id").alias("text"), F.col("ticket_id").alias("similar_ticket_id"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("similarity"), "similar_ticket_id"))
    ranked = found.join(answers, "text").withColumn("rank", rank).where(F.col("rank") <= k)
    return tickets.where("not closed").select(F.col("id").alias("query"), "ticket_id").join(ranked, "query") \
        .select("ticket_id", "rank", "similar_ticket_id", "similarity")


def similar_resolved_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each unresolved ticket the five closed ones whose messages are most similar."""
    return similar_resolved(current_tickets(ticket_versions(raw(spark, source_dir, "support_tickets"))))
