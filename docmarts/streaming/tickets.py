"""Support tickets with the customer's last purchase before them, from two streams.

Purchases may arrive long after the tickets that they precede, so nothing is
ever forgotten.  Two queries follow each other.  The first keeps the first
version (lowest ``_seq``) of each event and tells the users of its purchases
about every change.  The second brings a user's purchases and tickets
together.  It writes a row when a ticket arrives, and another when a late
purchase changes it; readers take the newest row.  A user's purchases are
dealt to several keys, each of which sees all of the user's tickets, so a busy
account is spread over many tasks.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from docmarts.functions.details import parse_details
from docmarts.functions.text import normalize_label
from docmarts.functions.times import parse_utc
from docmarts.operators.cleaning import dedup_first
from docmarts.plans.reference_sql import CLEAN_EVENTS_SQL, STAGED_SUPPORT_TICKETS_SQL, json_field
from docmarts.session import run_dir
from docmarts.streaming.carts import PROVIDER, ROCKSDB
from docmarts.streaming.jobs import run_stream
from docmarts.streaming.source import read_stream

PURCHASE = "event_id long, _seq long, micros long, product_id long"
CHANGE = f"user_id long, {PURCHASE}"
TICKET = "ticket_id long, _seq long, created long, purchase_id long, bought long, product_id long, edition long"
CONTEXT = f"user_id long, part long, {TICKET}"


class TicketPurchases(StatefulProcessor):
    """Holds a user's tickets and one part of the purchases, and emits each ticket whose last purchase is new or another."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.purchases, self.tickets = handle.getListState("purchases", PURCHASE), handle.getListState("tickets", TICKET)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        purchases = {p[0]: tuple(p) for p in self.purchases.get()}
        tickets = {t[0]: tuple(t) for t in self.tickets.get()}
        fresh = set()
        changed = False
        for r in rows:
            if r.ticket_id is None:
                # Of an event's versions the first counts; one without a time is no purchase of this user.
                if r.event_id not in purchases or r._seq <= purchases[r.event_id][1]:
                    purchases[r.event_id], changed = (r.event_id, r._seq, r.micros, r.product_id), True
            elif r.ticket_id not in tickets or r._seq < tickets[r.ticket_id][1]:
                edition = tickets[r.ticket_id][6] if r.ticket_id in tickets else 0
                tickets[r.ticket_id] = (r.ticket_id, r._seq, r.micros, None, None, None, edition)
                fresh.add(r.ticket_id)
        in_order = sorted((p[2], p[0], p[3]) for p in purchases.values() if p[2] is not None)
        times = [p[0] for p in in_order]
        for ticket_id in [*tickets] if changed else fresh:
            _, seq, created, *last, edition = tickets[ticket_id]
            place = bisect_right(times, created) if created is not None else 0
            bought, purchase_id, product_id = in_order[place - 1] if place else (None, None, None)
            if ticket_id in fresh or [purchase_id, bought, product_id] != last:
                row = (ticket_id, seq, created, purchase_id, bought, product_id, edition + 1)
                tickets[ticket_id] = row
                fresh.add(ticket_id)
                yield Row(user_id=key[0], part=key[1], ticket_id=row[0], _seq=row[1], created=row[2], purchase_id=row[3],
                          bought=row[4], product_id=row[5], edition=row[6])
        if changed:
            self.purchases.put([*purchases.values()])
        if fresh:
            self.tickets.put([*tickets.values()])

    def close(self) -> None:
        pass


def follow_purchases(spark: SparkSession, folder: str, state_dir: str, max_files: int | None) -> None:
    """Write a change to ``<state_dir>/purchases`` for each user whose purchase came, went or became another.

    The state holds one small row per event.  A batch that is run again
    overwrites its own folder.
    """
    kind = normalize_label("event_type")
    # Of other events only the id and version count; their times and details are never parsed.
    of_purchase = lambda value: F.when(kind == "purchase", value)
    events = read_stream(spark, folder, "event_logs", max_files).select(
        "event_id", "_seq", of_purchase(F.col("user_id")).alias("user_id"),
        of_purchase(F.unix_micros(parse_utc("timestamp").cast("timestamp"))).alias("micros"),
        of_purchase(parse_details("details")["product_id"]).alias("product_id"))
    first = events.groupBy("event_id").agg(
        F.min_by(F.struct("_seq", "user_id", "micros", "product_id"), "_seq").alias("first"), F.collect_set("user_id").alias("users"))

    def write(batch: DataFrame, number: int) -> None:
        told = batch.select("event_id", "first", F.explode("users").alias("user_id"))
        micros = F.when(F.col("first.user_id") == F.col("user_id"), F.col("first.micros"))
        told.select("user_id", "event_id", "first._seq", micros.alias("micros"), "first.product_id") \
            .write.mode("overwrite").parquet(f"{state_dir}/purchases/batch-{number}")

    run_stream(first, write, f"{state_dir}/purchases-checkpoint", "update")


def ticket_context(spark: SparkSession, tickets_folder: str, events_folder: str, state_dir: str, parts: int = 4,
                   max_files: int | None = None) -> DataFrame:
    """Each ticket with its user's latest purchase up to the ticket's creation.

    Handles all files that have arrived in both folders, and resumes where the
    last call with the same ``state_dir`` stopped.  A ticket counts with its
    first version, the one with the lowest ``_seq``; without a user or time it
    has no purchase.  ``parts`` is the number of keys that a user's purchases
    are dealt to; it can't change between calls.
    """
    former = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        follow_purchases(spark, events_folder, state_dir, max_files)
        bought = spark.readStream.schema(CHANGE).parquet(f"{state_dir}/purchases/*") \
            .withColumn("part", F.pmod(F.xxhash64("event_id"), F.lit(parts)))
        created = F.unix_micros(parse_utc("created_at").cast("timestamp"))
        # Tickets without a user meet no purchase; they are spread by their id.
        places = F.when(F.col("user_id").isNull(), F.array(F.pmod("ticket_id", F.lit(1000)).cast("long"))) \
            .otherwise(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
        tickets = read_stream(spark, tickets_folder, "support_tickets", max_files) \
            .select("ticket_id", "_seq", "user_id", created.alias("micros"), F.explode(places).alias("part"))
        rows = tickets.unionByName(bought, allowMissingColumns=True).groupBy("user_id", "part") \
            .transformWithState(TicketPurchases(), CONTEXT, "append", "none")
        rows.writeStream.format("parquet").option("path", f"{state_dir}/tickets") \
            .option("checkpointLocation", f"{state_dir}/tickets-checkpoint").trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.set(PROVIDER, former)
    return newest(spark.read.schema(CONTEXT).parquet(f"{state_dir}/tickets"))


def newest(rows: DataFrame) -> DataFrame:
    """The tickets as the newest of all written rows have them."""
    purchase = F.struct("bought", "purchase_id", "product_id")
    parts = rows.groupBy("ticket_id", "_seq", "user_id", "created", "part").agg(F.max_by(purchase, "edition").alias("purchase"))
    tickets = parts.groupBy("ticket_id", "_seq", "user_id", "created").agg(F.max("purchase").alias("purchase"))
    moment = lambda micros: F.timestamp_micros(micros).cast("timestamp_ntz")
    return dedup_first(tickets, ["ticket_id"]).select(
        "ticket_id", "user_id", moment("created").alias("created_at"), "purchase.purchase_id",
        moment("purchase.bought").alias("purchase_time"), "purchase.product_id")


def stream_ticket_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: the ticket stream with each customer's last purchase from the event stream."""
    return ticket_context(spark, source_dir, source_dir, run_dir(spark, "stream_ticket_context"))


#: The same from both whole tables at once, for DuckDB.
TICKET_CONTEXT_SQL = f"""
WITH p AS (
    SELECT user_id, event_id, event_time, {json_field('details', 'product_id', 'bigint')} AS product_id
    FROM ({CLEAN_EVENTS_SQL}) WHERE event_type = 'purchase' AND user_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, event_time ORDER BY event_id DESC) = 1)
SELECT t.ticket_id, t.user_id, t.created_at, p.event_id AS purchase_id, p.event_time AS purchase_time, p.product_id
FROM ({STAGED_SUPPORT_TICKETS_SQL}) t ASOF LEFT JOIN p ON t.user_id = p.user_id AND t.created_at >= p.event_time
"""
