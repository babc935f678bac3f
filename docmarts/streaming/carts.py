"""Reminders for abandoned carts, from the event stream.

Two stateful steps follow each other in one query.  The first keeps the first
version (lowest ``_seq``) of each event and tells the second about every change.
The second collects, for each user and half day, the cart additions of that time
and the purchases that can answer them.  Once the watermark says that no such
purchase can arrive any more, a timer writes the reminders and forgets the half
day, so state holds a few days of events and a busy user is spread over many keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from docmarts.functions.details import parse_details
from docmarts.functions.text import normalize_label
from docmarts.functions.times import parse_utc
from docmarts.plans.reference_sql import CLEAN_EVENTS_SQL, json_field
from docmarts.session import run_dir, saved
from docmarts.streaming.source import read_stream

HOUR = 3_600_000_000  # microseconds, as all times here
SLOT = 12 * HOUR
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
EVENT = "_seq long, user_id long, bought boolean, micros long, product_id long"
CHANGE = f"event_id long, added boolean, {EVENT}, event_time timestamp"
REMINDER = "event_id long, user_id long, product_id long, micros long"


class FirstVersions(StatefulProcessor):
    """Keeps the version of an event with the lowest ``_seq`` and emits it, after taking back the one before."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle, self.first = handle, handle.getValueState("first", EVENT)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        new = min(((r._seq, r.user_id, r.bought, r.micros, r.product_id) for r in rows), key=lambda r: r[0])
        old = self.first.get()
        if old is not None and old[0] <= new[0]:
            return
        self.first.update(new)
        mark = timerValues.getCurrentWatermarkInMs()
        if new[3] is not None:
            self.handle.registerTimer(new[3] // 1000 + 1)
        elif mark > 0:
            self.handle.registerTimer(mark + 7 * 24 * HOUR // 1000)
        for added, event in ((False, old), (True, new)):
            # An event behind the watermark has been judged already.
            if event is not None and counts(event) and event[3] // 1000 >= mark:
                yield Row(event_id=key[0], added=added, _seq=event[0], user_id=event[1], bought=event[2], micros=event[3],
                          product_id=event[4], event_time=moment(event[3]))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self.first.clear()
        return iter(())

    def close(self) -> None:
        pass


class OpenCarts(StatefulProcessor):
    """Holds a user's cart additions of one half day with the purchases up to ``patience`` after it."""

    def __init__(self, patience: int):
        self.patience = patience

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle, self.events = handle, handle.getListState("events", f"event_id long, {EVENT}")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        events = {(e[0], e[1]): tuple(e) for e in self.events.get()}
        if not events:
            self.handle.registerTimer(((key[1] + 1) * SLOT + self.patience) // 1000 + 1)
        changes = {}
        for r in rows:
            event = (r.event_id, r._seq, r.user_id, r.bought, r.micros, r.product_id)
            changes[r.added, *event[:2]] = event
        # A version that comes and goes in one batch is gone.
        events |= {k[1:]: e for k, e in changes.items() if k[0]}
        for k in changes:
            if not k[0]:
                events.pop(k[1:], None)
        self.events.put([*events.values()]) if events else self.events.clear()
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        events = list(self.events.get())
        bought = [e[4] for e in events if e[3]]
        for event_id, _, user_id, purchase, micros, product_id in events:
            if not purchase and not any(micros <= b <= micros + self.patience for b in bought):
                yield Row(event_id=event_id, user_id=user_id, product_id=product_id, micros=micros)
        self.events.clear()

    def close(self) -> None:
        pass


def counts(event: tuple) -> bool:
    """Whether a version is a cart addition or purchase of a known user at a known time."""
    return event[1] is not None and event[2] is not None and event[3] is not None


def moment(micros: int):
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


def abandoned_carts(spark: SparkSession, folder: str, state_dir: str, patience_hours: int = 24, lateness: str = "3 days",
                    max_files: int | None = None) -> DataFrame:
    """Cart additions after which the user bought nothing for ``patience_hours``.

    Handles all files that have arrived in ``folder`` and resumes where the
    last call with the same ``state_dir`` stopped.  Reminders are appended once
    to ``<state_dir>/reminders``, as soon as no purchase can come in between.
    The result holds them and, judged by the events so far, the additions that
    are still waiting.
    """
    patience = patience_hours * HOUR
    kind = normalize_label("event_type")
    events = read_stream(spark, folder, "event_logs", max_files).select(
        "event_id", "_seq", "user_id", F.when(kind.isin("add_to_cart", "purchase"), kind == "purchase").alias("bought"),
        parse_utc("timestamp").cast("timestamp").alias("event_time"), parse_details("details")["product_id"].alias("product_id"))
    events = events.withColumn("micros", F.unix_micros("event_time")).withWatermark("event_time", lateness)
    slot = F.floor(F.col("micros") / SLOT)
    # A purchase answers additions of its own half day and of those up to the patience before.
    first = F.when(F.col("bought"), F.floor((F.col("micros") - patience) / SLOT)).otherwise(slot)

    former = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)  # the only one that keeps timers
    try:
        changes = events.groupBy("event_id").transformWithState(
            FirstVersions(), CHANGE, "append", "eventTime", eventTimeColumnName="event_time")
        reminders = changes.withColumn("slot", F.explode(F.sequence(first, slot))).groupBy("user_id", "slot") \
            .transformWithState(OpenCarts(patience), REMINDER, "append", "eventTime")
        query = reminders.writeStream.format("parquet").option("path", f"{state_dir}/reminders") \
            .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start()
        query.awaitTermination()
        held = spark.read.format("statestore").option("operatorId", 0).option("stateVarName", "events") \
            .load(f"{state_dir}/checkpoint").select("key.slot", "list_element.*")
        held = saved(held, "open-carts")  # read while the setting is in place
    finally:
        spark.conf.set(PROVIDER, former)
    bought = held.where("bought").select("user_id", "slot", F.col("micros").alias("bought_at"))
    waiting = held.where("not bought").join(
        bought, (held["user_id"] == bought["user_id"]) & (held["slot"] == bought["slot"])
        & F.col("bought_at").between(F.col("micros"), F.col("micros") + patience), "left_anti")
    reminders = spark.read.schema(REMINDER).parquet(f"{state_dir}/reminders").unionByName(waiting.select("event_id", "user_id", "product_id", "micros"))
    return reminders.select("event_id", "user_id", "product_id",
                            F.timestamp_micros("micros").cast("timestamp_ntz").alias("cart_time"))


def stream_abandoned_carts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: cart additions of the event stream after which the user bought nothing for a day."""
    return abandoned_carts(spark, source_dir, run_dir(spark, "stream_abandoned_carts"))


#: The same from the whole event log at once, for DuckDB.
ABANDONED_CARTS_SQL = f"""
WITH e AS ({CLEAN_EVENTS_SQL})
SELECT event_id, user_id, {json_field('details', 'product_id', 'bigint')} AS product_id, event_time AS cart_time
FROM e WHERE event_type = 'add_to_cart' AND user_id IS NOT NULL AND event_time IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM e p WHERE p.event_type = 'purchase' AND p.user_id = e.user_id
    AND p.event_time BETWEEN e.event_time AND e.event_time + INTERVAL 24 HOURS)
"""
