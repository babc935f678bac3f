"""Tickets with the customer's last purchase, whichever stream runs ahead and wherever it stops."""

from __future__ import annotations

import os

import pytest

from docmarts.plans.common import raw
from docmarts.session import run_dir
from docmarts.streaming.tickets import TICKET_CONTEXT_SQL, follow_purchases, stream_ticket_context, ticket_context
from tests.arrivals import deliver, split_table
from tests.compare import assert_same, rows_of
from tests.conftest import duck_for

EVENTS = ("_id string, _seq long, event_id long, timestamp string, event_type string, user_id long, session_id string, details string")
TICKETS = "_id string, _seq long, ticket_id long, user_id long, created_at string"


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_context_equals_its_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same(stream_ticket_context(spark, folder), duck_for(folder), TICKET_CONTEXT_SQL)


@pytest.mark.parametrize("events_first", [True, False])
def test_either_stream_may_run_ahead(spark, small_dir, events_first):
    base = run_dir(spark, "context-test").removeprefix("file:")
    files = {}
    for name in ("event_logs", "support_tickets"):
        os.makedirs(f"{base}/{name}")
        files[name] = split_table(small_dir, name, f"{base}/{name}", 2, reverse=True)
    ahead, behind = files.values() if events_first else [*files.values()][::-1]
    for arrived in (ahead + behind[:1], behind[1:]):
        deliver(arrived)
        result = ticket_context(spark, f"{base}/support_tickets", f"{base}/event_logs", f"{base}/state", max_files=1)
    assert_same(result, duck_for(small_dir), TICKET_CONTEXT_SQL)


def test_late_purchases_correct_earlier_rows(spark):
    base = run_dir(spark, "context-test")

    def arrive(events, tickets):
        """Made-up events (event_id, _seq, day, type, user) and tickets (ticket_id, _seq, user, day)."""
        events = [(f"{i}-{seq}", seq, i, day and f"2025-03-{day}", kind, user, "s", '{"product_id": %d}' % (i * 10)) for i, seq, day, kind, user in events]
        tickets = [(f"{i}-{seq}", seq, i, user, day and f"2025-03-{day}") for i, seq, user, day in tickets]
        spark.createDataFrame(events, EVENTS).coalesce(1).write.mode("append").parquet(f"{base}/event_logs")
        spark.createDataFrame(tickets, TICKETS).coalesce(1).write.mode("append").parquet(f"{base}/support_tickets")
        result = ticket_context(spark, f"{base}/support_tickets", f"{base}/event_logs", f"{base}/state")
        return {r.ticket_id: (r.user_id, r.purchase_id, r.product_id) for r in result.collect()}

    first = arrive([(1, 10, "05", "purchase", 7), (2, 11, "20", "purchase", 7), (3, 12, "01", "view", 8)],
                   [(100, 5, 7, "10"), (101, 6, 8, "10"), (102, 7, None, "10"), (103, 8, 7, None)])
    assert first == {100: (7, 1, 10), 101: (8, None, None), 102: (None, None, None), 103: (7, None, None)}
    # Purchases 4 and 5 come late, at the very moment of the ticket; the first version of purchase 1 belongs to user 8.
    second = arrive([(4, 13, "10", " Purchase", 7), (5, 14, "10", "purchase", 7), (1, 2, "04", "purchase", 8)], [(100, 9, 8, "30")])
    assert second == first | {100: (7, 5, 50), 101: (8, 1, 10)}
    # Purchases 4 and 5 were none at first, and ticket 101 was first written by user 7.
    third = arrive([(4, 1, "10", "view", 7), (5, 1, None, "purchase", 7)], [(101, 1, 7, "21")])
    assert third == second | {100: (7, None, None), 101: (7, 2, 20)}
    written = spark.read.parquet(f"{base}/state/tickets")
    assert rows_of(written) == rows_of(written.distinct())


def test_only_purchases_are_parsed(spark):
    base = run_dir(spark, "context-test")
    # Made-up event versions; the first of event 1 is a view.
    details = '{"product_id": 10}'
    events = [("a", 1, 1, "2025-03-01", "view", 7, "s", details), ("b", 2, 1, "2025-03-02", "purchase", 7, "s", details),
              ("c", 3, 2, "1970-01-01T00:00:01Z", " PURCHASE ", 7, "s", details), ("c", 3, 2, "1970-01-01T00:00:01Z", " PURCHASE ", 7, "s", details),
              ("d", 4, 3, "soon", "purchase", 7, "s", "{"), ("e", 5, 4, "2025-03-01", None, 7, "s", details),
              ("f", 6, 5, "2025-03-01", "purchase", None, "s", details)]
    spark.createDataFrame(events, EVENTS).write.parquet(f"{base}/event_logs")
    follow_purchases(spark, f"{base}/event_logs", f"{base}/state", None)
    told = spark.read.parquet(f"{base}/state/purchases/*").select("event_id", "user_id", "_seq", "micros", "product_id")
    assert rows_of(told) == [(1, 7, 1, None, None), (2, 7, 3, 1_000_000, 10), (3, 7, 4, None, None)]


def test_no_documents(spark, small_dir):
    base = run_dir(spark, "context-test")
    for name in ("event_logs", "support_tickets"):
        raw(spark, small_dir, name).limit(0).write.parquet(f"{base}/{name}")
    assert ticket_context(spark, f"{base}/support_tickets", f"{base}/event_logs", f"{base}/state").count() == 0
