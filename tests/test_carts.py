"""Abandoned carts from the event stream, in one go and in parts with stops between."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from docmarts.functions.details import is_json_object, parse_details
from docmarts.plans.common import raw
from docmarts.session import run_dir
from docmarts.streaming.carts import ABANDONED_CARTS_SQL, abandoned_carts, stream_abandoned_carts
from tests.compare import assert_same, rows_of
from tests.conftest import duck_for

#: Made-up events: (event_id, _seq, day and time, type, user); each list arrives at once, with a stop after it.
ARRIVALS = [
    [(1, 1, "01T10:00:00", "add_to_cart", 7), (2, 9, "01T20:00:00", "purchase", 7), (3, 3, "01T10:00:00", "Add_To_Cart ", 8),
     (4, 4, "02T10:00:00", "purchase", 8), (5, 5, "01T11:00:00", "add_to_cart", 9), (6, 6, "02T11:00:00.000001", "purchase", 9)],
    [(2, 2, "01T20:00:00", "view", 7), (5, 15, "01T11:00:00", "view", 9), (7, 7, "03T09:00:00", "add_to_cart", None),
     (8, 8, None, "add_to_cart", 7), (9, 10, "04T00:00:00", "add_to_cart", 7)],
    [(10, 11, "03T12:00:00", "add_to_cart", 8), (11, 12, "12T00:00:00", "view", 1)],
    [(12, 13, "12T01:00:00", "add_to_cart", 7), (13, 14, "12T02:00:00", "add_to_cart", 8), (14, 16, "12T02:00:00", "purchase", 8)],
]


def deliver(spark, folder, events):
    rows = [(f"{i}-{seq}", seq, i, t and f"2025-03-{t}", kind, user, "s", '{"product_id": %d}' % (i * 10)) for i, seq, t, kind, user in events]
    spark.createDataFrame(rows, "_id string, _seq long, event_id long, timestamp string, event_type string, user_id long, "
                                "session_id string, details string").coalesce(1).write.mode("append").parquet(folder)


def test_reminders_over_stops(spark):
    inbox, state = f"{run_dir(spark, 'carts-test')}/event_logs", run_dir(spark, "carts-test")
    found = []
    for events in ARRIVALS:
        deliver(spark, inbox, events)
        result = abandoned_carts(spark, inbox, state)
        found.append({r.event_id: r.product_id for r in result.collect()})
        written = [r.event_id for r in spark.read.parquet(f"{state}/reminders").collect()]
        assert len(written) == len(set(written))
    # The purchase of user 7 turned out to be a view; that of user 9 came a microsecond too late.
    assert found[0] == {5: 50} and found[1] == {1: 10, 5: 50, 9: 90}
    assert found[2] == {1: 10, 5: 50, 9: 90, 10: 100} and set(written) == {1, 5, 9, 10}
    assert found[3] == found[2] | {12: 120}
    assert rows_of(abandoned_carts(spark, inbox, state)) == rows_of(result)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_reminders_equal_their_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same(stream_abandoned_carts(spark, folder), duck_for(folder), ABANDONED_CARTS_SQL)


def test_no_events(spark, small_dir):
    inbox = f"{run_dir(spark, 'carts-test')}/event_logs"
    raw(spark, small_dir, "event_logs").limit(0).write.parquet(inbox)
    assert abandoned_carts(spark, inbox, run_dir(spark, "carts-test")).count() == 0


def test_details_must_be_one_whole_object(spark):
    texts = {'{"product_id": 1}': 1, ' {"product_id": 2, "x": ["]}"]} ': 2, '{"product_id": 1} x': None, '{"product_id": 1}] x': None,
             '{"product_id": 1}, 5] x': None, '{"product_id": 1},{}': None, '{"product_id": 1': None, "[1]": None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string") \
        .select("t", is_json_object("t").alias("whole"), parse_details("t")["product_id"].alias("product_id")).collect()
    assert {r.t: r.product_id for r in rows} == texts
    assert all(r.whole == (texts[r.t] is not None) for r in rows)
    assert spark.range(1).select(is_json_object(F.lit(None).cast("string")).alias("x")).first().x is None
