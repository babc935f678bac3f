"""Hand-built documents for the edge cases of the loads and marts.

All rows here are made up for the tests; some are deliberately malformed.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from docmarts.plans import learning, marts
from docmarts.plans.staging import SPECS, replicate, transform
from docmarts.sinks.tables import LOAD_ID
from docmarts.sources.collections import DECLARED_FIELDS, declare_types, read_table


def _docs(spark, name, rows, columns):
    declared = DECLARED_FIELDS[name]
    schema = ", ".join(f"`{c}` {declared[c].simpleString()}" if c in declared else f"`{c}` string"
                       for c in columns)
    return declare_types(spark.createDataFrame(rows, schema), declared)


def _folder():
    return tempfile.mkdtemp(prefix="docmarts-edge-")


SESSION_COLS = ["_id", "_seq", "session_id", "user_id", "start_time", "end_time", "pages_visited", "actions", "device"]
TICKET_COLS = ["_id", "_seq", "ticket_id", "user_id", "issue_type", "status", "created_at", "updated_at",
               "messages", "channel"]


def test_first_document_by_seq_wins_whole(spark):
    rows = [("b", 20, "s1", 2, "2025-01-01T10:00:00", None, ["/x"], ["view"], "ios"),
            ("a", 10, "s1", 1, "2025-01-01T09:00:00", None, ["/a", "/b"], ["click"], "web")]
    out = transform(_docs(spark, "user_sessions", rows, SESSION_COLS).repartition(3), SPECS["user_sessions"]).collect()
    assert len(out) == 1
    assert out[0]["_seq"] == 10 and out[0]["user_id"] == 1 and out[0]["pages_visited"] == "/a, /b"


def test_null_and_empty_keys_are_separate_groups_then_filled(spark):
    rows = [("a", 1, None, 1, None, None, None, None, None), ("b", 2, None, 2, None, None, None, None, None),
            ("c", 3, "", 3, None, None, None, None, None)]
    out = transform(_docs(spark, "user_sessions", rows, SESSION_COLS), SPECS["user_sessions"]).collect()
    assert sorted(r["_seq"] for r in out) == [1, 3]
    assert all(r["session_id"] == "" and r["device"] == "" for r in out)


def test_lists_to_text(spark):
    rows = [("a", 1, "s1", 1, None, None, ["a", "b"], [], None),
            ("b", 2, "s2", 1, None, None, None, ["x", None, "y", "x"], None)]
    out = {r["session_id"]: r for r in transform(_docs(spark, "user_sessions", rows, SESSION_COLS),
                                                 SPECS["user_sessions"]).collect()}
    assert out["s1"]["pages_visited"] == "a, b" and out["s1"]["actions"] == ""
    assert out["s2"]["pages_visited"] == "" and out["s2"]["actions"] == "x, y, x"


def test_times_offsets_blank_and_unknown_fields(spark):
    rows = [("a", 1, "s1", 1, "2025-03-17T10:00:00+03:00", "", None, None, None, "extra")]
    df = _docs(spark, "user_sessions", rows, SESSION_COLS + ["campaign"])
    out = transform(df, SPECS["user_sessions"]).collect()[0]
    assert out["start_time"] == dt.datetime(2025, 3, 17, 7, 0)
    assert out["end_time"] is None
    assert out["campaign"] == "extra"
    assert "_id" not in out.asDict()


def test_closed_dataset_drops_extras_and_adds_absent_as_null(spark):
    rows = [("a", 1, 7, 1, None, None, "2025-01-01T00:00:00", None, "web")]
    cols = ["_id", "_seq", "ticket_id", "user_id", "issue_type", "status", "created_at", "updated_at", "channel"]
    out = transform(_docs(spark, "support_tickets", rows, cols).drop("messages"), SPECS["support_tickets"])
    assert out.columns == ["ticket_id", "user_id", "issue_type", "status", "created_at", "updated_at", "messages"]
    row = out.collect()[0]
    assert row["messages"] is None and row["issue_type"] == ""


def test_null_results_count_stays_null_and_long(spark):
    cols = ["_id", "_seq", "query_id", "user_id", "timestamp", "query_text", "filters", "results_count", "locale"]
    out = transform(_docs(spark, "search_queries", [("a", 1, 5, None, None, None, None, None, None)], cols),
                    SPECS["search_queries"])
    assert dict(out.dtypes)["results_count"] == "bigint"
    assert out.collect()[0]["results_count"] is None


def test_bad_time_fails_and_keeps_previous_table(spark):
    folder = _folder()
    table = os.path.join(folder, "staged", "user_sessions")
    good = _docs(spark, "user_sessions", [("a", 1, "s1", 1, "2025-01-01T00:00:00", None, None, None, None)],
                 SESSION_COLS)
    replicate(spark, "unused", table, "user_sessions", raw=good)
    # Made-up malformed time text.
    bad = _docs(spark, "user_sessions", [("b", 2, "s2", 1, "garbage", None, None, None, None)], SESSION_COLS)
    with pytest.raises(Exception):
        replicate(spark, "unused", table, "user_sessions", raw=bad)
    assert [r["session_id"] for r in read_table(spark, table).collect()] == ["s1"]


def test_empty_input_keeps_table_and_replace_is_idempotent(spark):
    folder = _folder()
    table = os.path.join(folder, "staged", "user_sessions")
    docs = _docs(spark, "user_sessions", [("a", 1, "s1", 1, None, None, None, None, None),
                                          ("b", 2, "s2", 2, None, None, None, None, None)], SESSION_COLS)
    replicate(spark, "unused", table, "user_sessions", raw=docs)
    replicate(spark, "unused", table, "user_sessions", raw=docs)
    assert read_table(spark, table).count() == 2
    result = replicate(spark, "unused", table, "user_sessions", raw=docs.limit(0))
    assert not result.written and result.loaded == 0
    assert read_table(spark, table).count() == 2


PRICE_COLS = ["_id", "_seq", "product_id", "price_changes", "currency", "current_price"]


def test_price_history_rules(spark):
    rows = [
        ("a", 1, 1, [("2025-03-17", None), ("2025-03-17", 5.0), ("2025-03-18", 6.0)], "USD", 6.0),
        ("b", 2, 2, [], "USD", 1.0),
        ("c", 3, 3, [("2025-03-17", 1.0), ("2025-03-17T00:00:00", 2.0)], "RUB", 2.0),
    ]
    out = transform(_docs(spark, "product_price_history", rows, PRICE_COLS), SPECS["product_price_history"]).collect()
    got = sorted((r["product_id"], r["date"], r["price"]) for r in out)
    day17, day18 = dt.datetime(2025, 3, 17), dt.datetime(2025, 3, 18)
    assert got == [(1, day18, 6.0), (3, day17, 1.0), (3, day17, 2.0)]


def test_price_append_and_skip_existing(spark):
    folder = _folder()
    table = os.path.join(folder, "staged", "product_price_history")
    docs = _docs(spark, "product_price_history", [("a", 1, 1, [("2025-03-17", 5.0)], "USD", 5.0)], PRICE_COLS)
    replicate(spark, "unused", table, "product_price_history", raw=docs)
    replicate(spark, "unused", table, "product_price_history", raw=docs)
    assert read_table(spark, table).count() == 2
    other = os.path.join(folder, "staged", "skip")
    for _ in range(2):
        replicate(spark, "unused", other, "product_price_history", raw=docs, skip_existing=True)
    assert read_table(spark, other).drop(LOAD_ID).count() == 1


def test_recommendations_union_of_lists(spark):
    cols = ["_id", "_seq", "user_id", "recommended_products", "model_version", "generated_at"]
    t = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("a", 1, 9, [1, 1, 2], "m1", t), ("b", 2, 9, [2, 3], "m2", t), ("c", 3, 8, [], "m1", t)]
    out = transform(_docs(spark, "user_recommendations", rows, cols), SPECS["user_recommendations"]).collect()
    assert sorted((r["user_id"], r["recommended_product"], r["model_version"]) for r in out) == \
        [(9, 1, "m1"), (9, 2, "m1"), (9, 3, "m2")]


def _tickets(spark, rows):
    docs = [(str(i), i, tid, 1, "billing", status, c, u, None, "web")
            for i, (tid, status, c, u) in enumerate(rows, start=1)]
    return transform(_docs(spark, "support_tickets", docs, TICKET_COLS), SPECS["support_tickets"])


def test_support_efficiency_hand_worked(spark):
    t = _tickets(spark, [
        (1, "closed", "2025-03-01T10:00:00", "2025-03-01T11:30:00"),
        (2, "open", "2025-03-01T12:00:00", "2025-03-01T12:05:00"),
        (3, "pending", "2025-03-02T09:00:00", "2025-03-02T09:10:00"),
        (4, "Closed", "2025-03-02T09:30:00", "2025-03-02T10:00:00"),
        (5, "closed", "2025-04-01T08:00:00", "2025-04-01T08:00:30"),
    ])
    rows = marts.support_efficiency(t).collect()
    got = [(str(r["created_date"]), r["total_tickets"], r["open_tickets"], r["pending_tickets"],
            r["closed_tickets"], r["avg_resolution_time_minutes"], r["monthly_total_tickets"],
            r["monthly_open_tickets"], r["monthly_pending_tickets"], r["monthly_closed_tickets"]) for r in rows]
    assert got == [
        ("2025-03-01", 2, 1, 0, 1, 90.0, 4, 1, 1, 1),
        ("2025-03-02", 2, 0, 1, 0, None, 4, 1, 1, 1),
        ("2025-04-01", 1, 0, 0, 1, 0.5, 1, 0, 0, 1),
    ]


def _staged_sessions(spark, rows):
    docs = [(str(i), i, f"s{i}", u, s, e, None, None, None) for i, (u, s, e) in enumerate(rows, start=1)]
    return transform(_docs(spark, "user_sessions", docs, SESSION_COLS), SPECS["user_sessions"])


def test_user_activity_hand_worked(spark):
    s = _staged_sessions(spark, [
        (1, "2025-01-01T10:00:00", "2025-01-01T10:30:00"),
        (1, "2025-01-02T10:00:00", "2025-01-02T11:00:00"),
        (2, "2025-01-01T10:00:00", "2025-01-01T10:01:00.300000"),
        (3, "2025-01-01T10:00:00", "2025-01-01T10:10:00"),
        (3, "2025-01-02T10:00:00", None),
    ])
    q = spark.createDataFrame([(10, 1), (11, 1), (12, 3), (13, 3), (14, 4)], "query_id bigint, user_id bigint")
    t = spark.createDataFrame([(20, 1), (21, 4)], "ticket_id bigint, user_id bigint")
    r = spark.createDataFrame([(1, 30), (1, 31), (1, 32)], "user_id bigint, recommended_product bigint")
    cols = ["user_id", "total_sessions", "avg_session_duration_minutes", "total_session_duration_minutes"]
    as_written = {row["user_id"]: tuple(row[c] for c in cols[1:]) for row in marts.user_activity(s, q, t, r).collect()}
    corrected = {row["user_id"]: tuple(row[c] for c in cols[1:])
                 for row in marts.user_activity(s, q, t, r, multiply=False).collect()}
    assert as_written == {1: (12, 45.0, 540.0), 2: (1, 1.01, 1.01), 3: (4, 10.0, 20.0)}
    assert corrected == {1: (2, 45.0, 90.0), 2: (1, 1.01, 1.01), 3: (2, 10.0, 10.0)}


def test_negative_durations_are_kept(spark):
    s = _staged_sessions(spark, [(1, "2025-01-01T10:00:00", "2025-01-01T09:00:00")])
    empty_q = spark.createDataFrame([], "query_id bigint, user_id bigint")
    empty_t = spark.createDataFrame([], "ticket_id bigint, user_id bigint")
    empty_r = spark.createDataFrame([], "user_id bigint, recommended_product bigint")
    row = marts.user_activity(s, empty_q, empty_t, empty_r).collect()[0]
    assert row["avg_session_duration_minutes"] == -60.0
    assert row["search_queries_count"] == 0


def test_rounding_is_exact_half_away_from_zero(spark):
    from docmarts.functions.numbers import minutes_half_up, ratio_half_up
    df = spark.createDataFrame([(299_999, 1), (300_000, 1), (-300_000, 1), (1_800_000, 4)], "us long, n long")
    got = [r[0] for r in df.select(minutes_half_up("us", "n")).collect()]
    assert got == [0.0, 0.01, -0.01, 0.01]
    r = spark.createDataFrame([(1, 8), (1, 3), (0, 0)], "a long, b long").select(ratio_half_up("a", "b", 4)).collect()
    assert [x[0] for x in r] == [0.125, 0.3333, None]


def test_no_python_udf_or_cartesian_in_marts(spark, sf_dir):
    plan = marts.mart_user_activity(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_long_product_lists_are_full(spark):
    train = spark.sql("SELECT id % 2 AS user_id, id AS product_id, 'view' AS event_type, timestamp'2025-03-01' AS event_time "
                      "FROM range(60)")
    lists = learning.top_products(train, train.select("product_id"), k=50).toPandas()
    assert lists.groupby("user_id")["product_id"].nunique().tolist() == [50, 50]
