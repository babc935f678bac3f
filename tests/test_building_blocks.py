"""Each building-block job on a few made-up documents with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from docmarts.plans import steps
from docmarts.session import run_dir
from docmarts.sources.collections import DECLARED_FIELDS

T = "2025-03-01T10:00:00"
SESSIONS = [  # _id, _seq, session_id, user_id, start_time, end_time, pages_visited, actions, device
    ("a", 0, "s1", 1, T, "2025-03-01T10:01:30", ["/", None, "/cart"], ["view"], "web"),
    ("b", 1, "s2", 1, "2025-03-02T23:30:00-01:00", None, [], None, None),
    ("c", 2, "s3", 1, "2025-03-01T12:00:00Z", "2025-03-01T11:59:00.3", None, [], "ios"),
    ("d", 3, "s4", None, "", "2025-03-01T10:00:00", ["/"], ["a", "a"], ""),
    ("e", 4, "s1", 9, T, T, ["later copy"], [], "web")]
QUERIES = [("a", 0, 1, 1, T, "tea", None, 3, "en"), ("b", 1, 2, 1, T, "tea", ["x", "x"], 0, "en"), ("c", 2, 1, 1, T, "t", None, 3, "en"),
           ("d", 3, 3, None, T, None, None, None, None), ("e", 4, 4, 2, T, "", None, 1, "ru")]
TICKETS = [  # _id, _seq, ticket_id, user_id, issue_type, status, created_at, updated_at, messages, channel
    ("a", 0, 1, 1, "billing", "closed", "2025-03-01T00:00:00", "2025-03-01T00:00:00.3", ["hi"], "web"),
    ("b", 1, 2, 1, "billing", "closed", "2025-03-01T23:00:00", "2025-03-01T23:02:00", None, "web"),
    ("c", 2, 3, 2, "billing", "Closed", "2025-04-01T00:00:00", "2025-04-02T00:00:00", [], "web"),
    ("d", 3, 4, None, None, "open", None, T, ["x"], "app"), ("e", 4, 4, 7, "late", "closed", T, T, None, "app")]
LISTS = [("a", 0, 1, [5, 5, None], "v1", dt.datetime(2025, 3, 1)), ("b", 1, 2, [], "v1", dt.datetime(2025, 3, 1)),
         ("c", 2, 3, None, None, dt.datetime(2025, 3, 1))]
PRICES = [("a", 0, 1, [("2025-03-01", 1.5), ("2025-03-02", float("nan")), (None, 2.0)], "EUR", 2.0), ("b", 1, 2, [], "EUR", 1.0),
          ("c", 2, 3, [("2025-03-01", 4.0)], None, 1.0)]
EVENTS = [("a", 0, 1, "2025-03-01T10:00:00.5+03:00", "view", 1, "s", None), ("b", 1, 2, "", "view", 1, "s", None), ("c", 2, 1, None, "x", 2, "s", "{}")]


@pytest.fixture(scope="module")
def folder(spark):
    base = run_dir(spark, "building-blocks")
    for name, rows in {"user_sessions": SESSIONS, "search_queries": QUERIES, "support_tickets": TICKETS, "user_recommendations": LISTS,
                       "product_price_history": PRICES, "event_logs": EVENTS}.items():
        schema = ", ".join(f"{c} {t.simpleString()}" for c, t in DECLARED_FIELDS[name].items())
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    return base


def day(month, d, *time):
    return dt.datetime(2025, month, d, *time)


WANT = {
    "rename_columns": ("user_id, recommended_product", [(1, 5), (1, 5), (1, None), (2, None), (3, None)]),
    "explode_array": ("user_id, position, recommended_product", [(1, 0, 5), (1, 1, 5), (1, 2, None), (2, None, None), (3, None, None)]),
    "flatten_struct_step": ("product_id, date, price", [(1, "2025-03-01", 1.5), (1, "2025-03-02", "NaN"), (1, None, 2.0), (2, None, None),
                                                        (3, "2025-03-01", 4.0)]),
    "drop_incomplete_step": ("product_id, date, price", [(1, "2025-03-01", 1.5)]),
    "fill_blanks_step": ("_seq, device, end_time", [(0, "web", "2025-03-01T10:01:30"), (1, "", ""), (2, "ios", "2025-03-01T11:59:00.3"),
                                                    (3, "", "2025-03-01T10:00:00"), (4, "web", T)]),
    "array_to_text_step": ("_seq, pages_visited, actions", [(0, "/, /cart", "view"), (1, "", ""), (2, "", ""), (3, "/", "a, a"),
                                                            (4, "later copy", "")]),
    "parse_timestamp": ("_seq, event_time", [(0, day(3, 1, 7, 0, 0, 500000)), (1, None), (2, None)]),
    "to_date_step": ("ticket_id, created_date", [(1, dt.date(2025, 3, 1)), (2, dt.date(2025, 3, 1)), (3, dt.date(2025, 4, 1)), (4, None)]),
    "format_timestamp": ("_seq, month, label", [(0, "2025-03", "01-03-2025 10:00"), (1, "2025-03", "03-03-2025 00:30"),
                                                (2, "2025-03", "01-03-2025 12:00"), (3, None, None)]),
    "duration_minutes": ("_seq, minutes", [(0, 1.5), (1, None), (2, -59.7 / 60), (3, None)]),
    "round_half_up": ("user_id, avg_minutes", [(1, 0.25), (None, None)]),
    "agg_sum_avg": ("user_id, total_minutes, avg_minutes", [(1, 30.3 / 60, 30.3 / 120), (None, None, None)]),
    "agg_min_max": ("user_id, first_start, last_end", [(1, day(3, 1, 10), day(3, 1, 11, 59, 0, 300000)), (None, None, day(3, 1, 10))]),
    "join_left": ("session_id, user_id, queries", [("s1", 1, 2), ("s2", 1, 2), ("s3", 1, 2), ("s4", None, None)]),
    "agg_count": ("issue_type, tickets", [("billing", 3), ("", 1)]),
    "agg_by_expressions": ("created_date, created_month, issue_type, tickets", [
        (dt.date(2025, 3, 1), "2025-03", "billing", 2), (dt.date(2025, 4, 1), "2025-04", "billing", 1), (None, None, "", 1)]),
    "agg_count_if": ("issue_type, open, pending, closed", [("billing", 0, 0, 2), ("", 1, 0, 0)]),
    "agg_count_distinct": ("user_id, queries", [(1, 2), (2, 1), (None, 1)]),
    "agg_avg_if": ("issue_type, avg_resolution_minutes", [("billing", 1.0), ("", None)]),
}


@pytest.mark.parametrize("job", WANT)
def test_job(spark, folder, job):
    columns, want = WANT[job]
    rows = getattr(steps, job)(spark, folder).select(*columns.split(", ")).collect()
    plain = lambda v: "NaN" if v != v else round(v, 9) if isinstance(v, float) else v
    assert sorted((tuple(map(plain, r)) for r in rows), key=repr) == sorted((tuple(map(plain, r)) for r in want), key=repr)


def test_columns(spark, folder):
    assert steps.drop_columns(spark, folder).columns == [c for c in DECLARED_FIELDS["user_sessions"] if c != "_id"]
    got = steps.conform_columns(spark, folder)
    assert got.columns == ["ticket_id", "user_id", "issue_type", "status", "created_at", "updated_at", "messages"]
    assert got.count() == len(TICKETS)
