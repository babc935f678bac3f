"""The incremental mart equals the corrected mart however documents are split and ordered."""

from __future__ import annotations

import pytest

from docmarts.plans import incremental
from docmarts.plans.common import raw
from docmarts.plans.incremental import incremental_user_activity_mart, merge_staged
from docmarts.session import run_dir
from docmarts.sinks.tables import replace_table


def test_merged_rows_are_not_ordered_again(spark, small_dir, monkeypatch):
    plans = []

    def noted(table, path):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return replace_table(table, path)

    monkeypatch.setattr(incremental, "replace_table", noted)
    path = f"{run_dir(spark, 'incremental-test')}/support_tickets"
    for _ in range(2):
        merge_staged(spark, path, raw(spark, small_dir, "support_tickets"), "support_tickets")
    assert len(plans) == 2 and "Window" not in plans[1]


def test_first_version_stays_whichever_load_brings_it(spark):
    path = f"{run_dir(spark, 'incremental-test')}/support_tickets"

    def merge(*rows):
        """Merge made-up tickets (ticket_id, _seq, user_id); returns the touched users and the staged rows."""
        documents = spark.createDataFrame([(f"{t}-{seq}", seq, t, user, "2025-01-01", None) for t, seq, user in rows],
                                          "_id string, _seq long, ticket_id long, user_id long, created_at string, updated_at string")
        users = merge_staged(spark, path, documents, "support_tickets")
        touched = None if users is None else {u.user_id for u in users.collect()}
        return touched, {(r.ticket_id, r._seq, r.user_id) for r in spark.read.parquet(path).collect()}

    assert merge((1, 5, 7), (2, 6, 8), (None, 7, 9), (3, None, 7)) == ({7, 8, 9}, {(1, 5, 7), (2, 6, 8), (None, 7, 9), (3, None, 7)})
    # Tickets 1, 3 and the one without an id come in an earlier version, ticket 2 in a later one, twice.
    second = {(1, 2, 8), (2, 6, 8), (None, 3, None), (3, 9, 7), (4, 1, 5)}
    assert merge((1, 2, 8), (2, 8, 7), (2, 8, 7), (None, 3, None), (3, 9, 7), (4, 1, 5)) == ({5, 7, 8, 9, None}, second)
