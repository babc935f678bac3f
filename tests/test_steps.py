"""Building-block jobs: round trips, rerun behaviour and counts checked by brute force."""

from __future__ import annotations
from docmarts.plans import steps
from docmarts.plans.common import raw, staged_rows
from docmarts.sinks.tables import LOAD_ID


def test_json_export_round_trip(spark, sf_dir):
    back = steps.infer_schema(spark, sf_dir)
    docs = raw(spark, sf_dir, "support_tickets")
    cols = ["_id", "_seq", "ticket_id", "user_id", "issue_type", "status", "created_at", "updated_at", "messages"]
    assert back.select(*cols).exceptAll(docs.select(*cols)).count() == 0
    assert docs.select(*cols).exceptAll(back.select(*cols)).count() == 0


def test_append_twice_doubles_every_row(spark, sf_dir):
    table = steps.sink_append(spark, sf_dir)
    once = staged_rows(spark, sf_dir, "product_price_history")
    assert table.count() == 2 * once.count()
    assert table.select(LOAD_ID).distinct().count() == 2


def test_sort_nulls_last_orders_days(spark, sf_dir):
    days = [r[0] for r in steps.sort_nulls_last(spark, sf_dir).select("created_date").collect()]
    present = [d for d in days if d is not None]
    assert present == sorted(present) and all(d is None for d in days[len(present):])
