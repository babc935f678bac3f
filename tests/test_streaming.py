"""Stream jobs over several batches with a restart equal the batch answers."""

from __future__ import annotations

import pytest
from docmarts.session import run_dir
from docmarts.streaming import carts, tickets
from tests.conftest import duck_for


@pytest.fixture(scope="module")
def folder(sf_dir):
    return sf_dir


@pytest.fixture(scope="module")
def con(folder):
    return duck_for(folder)


#: Made-up documents of four collections.
DOCUMENTS = {
    "event_logs": ("_id string, _seq long, event_id long, timestamp string, event_type string, user_id long, session_id string, details string", [
        ("a", 1, 1, "2025-03-01T10:00:00", "add_to_cart", 7, "s", '{"product_id": 5}'),
        ("b", 2, 2, "2025-03-01T11:00:00", "purchase", 8, "t", '{"product_id": 6, "amount": 2.5, "currency": "EUR"}')]),
    "search_queries": ("_id string, _seq long, query_id long, user_id long, timestamp string, query_text string, results_count long", [
        ("a", 1, 1, 7, "2025-03-01T10:00:00", "lamp", 0), ("b", 2, 2, 7, "2025-03-01T10:01:00", "chair", 3)]),
    "support_tickets": ("_id string, _seq long, ticket_id long, user_id long, issue_type string, status string, created_at string, "
                        "updated_at string, messages array<string>", [
        ("a", 1, 3, 8, "refund", "open", "2025-03-02T10:00:00", "2025-03-02T10:00:00", ["broken"]),
        ("b", 2, 4, 7, "refund", "open", "2025-03-02T10:00:00", "2025-03-02T10:00:00", ["late"])]),
    "product_price_history": ("_id string, _seq long, product_id long, price_changes array<struct<date: string, price: double>>, "
                              "currency string, current_price double", [
        ("a", 1, 5, [("2025-03-01", 2.0)], "EUR", 2.0), ("b", 2, 6, [("2025-03-01", 3.0)], "EUR", 3.0)]),
}


@pytest.fixture(scope="module")
def table_folders(spark):
    base = run_dir(spark, "table-folders")
    for name, (schema, rows) in DOCUMENTS.items():
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{base}/{name}.parquet")
    return base


@pytest.mark.parametrize("job, column, values", [
    (carts.stream_abandoned_carts, "event_id", [1]),
    (tickets.stream_ticket_context, "product_id", [6, None]),
])
def test_tables_that_are_folders_of_files(spark, table_folders, job, column, values):
    assert sorted((r[column] for r in job(spark, table_folders).collect()), key=lambda v: (v is None, v)) == values
