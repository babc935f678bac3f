"""End-to-end refresh guarantees on hand-built ticket exports (made up for the tests)."""

from __future__ import annotations

import os
import tempfile

import pytest

from docmarts.plans.common import raw
from docmarts.plans.refresh import PRODUCT_INPUTS, refresh_products, refresh_support_efficiency
from docmarts.sources.collections import read_table
from tests.compare import rows_of

COLUMNS = ("_id string, _seq bigint, ticket_id bigint, user_id bigint, issue_type string, status string, "
           "created_at string, updated_at string, messages array<string>, channel string")


def _export(spark, folder, rows):
    spark.createDataFrame(rows, COLUMNS).write.mode("overwrite").parquet(os.path.join(folder, "support_tickets.parquet"))


def test_refresh_keeps_mart_on_failure_and_reuses_staged_rows_on_empty_input(spark):
    base = tempfile.mkdtemp(prefix="docmarts-refresh-")
    src, staged, mart = os.path.join(base, "raw"), os.path.join(base, "staged"), os.path.join(base, "mart", "m")
    _export(spark, src, [("a", 1, 1, 1, "billing", "closed", "2025-03-01T10:00:00", "2025-03-01T11:30:00", None, "web")])
    first = refresh_support_efficiency(spark, src, staged, mart).collect()
    assert [(r["issue_type"], r["total_tickets"], r["avg_resolution_time_minutes"]) for r in first] == \
        [("billing", 1, 90.0)]
    # A malformed time fails staging: the stored mart keeps its rows.
    _export(spark, src, [("b", 2, 2, 1, "delivery", "open", "not a time", None, None, "web")])
    with pytest.raises(Exception):
        refresh_support_efficiency(spark, src, staged, mart)
    assert [r["issue_type"] for r in read_table(spark, mart).collect()] == ["billing"]
    # No documents: the staged table keeps its rows and the mart is rebuilt from them.
    _export(spark, src, [])
    again = refresh_support_efficiency(spark, src, staged, mart).collect()
    assert [(r["issue_type"], r["total_tickets"]) for r in again] == [("billing", 1)]


def test_mart_layouts_prune_lookups(spark, small_dir):
    from pyspark.sql import functions as F

    from docmarts.plans.refresh import refresh_user_activity
    base = tempfile.mkdtemp(prefix="docmarts-layout-")
    support = refresh_support_efficiency(spark, small_dir, os.path.join(base, "staged"),
                                         os.path.join(base, "mart", "support"))
    month = support.where(F.col("created_month").isNotNull()).first()["created_month"]
    lookup = read_table(spark, os.path.join(base, "mart", "support")).where(F.col("created_month") == month)
    plan = lookup._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(created_month" in plan
    users = refresh_user_activity(spark, small_dir, os.path.join(base, "staged2"), os.path.join(base, "mart", "users"))
    some_user = users.where(F.col("user_id").isNotNull()).first()["user_id"]
    by_user = read_table(spark, os.path.join(base, "mart", "users")).where(F.col("user_id") == some_user)
    plan = by_user._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id," in plan
    assert by_user.count() == 1


def test_product_mart_stays_the_same_when_prices_are_appended_again(spark, small_dir):
    base = tempfile.mkdtemp(prefix="docmarts-products-")
    staged, mart = os.path.join(base, "staged"), os.path.join(base, "mart", "products")
    first = rows_of(refresh_products(spark, small_dir, staged, mart))
    prices = read_table(spark, f"{staged}/product_price_history").count()
    assert rows_of(refresh_products(spark, small_dir, staged, mart)) == first and first
    assert read_table(spark, f"{staged}/product_price_history").count() == 2 * prices
    # Without documents the staged tables stay; a missing export fails its load and keeps the mart.
    for name in PRODUCT_INPUTS[:2]:
        raw(spark, small_dir, name).limit(0).write.parquet(f"{base}/raw/{name}.parquet")
    with pytest.raises(RuntimeError):
        refresh_products(spark, f"{base}/raw", staged, mart)
    assert rows_of(read_table(spark, mart)) == first
    raw(spark, small_dir, PRODUCT_INPUTS[2]).limit(0).write.parquet(f"{base}/raw/{PRODUCT_INPUTS[2]}.parquet")
    assert rows_of(refresh_products(spark, f"{base}/raw", staged, mart)) == first
