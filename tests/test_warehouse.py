"""Tables in layers: refresh, reading by name, failures, and erasure of users."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from docmarts.plans.common import raw
from docmarts.plans.warehouse import COLLECTIONS, MARTS, erase, load, overview, refresh
from docmarts.session import run_dir
from docmarts.sinks.warehouse import Warehouse
from tests.compare import rows_of


@pytest.fixture()
def warehouse(spark):
    return Warehouse(spark, run_dir(spark, "warehouse-test"))


def sizes(warehouse):
    return {f"{r.layer}.{r.table_name}": r.row_count for r in overview(warehouse).collect()}


def test_failed_and_empty_loads_keep_tables(spark, warehouse, small_dir, monkeypatch):
    refresh(warehouse, small_dir, ["support_tickets", "user_sessions"])
    tickets, mart = (spark.table(t) for t in ("source.support_tickets", "mart.support_efficiency_mart"))
    before = rows_of(tickets), rows_of(mart)
    assert not warehouse.exists("mart", "user_activity_mart")  # two of its tables are missing
    documents = raw(spark, small_dir, "support_tickets")
    assert not load(warehouse, documents.limit(0), "support_tickets")
    with pytest.raises(Exception):
        load(warehouse, documents.withColumn("created_at", F.lit("soon")), "support_tickets")
    monkeypatch.setattr("docmarts.plans.warehouse.raw", lambda *a: documents.withColumn("created_at", F.lit("soon")))
    with pytest.raises(RuntimeError, match="support_tickets"):
        refresh(warehouse, small_dir, ["support_tickets"])
    assert (rows_of(spark.table("source.support_tickets")), rows_of(spark.table("mart.support_efficiency_mart"))) == before


def test_replace_and_append(spark, warehouse):
    one, two = spark.range(3), spark.range(2).withColumn("b", F.lit("x"))
    warehouse.replace(one, "scratch", "t")
    old = warehouse.read("scratch", "t")
    warehouse.replace(two, "scratch", "t")
    assert spark.table("scratch.t").columns == ["id", "b"] and old.count() == 3
    warehouse.append(two, "scratch", "t", "load")
    warehouse.append(two, "scratch", "t", "load")
    assert spark.table("scratch.t").count() == 4
    with pytest.raises(ValueError):
        warehouse.append(one, "scratch", "t")
    # Another warehouse starts without tables and takes the name over, but not that of a table that Spark manages.
    other = Warehouse(spark, run_dir(spark, "warehouse-test"))
    assert not other.exists("scratch", "t")
    other.replace(one, "scratch", "t")
    assert not warehouse.exists("scratch", "t") and spark.table("scratch.t").count() == 3
    one.write.mode("overwrite").saveAsTable("scratch.managed")
    with pytest.raises(ValueError):
        other.replace(two, "scratch", "managed")
    assert spark.table("scratch.managed").count() == 3


def test_erased_users_are_gone_for_good(spark, warehouse, small_dir):
    refresh(warehouse, small_dir, [c for c in COLLECTIONS if c != "product_price_history"], ["user_activity_mart"])
    names = [r.table_name for r in overview(warehouse).collect()]
    layer = lambda n: "mart" if n in MARTS else "source"
    tables = {n: spark.table(f"{layer(n)}.{n}").toPandas() for n in names}
    sessions = tables["user_sessions"]
    # Made up: requests of every seventh user, one of them twice, and one unknown user.
    asked = sorted({int(u) for t in tables.values() for u in t.user_id.dropna() if u % 7 == 0})
    request = spark.createDataFrame([(u,) for u in [*asked, asked[0], -1, None]], "user_id long")
    own = set(sessions[sessions.user_id.isin(asked)].session_id) - {""}
    report = {r.table_name: r for r in erase(warehouse, request).collect()}
    assert len(report) == 7
    for name, table in tables.items():
        gone = table.user_id.isin(asked)
        if name == "event_logs":
            gone |= table.user_id.isna() & table.session_id.isin(own)
            assert (gone & table.user_id.isna()).any()
        assert tuple(report[name])[1:] == (len(table), gone.sum(), len(table) - gone.sum())
        left = spark.table(f"{layer(name)}.{name}")
        assert left.where(F.col("user_id").isin(asked)).isEmpty() and left.count() == len(table) - gone.sum()
        versions = os.listdir(os.path.dirname(warehouse.folder(layer(name), name)).removeprefix("file:"))
        assert len(versions) == 1
    assert sum(r.rows_erased for r in erase(warehouse, request).collect()) == 0
    assert load(warehouse, raw(spark, small_dir, "event_logs"), "event_logs")
    assert spark.table("source.event_logs").count() == report["event_logs"].rows_left
