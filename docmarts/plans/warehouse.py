"""The whole warehouse: staged collections in layer ``source``, marts in layer ``mart``.

Tables are read by layer and name, so marts and reports don't know where the
files are.  Users who were erased stay out of every later load.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmarts.plans.common import raw
from docmarts.plans.marts import support_efficiency, user_activity
from docmarts.plans.refresh import USER_ACTIVITY_INPUTS, USER_MART_LAYOUT, with_retry
from docmarts.plans.staging import SPECS, transform
from docmarts.session import run_dir
from docmarts.sinks.tables import Layout, new_load_id
from docmarts.sinks.warehouse import Warehouse
from docmarts.sources.collections import COLLECTIONS

log = logging.getLogger(__name__)

#: Each mart with its function, the source tables that it takes, and its layout.
MARTS = {
    "support_efficiency_mart": (support_efficiency, ["support_tickets"],
                                Layout(cluster_by=("created_month",), sort_by=("created_date", "issue_type"))),
    "user_activity_mart": (user_activity, USER_ACTIVITY_INPUTS, USER_MART_LAYOUT),
}
USER_COLLECTIONS = [c for c in COLLECTIONS if c != "product_price_history"]


def without_erased(warehouse: Warehouse, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` of a table without those of erased users, nor anonymous events of their sessions."""
    if "user_id" in rows.columns and warehouse.exists("privacy", "erased_users"):
        rows = rows.join(warehouse.read("privacy", "erased_users"), "user_id", "left_anti").select(*rows.columns)
        if name == "event_logs" and warehouse.exists("privacy", "erased_sessions"):
            sessions = warehouse.read("privacy", "erased_sessions").withColumnRenamed("session_id", "__session_id")
            own = F.col("user_id").isNull() & (F.col("session_id") == F.col("__session_id"))
            rows = rows.join(sessions, own, "left_anti")
    return rows


def load(warehouse: Warehouse, documents: DataFrame, name: str, load_id: str | None = None) -> bool:
    """Stage documents of a collection into layer ``source``; without documents the table stays as it is."""
    if documents.isEmpty():
        log.warning("no documents of %s; its table stays as it is", name)
        return False
    rows = without_erased(warehouse, transform(documents, SPECS[name]), name)
    if SPECS[name].write == "append":
        warehouse.append(rows, "source", name, load_id)
    else:
        warehouse.replace(rows, "source", name)
    return True


def build_mart(warehouse: Warehouse, name: str) -> None:
    """Rebuild a mart in layer ``mart`` from the source tables."""
    function, inputs, layout = MARTS[name]
    warehouse.replace(function(*(warehouse.read("source", n) for n in inputs)), "mart", name, layout)


def refresh(warehouse: Warehouse, source_dir: str, collections: list[str] = COLLECTIONS, marts: list[str] = [*MARTS]) -> None:
    """Stage the collections and rebuild the marts, each step tried twice.

    A failed load keeps its table and stops the marts that read it, but not the
    others; a mart also waits for source tables that never had a document.  All
    failures are reported together at the end.
    """
    failed: dict[str, Exception] = {}

    def attempt(name: str, step) -> None:
        try:
            with_retry(step, name)
        except Exception as e:
            log.error("%s failed: %s", name, e)
            failed[name] = e

    for name in collections:
        load_id = new_load_id()
        attempt(name, lambda: load(warehouse, raw(warehouse.spark, source_dir, name), name, load_id))
    for name in marts:
        inputs = MARTS[name][1]
        if not failed.keys() & set(inputs) and all(warehouse.exists("source", n) for n in inputs):
            attempt(name, lambda: build_mart(warehouse, name))
    if failed:
        raise RuntimeError(f"not refreshed: {', '.join(failed)}") from next(iter(failed.values()))


def overview(warehouse: Warehouse) -> DataFrame:
    """Columns and rows of every table of the warehouse, as found by its name."""
    parts = []
    for layer, names in (("source", COLLECTIONS), ("mart", MARTS)):
        for name in names:
            if warehouse.exists(layer, name):
                table = warehouse.read(layer, name)
                parts.append(table.agg(F.count("*").alias("row_count")).select(
                    F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
                    F.lit(len(table.columns)).cast("bigint").alias("column_count"), "row_count"))
    if not parts:
        return warehouse.spark.createDataFrame([], "layer string, table_name string, column_count bigint, row_count bigint")
    return reduce(DataFrame.union, parts)


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set up a new warehouse, fill it, and tell what each of its tables holds."""
    warehouse = Warehouse(spark, run_dir(spark, "warehouse"))
    refresh(warehouse, source_dir)
    return overview(warehouse)


def erase(warehouse: Warehouse, users: DataFrame) -> DataFrame:
    """Erase all rows of ``users`` (user_id) from the source tables and the user activity mart, for good.

    Events without a user go too if they belong to a session of an erased user.
    The requests are stored first, so that a run that failed half-way can simply
    be repeated, and later loads leave these users out.  Older versions of the
    tables are deleted; those written by an earlier process are named in the log
    for deletion by whoever runs the warehouse.

    Returns table_name, rows_before, rows_erased and rows_left of each table.
    """
    def remember(new: DataFrame, name: str) -> None:
        new = new.dropna().distinct()
        if warehouse.exists("privacy", name):
            new = new.union(warehouse.read("privacy", name)).distinct()
        warehouse.replace(new, "privacy", name)

    remember(users.select(F.col("user_id").cast("long").alias("user_id")), "erased_users")
    if warehouse.exists("source", "user_sessions"):
        sessions = warehouse.read("source", "user_sessions").join(warehouse.read("privacy", "erased_users"), "user_id", "left_semi")
        remember(sessions.where("session_id <> ''").select("session_id"), "erased_sessions")
    report = []
    for layer, name in [*(("source", n) for n in USER_COLLECTIONS), ("mart", "user_activity_mart")]:
        if warehouse.exists(layer, name):
            table = warehouse.read(layer, name)
            before = table.count()
            warehouse.replace(without_erased(warehouse, table, name), layer, name, MARTS[name][2] if name in MARTS else None)
            left = warehouse.drop_former(layer, name)
            if left:
                log.warning("older versions of %s.%s still hold erased users: %s", layer, name, ", ".join(left))
            after = warehouse.read(layer, name).count()
            report.append((name, before, before - after, after))
    return warehouse.spark.createDataFrame(report, "table_name string, rows_before bigint, rows_erased bigint, rows_left bigint")
