"""End-to-end refreshes: stage collections, then rebuild a mart from the staged tables.

Each step is retried once.  A load that fails does not undo the others; the
mart is built only when every load it needs succeeded, and always from the
staged tables read back, so a load that saw no documents contributes its
previous table.  Marts are replaced atomically and laid out for lookups.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmarts.plans.common import raw_path
from docmarts.plans.marts import product_activity, support_efficiency, user_activity
from docmarts.plans.staging import SPECS, LoadResult, replicate
from docmarts.sinks.tables import LOAD_ID, Layout, new_load_id, replace_table, table_exists
from docmarts.sources.collections import COLLECTIONS, read_table

log = logging.getLogger(__name__)

T = TypeVar("T")

AUDIT_SCHEMA = "dataset string, stage string, row_count bigint"


def with_retry(step: Callable[[], T], name: str, attempts: int = 2) -> T:
    """Run ``step``; on failure run it again, up to ``attempts`` times in all."""
    for attempt in range(1, attempts + 1):
        try:
            return step()
        except Exception:
            if attempt == attempts:
                raise
            log.warning("step %s failed (attempt %d), retrying", name, attempt, exc_info=True)
    raise AssertionError("unreachable")


def stage_collections(spark: SparkSession, source_dir: str, staged_dir: str,
                      names: Sequence[str] = COLLECTIONS, retry: bool = True
                      ) -> tuple[dict[str, LoadResult], dict[str, Exception]]:
    """Run the staging loads of ``names``; returns successes and failures by name."""
    done: dict[str, LoadResult] = {}
    failed: dict[str, Exception] = {}
    for name in names:
        def step(name=name, load_id=new_load_id()):
            return replicate(spark, raw_path(source_dir, name), f"{staged_dir}/{name}", SPECS[name], load_id=load_id)
        try:
            result = with_retry(step, f"stage {name}", 2 if retry else 1)
        except Exception as exc:
            log.error("staging %s failed: %s", name, exc)
            failed[name] = exc
            continue
        log.info("staged %s: extracted=%d transformed=%d loaded=%d", name,
                 result.extracted, result.transformed, result.loaded)
        done[name] = result
    return done, failed


def audit_frame(spark: SparkSession, results: dict[str, LoadResult]) -> DataFrame:
    """(dataset, stage, row_count) rows for the loads that ran."""
    rows = [r for res in results.values() for r in res.audit_rows()]
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def replicate_all(spark: SparkSession, source_dir: str, staged_dir: str, audit_path: str) -> DataFrame:
    """Stage all seven collections and write their audit table; returns the audit."""
    done, failed = stage_collections(spark, source_dir, staged_dir)
    audit = audit_frame(spark, done)
    replace_table(audit, audit_path)
    if failed:
        log.error("loads failed: %s", ", ".join(sorted(failed)))
    return read_table(spark, audit_path)


def _staged(spark: SparkSession, staged_dir: str, name: str) -> DataFrame:
    df = read_table(spark, f"{staged_dir}/{name}")
    return df.drop(LOAD_ID) if LOAD_ID in df.columns else df


SUPPORT_MART_LAYOUT = Layout(partition_by=("created_month",), sort_by=("created_date", "issue_type"))
USER_MART_LAYOUT = Layout(cluster_by=("user_id",))


def refresh_support_efficiency(spark: SparkSession, source_dir: str, staged_dir: str,
                               mart_path: str) -> DataFrame:
    """Stage tickets, then rebuild the support efficiency mart from the staged table.

    The mart is split into folders by month and sorted by day and issue type
    inside them.  Returns the stored mart in day order (nulls last).
    """
    done, failed = stage_collections(spark, source_dir, staged_dir, ["support_tickets"])
    if failed:
        raise RuntimeError("support_tickets staging failed; the mart keeps its previous rows") \
            from failed["support_tickets"]

    def build():
        mart = support_efficiency(_staged(spark, staged_dir, "support_tickets"))
        replace_table(mart, mart_path, SUPPORT_MART_LAYOUT)
    with_retry(build, "support_efficiency_mart")
    from docmarts.plans.marts import SUPPORT_EFFICIENCY_COLUMNS
    return (read_table(spark, mart_path).select(*SUPPORT_EFFICIENCY_COLUMNS)
            .orderBy(F.col("created_date").asc_nulls_last()))


USER_ACTIVITY_INPUTS = ["user_sessions", "search_queries", "support_tickets", "user_recommendations"]


def refresh_user_activity(spark: SparkSession, source_dir: str, staged_dir: str, mart_path: str,
                          multiply: bool = True) -> DataFrame:
    """Stage the four inputs, then, if all succeeded, rebuild the user activity mart.

    The mart is range-partitioned and sorted by user id, so lookups by user
    read one file's matching row groups.
    """
    done, failed = stage_collections(spark, source_dir, staged_dir, USER_ACTIVITY_INPUTS)
    if failed:
        raise RuntimeError(f"staging failed for {sorted(failed)}; the mart keeps its previous rows")
    missing = [n for n in USER_ACTIVITY_INPUTS if not table_exists(spark, f"{staged_dir}/{n}")]
    if missing:
        raise RuntimeError(f"no staged table yet for {missing}")

    def build():
        mart = user_activity(*[_staged(spark, staged_dir, n) for n in USER_ACTIVITY_INPUTS],
                             multiply=multiply)
        replace_table(mart, mart_path, USER_MART_LAYOUT)
    with_retry(build, "user_activity_mart")
    return read_table(spark, mart_path)


PRODUCT_INPUTS = ["event_logs", "moderation_queue", "product_price_history"]


def refresh_products(spark: SparkSession, source_dir: str, staged_dir: str, mart_path: str) -> DataFrame:
    """Stage events, reviews and prices, then, if all succeeded, rebuild the product mart from the staged tables.

    The mart is range-partitioned and sorted by product id.  Each refresh
    appends the prices again, which changes nothing in the mart.
    """
    _, failed = stage_collections(spark, source_dir, staged_dir, PRODUCT_INPUTS)
    if failed:
        raise RuntimeError(f"staging failed for {sorted(failed)}; the mart keeps its previous rows") from next(iter(failed.values()))
    missing = [n for n in PRODUCT_INPUTS if not table_exists(spark, f"{staged_dir}/{n}")]
    if missing:
        raise RuntimeError(f"no staged table yet for {missing}")

    def build():
        replace_table(product_activity(*(_staged(spark, staged_dir, n) for n in PRODUCT_INPUTS)), mart_path,
                      Layout(cluster_by=("product_id",)))
    with_retry(build, "product_mart")
    return read_table(spark, mart_path)


def replicate_all_collections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: stage all seven collections into a fresh folder and return the audit table."""
    from docmarts.session import run_dir
    base = run_dir(spark, "replicate_all")
    return replicate_all(spark, source_dir, f"{base}/staged", f"{base}/audit/staging_audit")


def refresh_support_efficiency_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: stage tickets and rebuild the stored support efficiency mart."""
    from docmarts.session import run_dir
    base = run_dir(spark, "refresh_support_efficiency")
    return refresh_support_efficiency(spark, source_dir, f"{base}/staged",
                                      f"{base}/mart/support_efficiency_mart")


def refresh_user_activity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: stage the four inputs and rebuild the stored user activity mart."""
    from docmarts.session import run_dir
    base = run_dir(spark, "refresh_user_activity")
    return refresh_user_activity(spark, source_dir, f"{base}/staged",
                                 f"{base}/mart/user_activity_mart")


def refresh_product_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: stage events, reviews and prices and build the stored product mart."""
    from docmarts.session import run_dir
    base = run_dir(spark, "refresh_products")
    return refresh_products(spark, source_dir, f"{base}/staged", f"{base}/mart/product_mart")
