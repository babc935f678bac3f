"""Jobs whose work and memory must not outgrow their tables."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from docmarts.operators.pairs import pair_counts
from docmarts.plans import learning, profiles, recommendations
from docmarts.session import run_dir
from docmarts.sources.collections import COLLECTIONS


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_interactions_are_worked_out_once(spark, monkeypatch):
    base, seen = run_dir(spark, "growth"), spark.sparkContext.accumulator(0)
    spark.createDataFrame([("a", 1, 5), ("b", 2, 6)], "_id string, _seq long, product_id long") \
        .write.parquet(f"{base}/product_price_history.parquet")

    def noted(user):
        seen.add(1)
        return user

    events = spark.sql("SELECT id AS event_id, id % 3 AS user_id, 5 + id % 2 AS product_id, 'purchase' AS event_type, "
                       "TIMESTAMP_NTZ '2025-03-01 10:00:00' AS event_time FROM range(12)")
    monkeypatch.setattr(learning, "interactions", lambda *_: events.withColumn("user_id", F.udf(noted, "long")("user_id")))
    assert learning.recommend_products_implicit(spark, base).count() == 6
    assert seen.value == 12


def test_product_sketches_are_kept_by_version_only(spark):
    base = run_dir(spark, "growth")
    rows = [("a", 1, "v1", [1, 2]), ("a", 1, "v1", [1, 2]), ("b", 2, "v1", [2, 3]), ("c", 3, None, None), (None, 4, "v2", [None])]
    spark.createDataFrame(rows, "_id string, _seq long, model_version string, recommended_products array<long>") \
        .write.parquet(f"{base}/user_recommendations.parquet")
    found = recommendations.approx_distinct_products_recommended(spark, base)
    assert {tuple(r) for r in found.collect()} == {("v1", 2, 3.0), (None, 1, 0.0), ("v2", 0, 0.0)}
    assert not re.search(r"keys=\[[^\]]*\b_id#[^\]]*\], functions=\[[^\n]*approx_count_distinct", plan_of(found))


def test_quality_report_reads_one_column_in_a_task(spark):
    base = run_dir(spark, "growth")
    for name in COLLECTIONS:
        spark.createDataFrame([("a", 1, "2025-03-01T10:00:00"), ("b", 1, "soon"), ("c", None, "")], "_id string, _seq long, timestamp string") \
            .write.parquet(f"{base}/{name}.parquet")
    found = profiles.raw_quality_report_of(spark, base)
    assert {tuple(r)[1:] for r in found.collect()} == {("_id", 3, 0, 0, 0, 3), ("_seq", 3, 1, 0, 0, 1), ("timestamp", 3, 0, 1, 1, 3)}
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan_of(found))
    assert scans and not any("," in columns for columns in scans)


def test_members_of_ordinary_groups_are_shuffled_once(spark):
    path = run_dir(spark, "growth")
    spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), ("b", 2), ("b", 3), ("c", 1), ("c", None), (None, 1), (None, 2)],
                          "session string, product long").write.parquet(path)
    broadcasts = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = pair_counts(spark.read.parquet(path), "session", "product")
        assert sorted(map(tuple, pairs.collect())) == [(1, 2, 2), (1, 3, 1), (2, 3, 1)]
        final = plan_of(pairs).split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcasts)
    shuffles = re.findall(r"^[ :+-]*Exchange hashpartitioning\((\w+)#", final, re.MULTILINE)
    assert sorted(shuffles) == ["item", "session"], final
