"""Jobs without a single right answer: brute force, bounds and quality checks."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from docmarts.operators.graphs import pagerank
from docmarts.operators.cleaning import dedup_latest
from docmarts.operators.similarity import near_duplicates
from docmarts.plans import events, learning, recommendations, sessions
from docmarts.plans.common import raw, staged_rows


def test_equal_sets_are_named_in_all_their_pairs(spark):
    long = [f"w{i}" for i in range(40)]
    sets = {1: long, 2: long[::-1], 3: long, 4: long[:-1], 5: long[:-1], 6: ["x"], 7: [], 8: [], 9: ["x", "y", "z"]}
    got = near_duplicates(spark.createDataFrame([*sets.items()], "id long, words array<string>"), "id", "words").collect()
    want = {(a, b): len({*sets[a]} & {*sets[b]}) / len({*sets[a]} | {*sets[b]}) for a in range(1, 6) for b in range(a + 1, 6)}
    assert {(r.a, r.b): r.jaccard for r in got} == want and len(got) == len(want)


def test_approx_distinct_users_within_5_percent(spark, sf_dir):
    exact = {r["day"]: r["active_users"] for r in events.daily_active_users(spark, sf_dir).collect()}
    for r in events.approx_daily_distinct_users(spark, sf_dir).collect():
        assert abs(r["approx_users"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]


def test_approx_distinct_products_within_2_percent(spark, sf_dir, duck):
    want = dict(duck.sql("""
        WITH d AS (SELECT * FROM user_recommendations QUALIFY row_number() OVER (PARTITION BY _id ORDER BY _seq) = 1)
        SELECT model_version, count(DISTINCT p) FROM (SELECT model_version, unnest(recommended_products) AS p FROM d)
        GROUP BY 1""").fetchall())
    for r in recommendations.approx_distinct_products_recommended(spark, sf_dir).collect():
        assert abs(r["approx_products"] - want.get(r["model_version"], 0)) <= 0.02 * want.get(r["model_version"], 0)


def test_quantiles_within_rank_bounds(spark, sf_dir):
    s = staged_rows(spark, sf_dir, "user_sessions")
    minutes = (F.timestamp_diff("MICROSECOND", "start_time", "end_time") / F.lit(60_000_000.0))
    values = {}
    for r in s.select("device", minutes.alias("m")).where(F.col("m").isNotNull()).collect():
        values.setdefault(r["device"], []).append(r["m"])
    for r in sessions.approx_session_duration_quantiles(spark, sf_dir).collect():
        v = sorted(values[r["device"]])
        n = len(v)
        assert r["sessions"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert v[lo - 1] <= got <= v[hi - 1]


def test_sample_is_bounded_stable_and_without_repeats(spark, sf_dir):
    population = staged_rows(spark, sf_dir, "user_sessions")
    a = sessions.sample_sessions_by_device(spark, sf_dir, seed=1)
    b = sessions.sample_sessions_by_device(spark, sf_dir, seed=1)
    c = sessions.sample_sessions_by_device(spark, sf_dir, seed=2)
    seqs = [r["_seq"] for r in a.collect()]
    assert len(seqs) == len(set(seqs))
    assert sorted(seqs) == sorted(r["_seq"] for r in b.collect())
    assert sorted(seqs) != sorted(r["_seq"] for r in c.collect())
    sizes = dict(population.groupBy("device").count().collect())
    drawn = dict(a.groupBy("device").count().collect())
    for device, n in sizes.items():
        assert abs(drawn.get(device, 0) - 0.1 * n) <= 3 * math.sqrt(0.09 * n) + 1
    assert a.exceptAll(population).count() == 0


@pytest.fixture(scope="module")
def bigger_dir():
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_spam_scores_rank_spam_higher(spark, bigger_dir):
    scored = learning.moderation_flag_classifier(spark, bigger_dir)
    reviews = dedup_latest(raw(spark, bigger_dir, "moderation_queue"), ["review_id"], ["_seq"]) \
        .where(F.col("flags").isNotNull() & (F.col("review_id") % 5 == 0)) \
        .select("review_id", F.exists("flags", lambda f: F.lower(F.trim(f)) == "spam").alias("y"))
    rows = scored.join(reviews, "review_id").collect()
    pos = [r["spam_score"] for r in rows if r["y"]]
    neg = [r["spam_score"] for r in rows if not r["y"]]
    auc = np.mean([(p > n) + 0.5 * (p == n) for p in pos for n in neg])
    assert auc >= 0.75
    assert all(0.0 <= r["spam_score"] <= 1.0 for r in scored.collect())


def test_issue_predictions_accuracy(spark, sf_dir):
    from docmarts.functions.text import normalize_label
    from docmarts.operators.cleaning import dedup_first
    pred = learning.ticket_issue_classifier(spark, sf_dir)
    truth = dedup_first(raw(spark, sf_dir, "support_tickets"), ["ticket_id"]) \
        .select("ticket_id", normalize_label("issue_type").alias("issue"))
    rows = pred.join(truth, "ticket_id").where(F.col("issue").isNotNull() & (F.col("issue") != "")).collect()
    assert rows and np.mean([r["predicted_issue"] == r["issue"] for r in rows]) >= 0.6


def test_product_lists_are_ten_distinct_catalog_products(spark, sf_dir):
    lists = learning.recommend_products_implicit(spark, sf_dir)
    catalog = raw(spark, sf_dir, "product_price_history").select("product_id").distinct()
    per_user = lists.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("product_id").alias("d"),
                                            F.min("rank").alias("lo"), F.max("rank").alias("hi"))
    assert per_user.where((F.col("n") != 10) | (F.col("d") != 10) | (F.col("lo") != 1) | (F.col("hi") != 10)).count() == 0
    assert lists.join(catalog, "product_id", "left_anti").count() == 0
    train, held = learning.holdout_split(learning.interactions(spark, sf_dir))
    assert per_user.count() == train.select("user_id").distinct().count()


def test_pagerank_computes_its_edges_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(weight):
        seen.add(1)
        return weight

    rows = [("a", "b", 1.0), ("b", "c", 2.0), ("b", "a", 2.0), ("c", "d", 1.0)]
    edges = spark.createDataFrame(rows, "src string, dst string, weight double") \
        .withColumn("weight", F.udf(counted, "double")("weight"))
    ranks = {r["page"]: r["rank"] for r in pagerank(edges, tol=1e-4).collect()}
    assert seen.value == len(rows)
    assert set(ranks) == set("abcd") and abs(sum(ranks.values()) - 1) < 1e-9
    base = 0.15 / 4 + 0.85 * ranks["d"] / 4
    assert abs(ranks["a"] - base - 0.85 * ranks["b"] / 2) < 1e-3 and abs(ranks["d"] - base - 0.85 * ranks["c"]) < 1e-3
    assert pagerank(edges.limit(0)).count() == 0
