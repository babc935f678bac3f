"""Iterative graph algorithms on edge DataFrames.

Each iteration is a join and an aggregation; the state is checkpointed to
the shared checkpoint folder every few iterations, so the plan stays short
and a lost executor recomputes at most those iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmarts.session import saved, shared_dir


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_iter: int = 200,
             checkpoint_every: int = 5) -> DataFrame:
    """PageRank of a weighted directed graph ``edges(src, dst, weight)``.

    Nodes are the pages on some edge.  With N nodes, r(p) = (1 - d)/N +
    d * (sum over q->p of r(q) w(q,p) / W(q) + D/N), W(q) the out-weight of q
    and D the rank held by pages without out-edges.  Iterates to ``tol``
    (largest change) and returns (page, rank), ranks summing to 1.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    edges = saved(edges, "page-edges")
    # Links stay where their source's rank is, so a round shuffles only what pages hand on.
    places = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = edges.repartition(places, "src")
    out_w = placed.groupBy("src").agg(F.sum("weight").alias("__w"))
    links = placed.join(out_w.hint("shuffle_hash"), "src").select("src", "dst", (F.col("weight") / F.col("__w")).alias("__p")).persist()
    nodes = edges.select(F.col("src").alias("page"), F.lit(True).alias("__out")) \
        .union(edges.select("dst", F.lit(None).cast("boolean"))).groupBy("page").agg(F.max("__out").alias("__out"))
    nodes = saved(nodes, "page-nodes")
    n = max(1, nodes.count())
    held = F.sum(F.when(F.col("__out").isNull(), F.col("rank")))
    ranks = nodes.withColumn("rank", F.lit(1.0 / n)).repartition(places, "page").persist()
    dangling = ranks.agg(held).first()[0] or 0.0
    cached = ranks
    for i in range(max_iter):
        base = (1.0 - damping) / n + damping * dangling / n
        contrib = links.join(ranks.select(F.col("page").alias("src"), "rank").hint("shuffle_hash"), "src") \
            .groupBy(F.col("dst").alias("page")).agg(F.sum(F.col("rank") * F.col("__p")).alias("__c"))
        new = ranks.select("page", "__out", F.col("rank").alias("__old")).join(contrib.hint("shuffle_hash"), "page", "left") \
            .select("page", "__out", "__old",
                    (F.lit(base) + F.lit(damping) * F.coalesce(F.col("__c"), F.lit(0.0))).alias("rank"))
        stored = (i + 1) % checkpoint_every == 0
        new = new.checkpoint(eager=True) if stored else new.persist()
        delta, dangling = new.agg(F.max(F.abs(F.col("rank") - F.col("__old"))), held).first()
        dangling = dangling or 0.0
        done = delta is None or delta < tol
        if done:
            found = saved(new.select("page", "rank"), "page-ranks")
        # Each round's table is freed once the next one is there.
        for old in (cached, new if done and not stored else None, links if done else None):
            if old is not None:
                old.unpersist()
        if done:
            return found
        cached = None if stored else new
        ranks = new.drop("__old")
    raise RuntimeError(f"ranks still change by {delta} after {max_iter} rounds")


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph ``edges(a, b)`` of long node ids.

    Each round points every node at the least node of its neighbourhood,
    follows the pointers to their roots by repeated doubling, and replaces the
    nodes on the edges by their roots; edges inside a tree vanish.  It ends
    when no edge is left, so the result is always complete.  Neighbour minima
    combine on the map side, and every join reads saved tables on both sides,
    so Spark splits the rows of a hub or of a giant component over tasks.
    Returns (node, component), component being the least node reachable;
    nodes whose only edge is a loop, and null ends, are left out.
    """
    links = edges.select(F.col("a").cast("long").alias("u"), F.col("b").cast("long").alias("v")) \
        .where("u <> v").distinct()
    links = saved(links, "component-links")
    found = None
    while not links.isEmpty():
        both = links.union(links.select("v", "u"))
        trees = saved(both.groupBy(F.col("u").alias("node"))
                      .agg(F.least(F.min("v"), F.col("u")).alias("root")), "component-trees")
        while True:
            above = trees.select(F.col("node").alias("root"), F.col("root").alias("top"))
            jumped = saved(trees.join(above, "root").select("node", "root", "top"), "component-jumps")
            trees = jumped.select("node", F.col("top").alias("root"))
            if jumped.where("root <> top").isEmpty():
                break
        if found is None:
            found = trees
        else:
            higher = trees.select(F.col("node").alias("root"), F.col("root").alias("top"))
            found = saved(found.join(higher, "root", "left")
                          .select("node", F.coalesce("top", "root").alias("root")), "component-roots")
        for end in ("u", "v"):
            links = saved(links.join(trees.withColumnRenamed("node", end), end)
                          .select(F.col("root").alias(end), "v" if end == "u" else "u"), "component-ends")
        links = saved(links.where("u <> v")
                      .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct(),
                      "component-links")
    if found is None:
        return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return found.select("node", F.col("root").alias("component"))
