"""Nearest neighbours by collision counting on sorted projections.

After Huang et al., "Query-aware Locality-Sensitive Hashing for Approximate
Nearest Neighbor Search" (VLDB 2015).  Each vector has some random
projections, every one kept as its own sorted array.  A query opens a window
around its own value in each array and widens all of them together (virtual
rehashing).  Vectors that fall in enough windows are compared exactly.

Vectors and queries are dealt into blocks of bounded size.  Every query meets
every block, and only its best few of each go on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmarts.session import saved

#: With these, well over nine in ten neighbours are found, also among vectors without clusters.
PROJECTIONS = 128
THRESHOLD = 0.8
VERIFIED = 0.2
WIDENING = 1.03
SAMPLE = 256


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the vectors that can be compared: not null, not zero, all components finite."""
    vector = F.col("embedding").cast("array<double>")
    good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")) \
        .where(F.col("vec_id").isNotNull() & F.forall("vector", good) & F.exists("vector", lambda x: x != 0))


def collisions(values: np.ndarray, wanted: np.ndarray, target: int) -> list[np.ndarray]:
    """For each query the rows that share enough windows with it, at least ``target`` of them.

    ``values`` and ``wanted`` hold the projections of vectors and queries.
    A query's windows start at the width by which its share of a sample passes
    the collision threshold, so few rows more than ``target`` do, and grow,
    faster each time, until enough rows pass.
    """
    rows, arrays = values.shape
    if target >= rows:
        return [np.arange(rows)] * len(wanted)
    order = np.argsort(values, axis=0, kind="stable")
    ordered = np.ascontiguousarray(np.take_along_axis(values, order, axis=0).T)
    need = int(np.ceil(THRESHOLD * arrays))
    sample = values[::-(-rows // SAMPLE)]
    share = -(-target * len(sample) // rows) - 1
    passing = lambda w: np.partition(np.abs(sample - w), need - 1, axis=1)[:, need - 1]
    width = np.array([np.partition(passing(w), share)[share] for w in wanted]) + 1e-12
    widening = WIDENING
    # The place of each row in each array tells whether a window holds it.
    places = np.empty((arrays, rows), np.uint16 if rows <= 1 << 16 else np.uint32)
    np.put_along_axis(places, order.T, np.arange(rows, dtype=places.dtype)[None], axis=1)
    found: list[np.ndarray | None] = [None] * len(wanted)
    active = np.arange(len(wanted))
    while len(active):
        edges = np.stack([np.stack([np.searchsorted(ordered[i], wanted[active, i] - width[active], side="left"),
                                    np.searchsorted(ordered[i], wanted[active, i] + width[active], side="right")])
                          for i in range(arrays)], axis=2)
        open_queries = []
        for q, low, high in zip(active, *edges):
            inside = places - low.astype(places.dtype)[:, None] < (high - low)[:, None].astype(np.uint32)
            hits = np.flatnonzero(inside.sum(axis=0, dtype=np.uint16) >= need)
            if len(hits) >= target:
                found[q] = hits
            else:
                open_queries.append(q)
        active = np.array(open_queries, np.int64)
        width *= widening
        widening *= widening
    return found


def search_block(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The k nearest rows of a block for each query, ties to the smaller id; a query doesn't find its own id."""
    names = ["query_id", "vec_id", "score"]
    ids, query_ids = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    found: list[tuple[np.ndarray, ...]] = []
    if len(ids) and len(query_ids):
        matrix = lambda t: t["vector"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)
        points, wanted = matrix(vectors), matrix(queries)
        axes = np.random.default_rng(11).standard_normal((points.shape[1], PROJECTIONS))
        target = max(2 * k + 1, int(VERIFIED * len(ids)))
        for q, rows in enumerate(collisions(points @ axes, wanted @ axes, target)):
            rows = rows[ids[rows] != query_ids[q]]
            score = np.sqrt(((points[rows] - wanted[q]) ** 2).sum(axis=1))
            best = np.lexsort([ids[rows], score])[:k]
            found.append((np.full(len(best), query_ids[q]), ids[rows][best], score[best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=names)


def neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, block: int = 8192, query_block: int = 1024,
               least_blocks: int = 64) -> DataFrame:
    """The k nearest ``vectors`` of each of ``queries`` (vec_id, embedding) by Euclidean distance.

    Returns query_id, rank (from 1), vec_id and score.  Nulls, zero vectors and
    vectors with null or non-finite components take no part, nor do vectors of
    another length than the query.  Rows that repeat an id and vector count once.
    """
    points = saved(usable(vectors).distinct().withColumn("width", F.size("vector")), "neighbour-vectors")
    wanted = usable(queries).distinct().withColumn("width", F.size("vector"))
    blocks = max(least_blocks, -(-points.count() // block))
    query_blocks = max(1, -(-wanted.count() // query_block))
    deal = lambda n: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = points.withColumn("b", deal(blocks)).withColumn("q", every(query_blocks))
    right = wanted.withColumn("q", deal(query_blocks)).withColumn("b", every(blocks))
    near = left.groupBy("width", "b", "q").cogroup(right.groupBy("width", "b", "q")) \
        .applyInArrow(lambda v, w: search_block(v, w, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def hundredth_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100, among all others."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return neighbours(vectors, vectors.where("vec_id % 100 = 0"))
