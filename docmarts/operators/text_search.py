"""Search for the texts most similar to each query, by cosine of word weights.

Texts are kept as blocks of bounded size, ordered by their heaviest words, and
for each block the greatest weight of every word is known.  From these follows
the best similarity that a block can offer a query.  A query first searches its
most promising block, then only those that could still beat what it has found.
Inside a block a matrix product compares the frequent words and an inverted
index the rare ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docmarts.session import saved

FOUND = "query long, text long, similarity double"
#: Words in more than this share of a block's texts are compared by matrix product.
FREQUENT = 1 / 16
#: More than single precision can be off in the similarity of two texts.
ROUNDING = 1e-4


def word_vectors(texts: DataFrame) -> DataFrame:
    """Unit vectors of word weights, for ``texts`` with id, copies and words (a list with repeats).

    A word weighs its count times ln(all texts / texts that have it), where
    each row counts ``copies`` times.  Words are known by their 64-bit hashes.
    Texts whose words all weigh nothing have no vector.
    """
    counts = texts.select("id", "copies", F.explode("words").alias("word")) \
        .groupBy("id", "copies", F.xxhash64("word").alias("word")).agg(F.count("*").alias("times"))
    counts = saved(counts, "text-words")
    total = texts.where(F.size("words") > 0).agg(F.sum("copies").alias("total"))
    rarity = counts.groupBy("word").agg(F.sum("copies").alias("having")).crossJoin(F.broadcast(total)) \
        .select("word", F.ln(F.col("total") / F.col("having")).alias("rarity")).where("rarity > 0")
    weighed = counts.join(rarity, "word").select(
        "id", F.struct((F.col("times") * F.col("rarity")).alias("weight"), "word").alias("entry"))
    # Heaviest words first; equal vectors are equal to the last digit.
    vectors = weighed.groupBy("id").agg(F.sort_array(F.collect_list("entry"), False).alias("entries"))
    length = F.sqrt(F.aggregate("entries", F.lit(0.0), lambda s, e: s + e["weight"] * e["weight"]))
    return vectors.withColumn("length", length).select(
        "id", F.col("entries.word").alias("words"), F.transform("entries", lambda e: e["weight"] / F.col("length")).alias("weights"))


def search_block(texts: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The k most similar texts of a block for each query; those without a common word are left out.

    Words that many texts have make the columns of a matrix, so that one product
    compares them for all pairs; the others are looked up in an inverted index.
    The product is in single precision, and the pairs that may be among the best
    are added up again in double.
    """
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(texts) and len(queries):
        words, weights, holder = flat(texts)
        order = np.argsort(words, kind="stable")
        words, weights, holder = words[order], weights[order], holder[order]
        known, first, having = np.unique(words, return_index=True, return_counts=True)
        frequent = having > len(texts) * FREQUENT
        column = np.where(frequent, np.cumsum(frequent) - 1, -1)
        groups = max(k, -(-len(texts) // 64))
        size = groups * -(-len(texts) // groups)  # the rows beyond the texts are zero
        exact = np.zeros((size, frequent.sum()))
        at = np.repeat(column, having)
        exact[holder[at >= 0], at[at >= 0]] = weights[at >= 0]
        rough = np.ascontiguousarray(exact.T, np.float32)
        ids = texts["id"].to_numpy()
        for start in range(0, len(queries), 64):
            part = queries.slice(start, 64)
            own, own_weights, asking = flat(part)
            place = np.minimum(np.searchsorted(known, own), len(known) - 1)
            common = known[place] == own
            place, own_weights, asking = place[common], own_weights[common], asking[common]
            wanted = np.zeros((len(part), exact.shape[1]))
            dense = frequent[place]
            wanted[asking[dense], column[place[dense]]] = own_weights[dense]
            scores = wanted.astype(np.float32) @ rough
            rare = None if dense.all() else np.zeros(scores.shape)
            for word, weight, query in zip(place[~dense], own_weights[~dense], asking[~dense]):
                a = first[word]
                b = a + having[word]
                rare[query, holder[a:b]] += weight * weights[a:b]  # a text has a word once
            if rare is not None:
                scores += rare
            # k groups of texts have a score that high, so the k best are at least as good.
            tops = scores.reshape(len(part), -1, groups).max(axis=1)
            least = np.partition(tops, groups - k, axis=1)[:, groups - k] - ROUNDING
            query, text = np.divmod(np.flatnonzero(scores >= np.maximum(least, np.finfo(np.float32).tiny)[:, None]), size)
            score = np.einsum("ij,ij->i", wanted[query], exact[text])
            if rare is not None:
                score += rare[query, text]
            best = np.lexsort([-score, query])
            query, text, score = query[best], text[best], score[best]
            nth = np.arange(len(query)) - np.searchsorted(query, query)
            query, text, score = (x[(nth < k) & (score > 0)] for x in (query, text, score))
            found.append((part["id"].to_numpy()[query], ids[text], np.minimum(score, 1.0)))
    return pa.table(dict(zip(("query", "text", "similarity"), (np.concatenate(c) for c in zip(*found)))))


def flat(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of the vectors, their weights, and the row that each belongs to."""
    lists = vectors["words"].combine_chunks()
    return (lists.flatten().to_numpy(), vectors["weights"].combine_chunks().flatten().to_numpy(),
            np.repeat(np.arange(len(vectors)), lists.value_lengths().to_numpy()))


def most_similar(texts: DataFrame, queries: DataFrame, k: int, block: int = 32_768) -> DataFrame:
    """The k ``texts`` most similar to each of ``queries``, both as ``word_vectors`` gives them.

    Returns query, text and similarity (above 0) with up to k rows for each
    query; which of equally similar texts come is open.
    """
    size = texts.count()
    blocks = max(1, -(-size // block))
    texts = saved(texts.repartitionByRange(blocks, F.get("words", F.lit(0)), F.get("words", F.lit(1)), "id")
                  .withColumn("block", F.spark_partition_id()), "text-blocks")
    queries = saved(queries, "text-queries")
    query_parts = max(1, -(-queries.count() // block))

    entries = lambda df, *keys: df.select(*keys, F.explode(F.arrays_zip("words", "weights")).alias("e")) \
        .select(*keys, F.col("e.words").alias("word"), F.col("e.weights").alias("weight"))
    greatest = entries(texts, "block").groupBy("block", "word").agg(F.max("weight").alias("greatest"))
    bounds = saved(entries(queries, "id").join(greatest, "word").groupBy("id", "block")
                   .agg(F.sum(F.col("weight") * F.col("greatest")).alias("bound")), "text-bounds")

    def search(visits: DataFrame) -> DataFrame:
        # A block with many queries is searched by several tasks.
        asked = queries.join(visits, "id").withColumn("part", F.pmod(F.xxhash64("id"), F.lit(query_parts)).cast("int"))
        held = texts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))))
        return held.groupBy("block", "part").cogroup(asked.groupBy("block", "part")) \
            .applyInArrow(lambda t, q: search_block(t, q, k), FOUND)

    def best(found: DataFrame, *order) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("similarity"), "text"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    promising = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("bound"), "block"))
    ranked = bounds.withColumn("nth", promising)
    found = saved(search(ranked.where("nth = 1").select("id", "block")), "text-first-search")
    if blocks > 1:
        reached = best(found).where(F.col("rank") == k).select(F.col("query").alias("id"), F.col("similarity").alias("reached"))
        more = ranked.where("nth > 1").join(reached, "id", "left").where(F.col("bound") > F.coalesce("reached", F.lit(0.0)))
        found = found.unionByName(search(more.select("id", "block")))
    return best(found).drop("rank")
