"""Near-duplicate detection with MinHash and banded locality-sensitive hashing.

Each text becomes its set of word shingles.  ``k`` MinHash values estimate
Jaccard similarity; split into ``bands`` bands of ``rows`` values, two sets
become candidates when all values of some band agree, which happens with
probability 1 - (1 - s^rows)^bands for similarity s.  Candidates are joined
on (band, band hash), so no pairs are formed outside shared buckets, and
each candidate's exact Jaccard index is computed from the shingle sets.
Equal sets are hashed and compared as one; only the result names all of their rows.
All steps are built-in expressions (higher-order array functions).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmarts.session import saved


def words(text: Column) -> Column:
    """Lower-cased words of a text split on white space."""
    return F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")


def shingle_sets(df: DataFrame, id_col: str, words_col: str, n: int = 3) -> DataFrame:
    """(id, set of distinct runs of ``n`` consecutive words); rows with fewer words are left out.

    The word list must be a column of ``df`` (not an expression): it is used
    inside a lambda, where an inlined expression would be re-evaluated for
    every element.  The sets are written to the checkpoint folder, since
    hashing and scoring read them again.
    """
    from docmarts.session import shared_dir
    shared_dir(df.sparkSession)
    w = F.col(words_col)
    count = F.size(w) - n + 1
    grams = F.transform(F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0))),
                        lambda i: F.array_join(F.slice(w, i + 1, n), " "))
    return df.where(count >= 1).select(id_col, F.array_distinct(grams).alias("shingles")) \
        .checkpoint(eager=True)


def near_duplicates(df: DataFrame, id_col: str, set_col: str, threshold: float = 0.7,
                    bands: int = 20, rows: int = 5, seed: int = 7) -> DataFrame:
    """Pairs (a < b) of rows whose sets have Jaccard index >= ``threshold``; empty sets have none.

    ``bands``, ``rows`` and ``seed`` are those of ``similar_sets``.
    """
    in_order = F.sort_array(set_col)
    keyed = df.where(F.size(set_col) > 0).select(
        F.col(id_col).alias("id"), F.xxhash64(in_order).alias("__h0"), F.xxhash64(F.lit(1), in_order).alias("__h1"))
    first = keyed.groupBy("__h0", "__h1").agg(F.min("id").alias("first"))
    members = saved(keyed.join(first, ["__h0", "__h1"]).select("id", "first"), "equal-sets")
    distinct = df.join(members.where("id = first").select(F.col("id").alias(id_col)), id_col, "left_semi")
    pairs = similar_sets(distinct, id_col, set_col, threshold, bands, rows, seed).toDF("first_a", "first_b", "jaccard")
    itself = members.where("id <> first").select(F.col("first").alias("first_a"), F.col("first").alias("first_b"), F.lit(1.0).alias("jaccard"))
    named = pairs.unionByName(itself.distinct()).join(members.toDF("a", "first_a"), "first_a").join(members.toDF("b", "first_b"), "first_b")
    return named.where("first_a <> first_b or a < b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "jaccard")


def similar_sets(df: DataFrame, id_col: str, set_col: str, threshold: float, bands: int, rows: int, seed: int) -> DataFrame:
    """Pairs (a < b) of rows whose sets, none equal to another, have Jaccard index >= ``threshold``.

    With 20 bands of 5, pairs at similarity 0.8 become
    candidates with probability 0.9996 and pairs at 0.5 with 0.47.
    """
    k = bands * rows
    seeds = F.array(*[F.lit(seed * 1000 + i) for i in range(k)])
    sig = F.transform(seeds, lambda s: F.array_min(F.transform(F.col(set_col), lambda x: F.xxhash64(x, s))))
    signed = df.select(id_col, sig.alias("__sig"))
    # One column per band, so the signature is referenced (and computed) once per row.
    band_keys = F.array(*[F.struct(F.lit(b).alias("band"),
                                   F.xxhash64(F.slice(F.col("__sig"), b * rows + 1, rows)).alias("h"))
                          for b in range(bands)])
    buckets = signed.select(id_col, F.explode(band_keys).alias("__k")).select(id_col, "__k.band", "__k.h")
    a = buckets.select(F.col(id_col).alias("a"), "band", "h")
    b = buckets.select(F.col(id_col).alias("b"), "band", "h")
    candidates = a.join(b, ["band", "h"]).where(F.col("a") < F.col("b")).select("a", "b").distinct()
    sets = df.select(F.col(id_col).alias("__id"), F.col(set_col).alias("__s"))
    left = sets.select(F.col("__id").alias("a"), F.col("__s").alias("sa"))
    right = sets.select(F.col("__id").alias("b"), F.col("__s").alias("sb"))
    scored = candidates.join(left, "a").join(right, "b").select(
        "a", "b",
        (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))).alias("jaccard"))
    return scored.where(F.col("jaccard") >= threshold)
