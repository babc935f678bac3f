"""Counting of pairs within groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmarts.session import saved


def pair_counts(members: DataFrame, group: str, item: str, piece: int = 500) -> DataFrame:
    """In how many groups each two items stand together, for distinct rows of ``group`` and ``item``.

    Returns item, other and together, each pair once with item < other.  Groups
    meet themselves by one shuffle of their members.  Only a group of more than
    about ``piece`` items is cut into pieces, and each two pieces meet under a key
    of their own, so that one large group keeps many tasks busy.  Counts are added
    up before the shuffle.  ``members`` is read several times and should be a
    stored table.
    """
    members = members.select(F.col(group).alias("g"), F.col(item).alias("item"))
    # Stored, so that Spark knows how few these are before it plans the joins with them.
    large = saved(members.groupBy("g").agg(F.ceil(F.count("*") / piece).cast("int").alias("pieces")).where("pieces > 1"), "large-groups")
    small = members.join(large, "g", "left_anti")
    within_small = small.join(small.withColumnRenamed("item", "other"), "g")
    cut = members.join(large, "g").withColumn("own", F.pmod(F.xxhash64("item"), F.col("pieces")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    left = cut.select("g", "item", F.col("own").alias("a"), every.alias("b"))
    right = cut.select("g", F.col("item").alias("other"), F.col("own").alias("b"), every.alias("a"))
    within_large = left.join(right, ["g", "a", "b"])
    return within_small.select("item", "other").union(within_large.select("item", "other")) \
        .where("item < other").groupBy("item", "other").agg(F.count("*").alias("together"))
