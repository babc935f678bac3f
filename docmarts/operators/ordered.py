"""Order-dependent operators that stay parallel under skew.

A per-key window ordered by time puts all of a key's rows in one task; with
one account holding a tenth of all events that task would hold a tenth of
the data.  These operators cut the order into buckets (hours of time, or
ranges of a sequence number), solve each bucket in parallel, and pass state
between buckets through a small table with one row per (key, bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docmarts.functions.times import micros_between
from docmarts.session import saved

_B = "__bucket"


def sessionize(df: DataFrame, key: str, time: str, gap_minutes: float = 30.0,
               bucket: str = "hour", checkpoint: bool = True) -> DataFrame:
    """Split each key's rows into sessions by an inactivity gap.

    A session starts at a key's first row and at every row more than
    ``gap_minutes`` after the previous row (equal times stay together).
    Returns one row per session: key, ``session_index`` (1, 2, ... in time
    order), ``session_start``, ``session_end`` and ``events``.

    Rows with a null key or time are ignored.  ``bucket`` is the time unit
    (a ``date_trunc`` unit) that bounds one task's share of a key.  With
    ``checkpoint`` the per-row flags are written to the checkpoint folder
    once, since two later steps read them.
    """
    gap_us = int(round(gap_minutes * 60_000_000))
    rows = df.where(F.col(key).isNotNull() & F.col(time).isNotNull()) \
        .select(F.col(key), F.col(time), F.date_trunc(bucket, F.col(time)).alias(_B))

    per_bucket = rows.groupBy(key, _B).agg(F.max(time).alias("__last"))
    by_key = Window.partitionBy(key).orderBy(_B)
    carry = per_bucket.select(key, _B, F.lag("__last").over(by_key).alias("__prev_last"))

    in_bucket = Window.partitionBy(key, _B).orderBy(time)
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.coalesce(F.lag(time).over(in_bucket), F.col("__prev_last"))
    flagged = rows.join(carry, [key, _B]).withColumn(
        "__new", (prev.isNull() | (micros_between(prev, F.col(time)) > gap_us)).cast("int"))
    flagged = flagged.withColumn("__within", F.sum("__new").over(running)) \
        .select(key, _B, time, "__new", "__within")
    if checkpoint:
        from docmarts.session import shared_dir
        shared_dir(df.sparkSession)
        flagged = flagged.checkpoint(eager=True)

    starts = flagged.groupBy(key, _B).agg(F.sum("__new").alias("__n_new"))
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    offsets = starts.select(key, _B, F.coalesce(F.sum("__n_new").over(before), F.lit(0)).alias("__offset"))

    indexed = flagged.join(offsets, [key, _B]).withColumn(
        "session_index", (F.col("__offset") + F.col("__within")).cast("int"))
    return indexed.groupBy(key, "session_index").agg(
        F.min(time).alias("session_start"),
        F.max(time).alias("session_end"),
        F.count(F.lit(1)).alias("events"),
    )


def max_before(df: DataFrame, order: str, value: str, bucket_size: int = 1_000_000,
               alias: str = "max_before") -> DataFrame:
    """Add the greatest ``value`` among rows with a lower ``order`` (null for the first row).

    ``order`` is a dense integer position such as a source sequence number;
    ``bucket_size`` consecutive positions form one task's share.  Rows with
    equal ``order`` are not before each other.
    """
    b = F.floor(F.col(order) / F.lit(bucket_size)).cast("long")
    rows = df.withColumn(_B, b)
    bucket_max = rows.groupBy(_B).agg(F.max(value).alias("__bmax"))
    carry = bucket_max.select(
        _B, F.max("__bmax").over(Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)).alias("__carry"))
    # Rows with the same order value share one frame peer group; the range
    # frame ending one position back excludes them.
    within = F.max(value).over(Window.partitionBy(_B).orderBy(F.col(order))
                               .rangeBetween(Window.unboundedPreceding, -1))
    return rows.join(carry, _B, "left").withColumn(alias, F.greatest(within, F.col("__carry"))) \
        .drop(_B, "__carry")


def with_next(df: DataFrame, key: str, order: list[str], values: list[str], bucket: Column) -> DataFrame:
    """Add ``next``, a struct of ``order`` and ``values`` of the key's next row; null for its last.

    ``bucket`` must never fall along the order; each task sorts one bucket of
    a key.  A bucket's last row takes the first one of the key's next bucket.
    """
    row = F.struct(*order, *values)
    df = df.withColumn(_B, bucket)
    firsts = df.groupBy(key, _B).agg(F.min(row).alias("__first"))
    after = firsts.select(key, _B, F.lead("__first").over(Window.partitionBy(key).orderBy(_B)).alias("__after"))
    within = F.lead(row).over(Window.partitionBy(key, _B).orderBy(*order))
    return df.join(after, [key, _B]).withColumn("next", F.coalesce(within, F.col("__after"))).drop(_B, "__after")


def with_lower_count(df: DataFrame, group: str, value: str, alias: str) -> DataFrame:
    """Add how many rows of the same ``group`` have a strictly lower ``value``.

    Equal values are counted together and dealt to tasks by ranges, so a large
    group is sorted by many tasks; each range adds what the earlier ones hold.
    ``df`` is read twice.  Neither column may be null.
    """
    counts = df.groupBy(group, value).agg(F.count("*").alias("__n")).repartitionByRange(group, value)
    counts = saved(counts.withColumn(_B, F.spark_partition_id()), "value-counts")
    earlier = Window.partitionBy(group).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    before = counts.groupBy(group, _B).agg(F.sum("__n").alias("__sum")) \
        .select(group, _B, F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before"))
    within = F.sum("__n").over(Window.partitionBy(group, _B).orderBy(value)) - F.col("__n")
    lower = counts.withColumn("__within", within).join(before, [group, _B]) \
        .select(group, value, (F.col("__before") + F.col("__within")).alias(alias))
    return df.join(saved(lower, "lower-counts"), [group, value])


def week_start(ts) -> Column:
    """Monday 00:00 UTC of the week holding ``ts``, as a date."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.date_trunc("week", c))
