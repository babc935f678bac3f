"""Table writes with the guarantees the loads need.

* **Replace** writes the new rows to a fresh staging folder beside the table
  and swaps it in only after the write job committed.  A failing plan (for
  example a time text that is not ISO 8601) therefore leaves the previous
  table readable and unchanged.  The previous version is kept beside the
  table as ``<path>.previous-<run>`` for rollback.  The one before that is
  deleted if this process wrote it; removing those of earlier processes is a
  retention decision left to the operator.
* **Append** relies on Spark's commit protocol: a failed job adds no files.
* **Append new keys** adds only rows whose key is absent from the table.

Parquet files are the storage; a layout can range-partition and sort rows so
that readers skip row groups by min/max statistics, or split them into
folders by a low-cardinality column for folder pruning.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """How rows are arranged on disk for cheap lookups.

    ``partition_by``: folder per value (use for low-cardinality columns).
    ``cluster_by``: range-partition on these columns and sort inside files,
    so parquet statistics prune lookups by them.
    ``files``: number of output files for a clustered layout (None: the
    session's shuffle partition count).
    """

    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    files: int | None = None
    sort_by: tuple[str, ...] = field(default=())


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a table folder exists at ``path``."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _arrange(df: DataFrame, layout: Layout | None) -> DataFrame:
    if layout is None:
        return df
    if layout.cluster_by:
        n = layout.files
        cols = [F.col(c) for c in layout.cluster_by]
        df = df.repartitionByRange(n, *cols) if n else df.repartitionByRange(*cols)
        df = df.sortWithinPartitions(*(list(layout.cluster_by) + list(layout.sort_by)))
    elif layout.sort_by:
        # Spark keeps an order that starts with the folders' columns and would sort again otherwise.
        df = df.sortWithinPartitions(*layout.partition_by, *layout.sort_by)
    return df


def _writer(df: DataFrame, layout: Layout | None, fmt: str, mode: str):
    w = _arrange(df, layout).write.format(fmt).mode(mode)
    if layout is not None and layout.partition_by:
        w = w.partitionBy(*layout.partition_by)
    return w


#: Tables that this process wrote, each with its former version if that is from this process too.
_own_versions: dict[str, str | None] = {}


def replace_table(df: DataFrame, path: str, layout: Layout | None = None, fmt: str = "parquet") -> str:
    """Replace the table at ``path`` with ``df``'s rows; all or nothing.

    Returns the folder the previous version was moved to, or '' when there was none.
    """
    spark = df.sparkSession
    run = uuid.uuid4().hex[:12]
    staging = f"{path}.staging-{run}"
    try:
        _writer(df, layout, fmt, "errorifexists").save(staging)
    except Exception:
        fs, sp = _fs(spark, staging)
        if fs.exists(sp):
            fs.delete(sp, True)
        raise
    fs, target = _fs(spark, path)
    previous = ""
    if fs.exists(target):
        previous = f"{path}.previous-{run}"
        if not fs.rename(target, spark._jvm.org.apache.hadoop.fs.Path(previous)):
            raise RuntimeError(f"could not move the previous version of {path} aside")
    parent = target.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(spark._jvm.org.apache.hadoop.fs.Path(staging), target):
        if previous:
            fs.rename(spark._jvm.org.apache.hadoop.fs.Path(previous), target)
        raise RuntimeError(f"could not move the new version into {path}")
    older = _own_versions.get(path)
    if older:
        fs.delete(spark._jvm.org.apache.hadoop.fs.Path(older), True)
    _own_versions[path] = previous if path in _own_versions else None
    return previous


LOAD_ID = "load_id"


def new_load_id() -> str:
    """A unique, sortable id for one append run."""
    import time
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def append_table(df: DataFrame, path: str, load_id: str | None = None, fmt: str = "parquet") -> str:
    """Add ``df``'s rows to the table at ``path`` as one load; returns the load's folder.

    Each append lands in its own ``load_id=<id>`` folder, committed as one job,
    so a run's rows can be read back (or audited) on their own and readers
    of the whole table see a ``load_id`` column naming the run.  A retry with
    the same id replaces what the first try wrote.
    """
    load_id = load_id or new_load_id()
    folder = f"{path}/{LOAD_ID}={load_id}"
    df.write.format(fmt).mode("overwrite").save(folder)
    return folder


def append_new_keys(df: DataFrame, path: str, keys: Sequence[str], load_id: str | None = None,
                    fmt: str = "parquet") -> str:
    """Append only rows whose key is not yet in the table; returns the load's folder.

    Keys compare with null-safe equality.  Rows of one batch are not checked
    against each other.  The table's file listing is taken before the write
    starts, so the anti join never sees the files this load adds.
    """
    spark = df.sparkSession
    if table_exists(spark, path):
        existing = spark.read.format(fmt).load(path).select(*keys)
        cond = [df[k].eqNullSafe(existing[k]) for k in keys]
        df = df.join(existing, cond, "left_anti")
    return append_table(df, path, load_id, fmt)
