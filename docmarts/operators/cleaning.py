"""Cleaning operators shared by the staging loads and the analytics.

"First" always means lowest ``_seq`` (source order), so results do not depend
on partitioning.  Dedup is ``row_number() == 1`` over the key: Spark plans it
as a WindowGroupLimit on both sides of the shuffle, so each map task ships at
most one row per key, which bounds the shuffle even for repeated keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmarts.functions.text import array_to_text

_RN = "__rn"


def _order_cols(order: Sequence[str | Column], descending: bool = False) -> list[Column]:
    """Column names sort ascending (or descending), nulls last; Columns are used as given."""
    out = []
    for o in order:
        if isinstance(o, str):
            c = F.col(o)
            out.append(c.desc_nulls_last() if descending else c.asc_nulls_last())
        else:
            out.append(o)
    return out


def dedup_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column] = ("_seq",)) -> DataFrame:
    """Keep the whole first row per key in ``order``; null keys compare equal."""
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*_order_cols(order))
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def dedup_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep the whole last row per key by ``order`` (descending, nulls ranked lowest)."""
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*_order_cols(order, descending=True))
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def distinct_documents(df: DataFrame) -> DataFrame:
    """Drop repeated deliveries of a document (same ``_id``), keeping one copy."""
    return dedup_first(df, ["_id"], ["_seq"])


def fill_blanks(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace null text with ''. Only string columns are touched; others keep their type."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if columns is not None:
        strings = [c for c in strings if c in set(columns)]
    return df.na.fill("", subset=strings) if strings else df


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding a null (or NaN) in any of ``columns`` (default: all)."""
    return df.na.drop(how="any", subset=list(columns) if columns is not None else None)


def conform(df: DataFrame, columns: Sequence[tuple[str, T.DataType | str]]) -> DataFrame:
    """Project to exactly ``columns`` in order; absent ones are added as typed nulls."""
    present = set(df.columns)
    out = []
    for name, dtype in columns:
        if name in present:
            out.append(F.col(f"`{name}`").cast(dtype).alias(name))
        else:
            out.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*out)


def key_first(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Move the key columns to the front, keeping the rest in order."""
    rest = [c for c in df.columns if c not in set(keys)]
    return df.select(*[F.col(f"`{c}`") for c in list(keys) + rest])


def explode_with_position(df: DataFrame, column: str, alias: str, pos_alias: str = "__pos") -> DataFrame:
    """One row per element with its position; a null or empty list gives one null row."""
    rest = [F.col(f"`{c}`") for c in df.columns if c != column]
    return df.select(*rest, F.posexplode_outer(F.col(column)).alias(pos_alias, alias))


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Lift a struct column's fields beside the other columns (one level)."""
    rest = [F.col(f"`{c}`") for c in df.columns if c != column]
    return df.select(*rest, F.col(f"`{column}`.*"))


def lists_to_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Turn list columns into ', '-joined text (see ``array_to_text``)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: array_to_text(c, types.get(c)) for c in columns if c in types})
