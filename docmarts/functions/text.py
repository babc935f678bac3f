"""Text helpers: list-to-text, search-term and label normalisation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def array_to_text(c, dtype: DataType | None = None) -> Column:
    """Join a list with ', ', keeping order and repeats and skipping null elements.

    A null or empty list gives ''.  When ``dtype`` says the column is not a
    list at all, every value gives '' (a scalar is not a list).
    """
    if dtype is not None and not isinstance(dtype, ArrayType):
        return F.lit("")
    c = _col(c)
    return F.coalesce(F.array_join(c.cast("array<string>"), ", "), F.lit(""))


def _nfkc_udf():
    # Defined inside a function so it is shipped to executors by value and
    # needs no installed copy of this package there.
    def to_nfkc(s: pd.Series) -> pd.Series:
        return s.map(lambda v: unicodedata.normalize("NFKC", v) if isinstance(v, str) else v)
    return F.pandas_udf(to_nfkc, StringType()).asNondeterministic()


# Unicode NFKC form (Spark has no built-in normaliser), Arrow-batched.  Marked
# non-deterministic only so the optimiser never copies the call into a pushed
# filter or a collapsed projection: each row goes through Python once.
nfkc = _nfkc_udf()


def fold_term(c) -> Column:
    """Lower case, trimmed, inner white space collapsed; '' becomes null (no Unicode step)."""
    t = F.trim(F.regexp_replace(F.lower(_col(c)), r"\s+", " "))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def normalize_term(c) -> Column:
    """Search term: Unicode NFKC, lower case, trimmed, inner white space collapsed.

    Null or empty results give null, so callers can drop them.  For use in
    one projection; ``with_term`` computes the Unicode step once per row.
    """
    return fold_term(nfkc(_col(c)))


def with_term(df, text_col: str, alias: str = "term"):
    """Add the normalised search term of ``text_col``, running the Unicode step once per row.

    The NFKC text is its own projected column, so later expressions refer to
    it instead of repeating the Python call.
    """
    staged = df.withColumn("__nfkc", nfkc(F.col(text_col)))
    return staged.withColumn(alias, fold_term("__nfkc")).drop("__nfkc")


def normalize_label(c, null_as: str | None = None) -> Column:
    """A category label trimmed and lower-cased; null becomes ``null_as``."""
    c = _col(c)
    t = F.lower(F.trim(c))
    return t if null_as is None else F.coalesce(t, F.lit(null_as))
