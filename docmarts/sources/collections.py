"""Raw document collections.

A collection is read whole, nesting intact.  Fields the jobs name are given
declared types; any other field is kept as it arrives (open datasets keep
them).  ``_seq`` is the document's position in source order and is what
"first document" means throughout.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmarts.session import configure

# The seven collections of the shop, in staging order.
COLLECTIONS = [
    "user_sessions",
    "event_logs",
    "search_queries",
    "support_tickets",
    "moderation_queue",
    "product_price_history",
    "user_recommendations",
]

_PRICE_CHANGE = T.ArrayType(T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("price", T.DoubleType()),
]))

# Declared types of the fields the jobs name, per collection.
DECLARED_FIELDS: dict[str, dict[str, T.DataType]] = {
    "user_sessions": {
        "_id": T.StringType(), "_seq": T.LongType(), "session_id": T.StringType(),
        "user_id": T.LongType(), "start_time": T.StringType(), "end_time": T.StringType(),
        "pages_visited": T.ArrayType(T.StringType()), "actions": T.ArrayType(T.StringType()),
        "device": T.StringType(),
    },
    "event_logs": {
        "_id": T.StringType(), "_seq": T.LongType(), "event_id": T.LongType(),
        "timestamp": T.StringType(), "event_type": T.StringType(), "user_id": T.LongType(),
        "session_id": T.StringType(), "details": T.StringType(),
    },
    "search_queries": {
        "_id": T.StringType(), "_seq": T.LongType(), "query_id": T.LongType(),
        "user_id": T.LongType(), "timestamp": T.StringType(), "query_text": T.StringType(),
        "filters": T.ArrayType(T.StringType()), "results_count": T.LongType(),
        "locale": T.StringType(),
    },
    "support_tickets": {
        "_id": T.StringType(), "_seq": T.LongType(), "ticket_id": T.LongType(),
        "user_id": T.LongType(), "issue_type": T.StringType(), "status": T.StringType(),
        "created_at": T.StringType(), "updated_at": T.StringType(),
        "messages": T.ArrayType(T.StringType()), "channel": T.StringType(),
    },
    "moderation_queue": {
        "_id": T.StringType(), "_seq": T.LongType(), "review_id": T.LongType(),
        "product_id": T.LongType(), "user_id": T.LongType(), "content": T.StringType(),
        "flags": T.ArrayType(T.StringType()), "submitted_at": T.StringType(),
        "lang": T.StringType(),
    },
    "product_price_history": {
        "_id": T.StringType(), "_seq": T.LongType(), "product_id": T.LongType(),
        "price_changes": _PRICE_CHANGE, "currency": T.StringType(),
        "current_price": T.DoubleType(),
    },
    "user_recommendations": {
        "_id": T.StringType(), "_seq": T.LongType(), "user_id": T.LongType(),
        "recommended_products": T.ArrayType(T.LongType()), "model_version": T.StringType(),
        "generated_at": T.TimestampType(),
    },
}


def declare_types(df: DataFrame, declared: dict[str, T.DataType]) -> DataFrame:
    """Cast the declared fields that are present; add absent ones as null; keep the rest.

    A value that its declared type can't hold fails the read, so no key turns
    null unnoticed; only where a list is declared does a scalar count as blank.
    Column order: the input's order, absent declared fields appended.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for name, dtype in present.items():
        want = declared.get(name)
        if want is None or dtype == want:
            cols.append(F.col(f"`{name}`"))
        elif isinstance(want, T.ArrayType) and not isinstance(dtype, T.ArrayType):
            cols.append(F.lit(None).cast(want).alias(name))
        else:
            cols.append(F.col(f"`{name}`").cast(want).alias(name))
    for name, want in declared.items():
        if name not in present:
            cols.append(F.lit(None).cast(want).alias(name))
    return df.select(*cols)


def read_collection(spark: SparkSession, path: str, name: str | None = None,
                    fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read every document of a collection export, with declared types for named fields.

    ``name`` selects the declared schema (defaults to the file's base name).
    For JSON Lines the schema is inferred first and then the declared fields
    override it, so a field that is a list in some documents and a scalar in
    others reads as a list with the scalars null.  Parquet files may differ in
    their columns; all of them are kept.
    """
    configure(spark)
    name = name or os.path.basename(path.rstrip("/")).split(".")[0]
    declared = DECLARED_FIELDS.get(name, {})
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt == "json":
        inferred = reader.load(path).schema
        fields = [T.StructField(f.name, declared.get(f.name, f.dataType), True) for f in inferred.fields]
        df = spark.read.format(fmt).options(**(options or {})).schema(T.StructType(fields)).load(path)
    else:
        df = (reader.option("mergeSchema", True) if fmt == "parquet" else reader).load(path)
    return declare_types(df, declared)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a staged table or mart written by this library."""
    configure(spark)
    return spark.read.format(fmt).load(path)
