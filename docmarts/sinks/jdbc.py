"""Delivery of staged tables to a relational database over JDBC.

Column types are derived by Spark's JDBC dialect; nested values (lists,
structs, maps) become JSON text first, since relational targets have no
portable array type.  Timestamps without zone stay zone-less.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def jdbc_frame(df: DataFrame) -> DataFrame:
    """The frame as delivered: nested columns as JSON text, null staying null."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.to_json(c)).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def deliver_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
                 properties: dict | None = None, partitions: int | None = None,
                 batch_size: int = 10000) -> None:
    """Write the frame to ``table`` at ``url`` (``overwrite`` replaces, ``append`` adds).

    ``partitions`` bounds the number of concurrent connections.
    """
    out = jdbc_frame(df)
    if partitions:
        out = out.coalesce(partitions)
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    out.write.jdbc(url=url, table=table, mode=mode, properties=props)
