"""Copies of everything that the shop has stored about a user, for those who ask for it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmarts.plans.common import raw_path
from docmarts.plans.profiles import USER_TABLES
from docmarts.session import configure

#: Times in the exported JSON: ISO 8601, in UTC, to the microsecond.
TIME_FORMATS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                "timeZone": "UTC"}


def stored_documents(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A collection's documents as they lie there: document_id, user_id, session_id and the rest as a JSON object."""
    docs = spark.read.option("mergeSchema", True).parquet(raw_path(source_dir, name))
    fields = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "_id"))
    session = F.col("session_id") if "session_id" in docs.columns else F.lit(None).cast("string")
    return docs.select(F.lit(name).alias("collection"), F.col("_id").alias("document_id"), F.col("user_id").cast("long").alias("user_id"),
                       session.alias("session_id"), F.to_json(fields, TIME_FORMATS).alias("document"))


def export_users(spark: SparkSession, source_dir: str, users: DataFrame, target: str) -> DataFrame:
    """Write all documents of ``users`` (user_id) to ``target``, a folder ``user_id=<id>`` for each; return what was written.

    Events without a user belong to those in whose sessions they happened.
    Replays and later versions are stored too, so they are handed out as well;
    repeated deliveries of one document are not.  Users of whom nothing is
    stored get no folder.  ``target`` must not exist yet.
    """
    configure(spark)
    users = users.select(F.col("user_id").cast("long").alias("user_id")).dropna().distinct()
    own = reduce(DataFrame.union, (stored_documents(spark, source_dir, n) for n in USER_TABLES)).join(users, "user_id", "left_semi")
    sessions = stored_documents(spark, source_dir, "user_sessions").where("session_id <> ''").join(users, "user_id", "left_semi") \
        .select("user_id", "session_id").distinct()
    anonymous = stored_documents(spark, source_dir, "event_logs").where("user_id is null").drop("user_id").join(sessions, "session_id")
    columns = ["user_id", "collection", "document_id", "document"]
    found = own.select(*columns).unionByName(anonymous.select(*columns)).dropDuplicates(columns[:3])
    # One user's documents come together, unless they are too many for one task.
    found.hint("rebalance", "user_id").write.partitionBy("user_id").parquet(target)
    return spark.read.schema(found.schema).parquet(target).select(*columns)
