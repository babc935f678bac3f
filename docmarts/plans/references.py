"""References between collections that lead nowhere.

Joins drop or blank the rows behind such references without a word, so this
report shows how many there are before a mart is trusted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmarts.functions.details import parse_details
from docmarts.plans.common import raw
from docmarts.plans.reference_sql import json_field
from docmarts.session import run_dir, saved
from docmarts.sinks.tables import replace_table
from docmarts.sources.collections import read_table

USER, SESSION, PRODUCT = "user_sessions.user_id", "user_sessions.session_id", "product_price_history.product_id"

#: Referring columns of each collection and the column that should hold their values.
REFERENCES = {
    "event_logs": {"user_id": USER, "session_id": SESSION, "details": PRODUCT},
    "search_queries": {"user_id": USER},
    "support_tickets": {"user_id": USER},
    "moderation_queue": {"user_id": USER, "product_id": PRODUCT},
    "user_recommendations": {"user_id": USER, "recommended_products": PRODUCT},
}


def referred(column: str) -> Column:
    """All values that a referring column of one document names, as a list of text."""
    if column == "details":
        return F.array(parse_details("details")["product_id"].cast("string"))
    if column == "recommended_products":
        return F.col(column).cast("array<string>")
    return F.array(F.col(column).cast("string"))


def reference_counts(documents: DataFrame, name: str) -> DataFrame:
    """How often each column of a collection refers to each value: source, target, value, times."""
    # Copies of a document are equal, so one read serves all of its references.
    columns = REFERENCES[name]
    once = documents.select("_id", *columns).dropDuplicates(["_id"])
    lists = F.array(*(F.struct(F.lit(f"{name}.{c}").alias("source"), F.lit(t).alias("target"), referred(c).alias("values"))
                      for c, t in columns.items()))
    return once.select(F.inline(lists)).select("source", "target", F.explode("values").alias("value")) \
        .where("value <> ''").groupBy("source", "target", "value").agg(F.count("*").alias("times"))


def find_broken(spark: SparkSession, source_dir: str, table_path: str) -> DataFrame:
    """Write every broken value with its source and number of uses to ``table_path``; return the totals of each source.

    References are counted per value before they meet the values that exist,
    so a user or product with a large part of all rows is one row there.
    """
    uses = saved(reduce(DataFrame.union, (reference_counts(raw(spark, source_dir, n), n) for n in REFERENCES)), "references")
    targets = sorted({t for columns in REFERENCES.values() for t in columns.values()})
    existing = reduce(DataFrame.union, (
        raw(spark, source_dir, t.split(".")[0]).select(F.lit(t).alias("target"), F.col(t.split(".")[1]).cast("string").alias("value"))
        for t in targets)).distinct()
    replace_table(uses.join(existing, ["target", "value"], "left_anti").select("source", "target", "value", "times"), table_path)
    broken = read_table(spark, table_path)

    sources = spark.createDataFrame([(f"{n}.{c}", t) for n, columns in REFERENCES.items() for c, t in columns.items()],
                                    "source string, target string")
    total = uses.groupBy("source").agg(F.sum("times").alias("references"))
    lost = broken.groupBy("source").agg(F.sum("times").alias("broken"), F.count("*").alias("values"))
    number = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return sources.join(total, "source", "left").join(lost, "source", "left").select(
        "source", "target", number("references").alias("reference_count"), number("broken").alias("broken_count"),
        number("values").alias("broken_values"))


def broken_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many references of each source lead nowhere; the broken values are stored as a table."""
    return find_broken(spark, source_dir, f"{run_dir(spark, 'broken-references')}/broken_references")


def _source_sql(name: str, column: str, target: str) -> str:
    value = {"details": json_field("details", "product_id", "bigint"), "recommended_products": "unnest(recommended_products)"}
    table, key = target.split(".")
    return f"""
SELECT '{name}.{column}' AS source, '{target}' AS target, count(v) AS reference_count,
       count(v) FILTER (WHERE NOT known) AS broken_count, count(DISTINCT v) FILTER (WHERE NOT known) AS broken_values
FROM (SELECT v, v IN (SELECT {key}::VARCHAR FROM {table} WHERE {key} IS NOT NULL) AS known
      FROM (SELECT nullif(({value.get(column, column)})::VARCHAR, '') AS v FROM (SELECT DISTINCT ON (_id) * FROM {name})))"""


BROKEN_REFERENCES_SQL = " UNION ALL ".join(_source_sql(n, c, t) for n, columns in REFERENCES.items() for c, t in columns.items())
