"""Keep the corrected user activity mart current as documents arrive in loads.

For each collection the first row of every business key is kept as a staged
table, and a load is merged into it: only keys that arrive are compared.  Then
the mart rows of the users whom the load touched are computed anew from the
staged rows; all others stay.  The result does not depend on how documents were
split into loads, and a load without documents changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmarts.plans.common import raw
from docmarts.plans.marts import USER_ACTIVITY_COLUMNS, user_activity
from docmarts.plans.refresh import USER_ACTIVITY_INPUTS
from docmarts.plans.staging import POS, SPECS, finished, first_rows
from docmarts.session import run_dir, saved
from docmarts.sinks.tables import replace_table, table_exists
from docmarts.sources.collections import read_table


def _same(rows: DataFrame, others: DataFrame, columns: Sequence[str]) -> Column:
    """True where both sides have the same ``columns``; null equals null."""
    return reduce(lambda a, b: a & b, (rows[c].eqNullSafe(others[c]) for c in columns))


def _matching(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on all columns of ``keys``, where null equals null."""
    return rows.join(keys, _same(rows, keys, keys.columns), how)


def merge_staged(spark: SparkSession, path: str, documents: DataFrame, name: str) -> DataFrame | None:
    """Merge a load into the staged first rows at ``path``; returns the users whose rows it may have changed.

    None if there are no documents; the table is left alone then.  Rows stay as
    they are before incomplete ones are dropped: an incomplete first row also
    keeps later ones of its key out.
    """
    key = list(SPECS[name].key)
    arrived = saved(first_rows(documents, SPECS[name]), "arrived")
    if arrived.isEmpty():
        return None
    users = arrived.select("user_id")
    if table_exists(spark, path):
        staged = read_table(spark, path)
        order = ["_seq", *([POS] if POS in arrived.columns else [])]
        place = lambda rows: F.struct(*[part for c in order for part in (rows[c].isNull(), rows[c])])  # nulls last
        # Each side has one row per key, so of two that meet the later one goes and no others need comparing.
        met = saved(staged.join(arrived, _same(staged, arrived, key)).select(
            *[staged[k] for k in key], staged["user_id"].alias("owner"), (place(staged) <= place(arrived)).alias("stays")), "arrived-before")
        # The former owner of a key may lose it.
        users = users.union(met.select("owner"))
        arrived = _matching(staged, met.where("not stays").select(*key), "left_anti").unionByName(
            _matching(arrived, met.where("stays").select(*key), "left_anti"), allowMissingColumns=True)
    replace_table(arrived, path)
    return users


def apply_load(spark: SparkSession, store_dir: str, load: dict[str, DataFrame]) -> DataFrame | None:
    """Merge one load (raw documents per input collection) into the stored mart and return it.

    None as long as no load had documents.
    """
    mart_path = f"{store_dir}/user_activity_mart"
    merged = [merge_staged(spark, f"{store_dir}/staged/{name}", documents, name)
              for name, documents in load.items() if name in USER_ACTIVITY_INPUTS]
    users = [u for u in merged if u is not None]
    if users:
        touched = saved(reduce(DataFrame.union, users).distinct(), "touched-users")

        def staged(name: str) -> DataFrame:
            path = f"{store_dir}/staged/{name}"
            rows = read_table(spark, path) if table_exists(spark, path) else first_rows(load[name].limit(0), SPECS[name])
            return finished(_matching(rows, touched, "left_semi"), SPECS[name])

        mart = user_activity(*[staged(n) for n in USER_ACTIVITY_INPUTS], multiply=False).select(*USER_ACTIVITY_COLUMNS)
        if table_exists(spark, mart_path):
            mart = _matching(read_table(spark, mart_path), touched, "left_anti").unionByName(mart)
        replace_table(mart, mart_path)
    return read_table(spark, mart_path) if table_exists(spark, mart_path) else None


def incremental_user_activity_mart(spark: SparkSession, source_dir: str, loads: int = 3) -> DataFrame:
    """Build the mart from a backlog in several loads, cut along the source order, and return it."""
    store = run_dir(spark, "incremental_mart")
    backlog = {}
    for name in USER_ACTIVITY_INPUTS:
        documents = raw(spark, source_dir, name)
        low, high = documents.agg(F.min("_seq"), F.max("_seq")).first()
        width = ((high or 0) - (low or 0)) // loads + 1
        backlog[name] = documents.withColumn("__load", F.floor((F.col("_seq") - (low or 0)) / width))
    mart = None
    for i in range(loads):
        mart = apply_load(spark, store, {n: d.where(F.col("__load") == i).drop("__load") for n, d in backlog.items()})
    return mart if mart is not None else user_activity(
        *[finished(first_rows(d.drop("__load"), SPECS[n]), SPECS[n]) for n, d in backlog.items()], multiply=False)
