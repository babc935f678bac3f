"""Exports whose files differ, retried appends, strict casts, and loads that change a key's owner."""

import pytest
from pyspark.sql import functions as F

from docmarts.functions.details import parse_details
from docmarts.operators.graphs import connected_components
from docmarts.plans import steps
from docmarts.plans.incremental import apply_load
from docmarts.plans.marts import user_activity
from docmarts.plans.staging import SPECS, transform
from docmarts.session import run_dir
from docmarts.sinks.tables import append_table
from docmarts.sources.collections import read_collection, read_table


def test_files_with_other_columns_keep_all_values(spark):
    path = f"{run_dir(spark, 'test')}/user_sessions.parquet"
    spark.sql("select 'a' _id, 1L _seq, 's1' session_id, 'web' device").write.parquet(path)
    spark.sql("select 'b' _id, 2L _seq, 's2' session_id, 7 extra").write.mode("append").parquet(path)
    got = {r.session_id: (r.device, r.extra) for r in read_collection(spark, path).collect()}
    assert got == {"s1": ("web", None), "s2": (None, 7)}


def test_a_value_of_another_type_fails_the_read(spark):
    path = f"{run_dir(spark, 'test')}/search_queries.parquet"
    spark.sql("select 'a' _id, 1L _seq, 'x17' query_id, 'price' filters").write.parquet(path)
    docs = read_collection(spark, path)
    assert docs.select("filters").first()[0] is None
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        docs.select("query_id").collect()


def test_a_retried_append_counts_once(spark):
    path = f"{run_dir(spark, 'test')}/prices"
    for load in ("one", "two", "two"):
        append_table(spark.range(3), path, load)
    assert read_table(spark, path).groupBy("load_id").count().orderBy("load_id").collect() == [("one", 3), ("two", 3)]


def test_details_of_the_wrong_type_are_null(spark):
    texts = ['{"currency": 5, "query": true, "page": "/x", "amount": "NaN", "qty": 2}', '{"currency": "USD", "amount": 1.5}', "[]"]
    rows = spark.createDataFrame([(t,) for t in texts], "d string").select(parse_details("d").alias("x")).select("x.*").collect()
    assert (rows[0].currency, rows[0].query, rows[0].page, rows[0].amount, rows[0].qty) == (None, None, "/x", None, 2)
    assert (rows[1].currency, rows[1].amount, rows[2].currency) == ("USD", 1.5, None)


def test_conformed_tickets_have_times(spark, small_dir):
    rows = steps.conform_columns(spark, small_dir).collect()
    assert any(r.created_at for r in rows)


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (900, 900)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {**{i: 1 for i in range(1, 61)}, **{i: 100 for i in range(100, 160)}}


def test_an_earlier_version_that_arrives_last_moves_its_row(spark, small_dir):
    names = ["user_sessions", "search_queries", "support_tickets", "user_recommendations"]
    docs = {n: read_collection(spark, f"{small_dir}/{n}.parquet") for n in names}
    ticket = docs["support_tickets"].where("user_id is not null").orderBy("_seq").first()
    other = docs["user_sessions"].where(F.col("user_id") != ticket.user_id).first().user_id
    first = docs["support_tickets"].where(F.col("_id") == ticket._id).limit(1) \
        .withColumns({"_id": F.lit("first"), "_seq": F.lit(-1).cast("long"), "user_id": F.lit(other)})
    store = run_dir(spark, "test-incremental")
    apply_load(spark, store, docs)
    got = apply_load(spark, store, {"support_tickets": first})
    docs["support_tickets"] = docs["support_tickets"].unionByName(first)
    whole = user_activity(*[transform(docs[n], SPECS[n]) for n in names], multiply=False)
    assert sorted(map(str, got.select(*whole.columns).collect())) == sorted(map(str, whole.collect()))
