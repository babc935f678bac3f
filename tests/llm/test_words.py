"""Source divergence, language identification and periodic runs; all texts are made up."""

import random
import re

import pyarrow as pa
import pytest

from docmarts.llm import language, periodic_runs, source_divergence
from tests.compare import assert_same
from tests.conftest import duck_for

ODD = [None, "", " \n", "a", "Na NA na", "é ñ 日本 🎉", "12,5 %", "x" * 3000]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_divergence_equals_its_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same(source_divergence.source_divergence(spark, folder), duck_for(folder), source_divergence.SOURCE_DIVERGENCE_SQL)


def test_divergence_of_small_tables(spark, monkeypatch):
    schema = "text string, lang string, source string, part int, item string"
    rows = [("B b a", "x", "s", 1, ""), ("b", "x", None, 1, ""), ("aé 1a", "x", "t", 1, ""), (None, None, "s", 1, ""), (None, None, "t", 1, "")]
    docs = spark.createDataFrame(rows, schema)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in source_divergence.divergence_audit(docs, min_documents=2).collect()}
    # Kept are a (in s and t) and b (in s and ''); with 5 added to each count, s has 6 and 7 of 13, t 6 and 5 of 11.
    a, b = (10**9 * 6 // 13 + 1, 10**9 * 7 // 13 + 1), (10**9 * 6 // 11 + 1, 10**9 * 5 // 11 + 1)
    assert got["x", "s", "pair", "t"] == (abs(a[0] - b[0]) + abs(a[1] - b[1]), 1)
    assert got["", "s", "pair", "t"] == got["", "t", "pair", "s"] == (0, 1)
    assert got["x", "t", "term", "a"] == (b[0] - (10**9 * 7 // 15 + 1), 1)
    # The same with tasks and parts that take next to nothing.
    monkeypatch.setattr(source_divergence, "HELD_CELLS", 1)
    again = source_divergence.divergence_audit(docs.repartition(3), min_documents=2).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in again} == got
    assert source_divergence.divergence_audit(docs.limit(0)).count() == 0


def test_shares_of_large_counts_are_exact():
    import numpy as np
    counts, totals = np.array([10**14 + 7, 0, 3]), np.array([3 * 10**14 + 1, 5, 3])
    want = [1 + 10**9 * (c + 5) // (t + 5 * 9) for c, t in zip(counts.tolist(), totals.tolist())]
    assert source_divergence.shares(counts, totals, 9).tolist() == want


def test_languages_of_held_out_documents(spark, sf_dir):
    truth = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages(spark, sf_dir).where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 150 and sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    assert all(r.lang == r.lang_pred for r in rows if r.score > 0.99)


def test_languages_of_odd_texts(spark, frame):
    texts = [*ODD, *["ta tu ti to"] * 20, *["kreks brolk"] * 20, "brolk", "tu"]
    docs = frame(list(enumerate(texts)))
    known = docs.selectExpr("doc_id", "text", "case when text like 'ta%' then 'south' when text like 'kr%' then 'north' end as lang")
    model = language.train(known.union(known.where("doc_id > 20")))
    got = language.with_language(docs, model)
    assert got.columns == ["doc_id", "text", "size", "lang_pred", "score", "sure"]
    rows = {r.doc_id: r for r in got.collect()}
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows.values())
    for i, text in enumerate(texts):
        lettered = any(c.isalpha() for c in text or "")
        assert rows[i].lang_pred in (["south", "north"] if lettered else ["und"]) and (lettered or rows[i].score == 0)
    assert [rows[i].lang_pred for i in (len(texts) - 2, len(texts) - 1)] == ["north", "south"]
    nothing = language.with_language(docs, language.train(known.limit(0)))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}
    assert language.with_language(docs.limit(0), model).count() == 0


def runs_by_definition(words, least=12):
    """Try every period and keep the smallest for each stretch."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted((*place, period) for place, period in found.items())


def odd_sequences(rng):
    """Words without overlaps, with very many runs, of one kind only, and at random with circling ends."""
    thue, one, two = "a", "b", "a"
    while len(thue) < 300:
        thue += thue.translate(str.maketrans("ab", "ba"))
        one, two = two, two + one
    yield from ([*thue], [*(two + one)[:300]], ["a"] * 11, ["a"] * 12, ["a"] * 100, [*("a" * 20 + "b") * 9])
    for _ in range(400):
        words = rng.choices("abcdefghij"[:rng.choice([1, 2, 3, 10])], k=rng.randrange(1, 120))
        yield words + (words[:rng.randrange(1, 20)] * 10)[:rng.choice([0, rng.randrange(60)])]


def test_runs_match_their_definition():
    rng = random.Random(3)
    texts = [*ODD, *(rng.choice(["", "\n"]) + rng.choice([" ", " \t"]).join(w) + rng.choice(["", " "]) for w in odd_sequences(rng))]
    for part in (texts, texts[::7], texts[:1], texts[1:3]):
        runs, collapsed = periodic_runs.scanned(pa.array(part, pa.string()), 12)
        for text, found, rest in zip(part, runs.to_pylist(), collapsed.to_pylist()):
            words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
            want = runs_by_definition(words)
            assert [(r["start"], r["length"], r["period"]) for r in found] == want
            gone = {i for start, length, period in want for i in range(start + period, start + length)}
            assert rest == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_over_tables(spark, frame):
    docs = frame([(0, None), (1, "go on " * 8), (1, "go on " * 8), (None, "x " * 12 + "y"), (2, "one two")])
    clashing = docs.withColumnRenamed("size", "runs")
    got = periodic_runs.with_runs(clashing)
    assert got.columns == ["doc_id", "text", "score", "runs", "collapsed"]
    assert sorted(r.collapsed for r in got.collect()) == ["", "go on", "go on", "one two", "x y"]
    rows = {r.doc_id: r for r in periodic_runs.run_digests(docs).collect()}
    assert tuple(rows[1])[:6] == (1, 1, 0, 16, 2, 8000) and tuple(rows[2])[1:6] == (0, None, None, None, None)
    assert rows[0].runs_sha256 == rows[2].runs_sha256 == rows[0].collapsed_sha256
    assert periodic_runs.with_runs(docs.limit(0)).count() == 0
