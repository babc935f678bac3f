"""Empty tables, rules and shards against plain versions, and a small corpus through all stages; all texts are made up."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from docmarts.llm import (
    decontaminate, line_dedup, nearest_vectors, quality, sentencepiece_codec, sharding, token_counts, url_filter,
)
from docmarts.session import run_dir


def test_empty_tables(spark, frame):
    docs = frame([(1, "x")]).limit(0)
    benchmark = spark.createDataFrame([(1, "a question that is long enough to be searched for")], "item_id long, text string")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    for got in (decontaminate.contaminations(docs, benchmark), decontaminate.uncontaminated(docs, benchmark),
                sentencepiece_codec.encoded(docs, sentencepiece_codec.Vocabulary.load(model)),
                quality.with_scores(docs, quality.train(docs, docs.selectExpr("doc_id", "size as label"))),
                line_dedup.without_repeats(docs), sharding.measure(docs), nearest_vectors.neighbours(vectors, vectors),
                url_filter.judge(docs.withColumnRenamed("text", "url"), rules), token_counts.counted(docs, token_counts.default_counter())):
        assert got.count() == 0


def test_url_rules_match_a_plain_version(spark):
    rng = random.Random(7)
    hosts, paths = ["net", "b.net", "a.b.net", "xb.net", "org"], ["", "/", "/d", "/d/", "/d/e", "/de"]
    rules = [*{(rng.choice(hosts), rng.choice(paths)): rng.choice(["allow", "block"]) for _ in range(12)}.items()]
    urls = [f"http://{rng.choice(['', 'w.', 'x'])}{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '?q', '#/d', 'e'])}" for _ in range(400)]

    def judged(url):
        rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
        host, slash, path = rest.partition("/")
        fits = [(len(h + p), len(h), v == "allow", v) for (h, p), v in rules
                if (host == h or host.endswith("." + h)) and (slash + path).startswith(p)]
        return max(fits)[3] if fits else "allow"

    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    got = url_filter.judge(pages, spark.createDataFrame([(h, p, v) for (h, p), v in rules], "host string, path string, verdict string"))
    assert {r.page_id: r.verdict for r in got.collect()} == {i: judged(u) for i, u in enumerate(urls)}


def test_slots_go_to_the_lightest_shard(spark):
    rng = random.Random(8)
    sizes = [rng.randrange(1, 1000) for _ in range(60)]
    loads, want = [0] * 7, {}
    for slot in sorted(range(60), key=lambda i: (-sizes[i], i)):
        want[slot] = loads.index(min(loads))
        loads[want[slot]] += sizes[slot]
    got = sharding.assign(spark.createDataFrame([*enumerate(sizes)], "virtual_slot int, bytes long"), 7)
    assert {r.virtual_slot: r.shard for r in got.collect()} == want


def test_scores_are_dot_products():
    rng = np.random.default_rng(9)
    weights = rng.normal(size=(1 << quality.BITS) + 1)
    texts = ["one two, one two one", "", "x", "naïve “quotes” 12"]
    for text, got in zip(texts, quality.score(pa.array(texts), weights)):
        ids, _ = quality.features(pa.array([text]))
        counts = {i: ids.tolist().count(i) for i in ids.tolist()}
        x = sum(n * weights[i] for i, n in counts.items()) * quality.SCALE / max(len(ids), 1) + weights[-1]
        assert got == pytest.approx(1 / (1 + np.exp(-x)))


def test_pipeline_keeps_what_it_should(spark):
    rng = random.Random(10)
    words = [a + b + c for a in ("ka", "lo", "mi", "ne") for b in ("ra", "so", "tu") for c in ("", "n", "ben", "dor")]
    line = lambda n: " ".join(rng.choice(words) for _ in range(n)).capitalize() + "."
    texts = {i: "\n".join(line(16) for _ in range(6)) for i in range(60)}
    junk = {i: " ".join(rng.choice(["BUY!!", "WIN!!", "$$$", "click", "free"]) for _ in range(60)) for i in range(60, 100)}
    labels = [(i, 1, 0) for i in texts] + [(i, 0, 0) for i in junk]
    question = "Which of the seven bridges must a walker cross twice to come back to the very place where the walk began?"
    texts[100] = texts[5].replace(texts[5].split()[40], "changed", 1).replace("\n", " ")  # a near copy, in one line
    texts[101] = texts[6]
    texts[102] = line(30) + " " + question + " " + line(30)
    own = "\n".join(line(16) for _ in range(5))
    texts[103] = own + "\n" + "\n".join(texts[7].split("\n")[1:6])
    texts[104] = None
    folder = run_dir(spark, "pipeline-test")
    rows = [(i, t, "en", "s", len(t or "")) for i, t in {**texts, **junk}.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    got = {r.doc_id: r.piece_ids for r in corpus_pipeline.run(spark, folder).collect()}
    assert got.keys() - {104} == {*range(60), 103}
    vocabulary = sentencepiece_codec.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = sentencepiece_codec.encoded(spark.createDataFrame([(103, own), (7, texts[7])], "doc_id long, text string"), vocabulary)
    assert all(got[r.doc_id] == r.piece_ids for r in want.collect())
