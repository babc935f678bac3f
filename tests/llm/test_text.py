"""Classifier, codec, token counts, shards, URL rules and chats."""

import itertools
import os
import random
import re

import numpy as np
import sentencepiece

from docmarts.llm import chat_format, quality, sentencepiece_codec, sharding, token_counts, url_filter

#: Made-up texts with odd characters.
ODD = [None, "", " ", "  two  spaces ", "\n\n", "é ñ 日本 🎉", "a\tb\r\n", "x" * 3000, "<s>", "it's 12,5"]


def test_classifier_on_held_out_documents(spark, sf_dir):
    scores = quality.quality_scores(spark, sf_dir)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    rows = scores.where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([a > b for a, b in itertools.product(good, bad)]) > 0.9
    assert np.mean([s >= 0.5 for s in good]) > 0.95


def test_scores_of_odd_texts(frame):
    docs = frame(list(enumerate(ODD)))
    got = quality.with_scores(docs, np.zeros((1 << quality.BITS) + 1), "quality")
    assert got.columns == [*docs.columns, "quality"] and {r.quality for r in got.collect()} == {0.5}
    assert quality.with_scores(docs, np.zeros((1 << quality.BITS) + 1)).count() == len(ODD)
    assert not quality.train(docs, docs.selectExpr("doc_id", "1 as label").limit(0)).any()


def test_pieces_equal_the_library(frame, spark, small_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ODD + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    vocabulary = sentencepiece_codec.Vocabulary.load(path)
    got = sentencepiece_codec.encoded(frame(list(enumerate(texts))), vocabulary, decoded="back").collect()
    for row in got:
        assert row.piece_ids == model.encode(texts[row.doc_id] or "")
        assert row.back == (texts[row.doc_id] or "")


def test_token_counts_follow_edits(spark, frame):
    counter = token_counts.default_counter()
    rng = random.Random(4)
    words = ["hello", "wörld", " ", "\n", "'s", "12", "...", "naïve", "x  y"]
    texts = [*ODD, *(" ".join(rng.choice(words) for _ in range(700)) for _ in range(20))]
    edits = [[(rng.randint(0, 4000), rng.choice([0, 1, 9, 400]), rng.choice(["", " ", "new", "\n a"])) for _ in range(5)]
             for _ in texts]
    edits[3] = None
    docs = spark.createDataFrame([*zip(range(len(texts)), texts, edits)],
                                 "doc_id long, text string, edits array<struct<at: int, removed: int, inserted: string>>")
    for row in token_counts.recounted(token_counts.counted(docs, counter), counter).collect():
        text = texts[row.doc_id]
        for at, removed, inserted in edits[row.doc_id] or []:
            text = (text or "")[:at] + inserted + (text or "")[at + removed:]
        assert row.text == text and row.n_tokens == counter.count((text or "").encode()) == row.token_tree[1]


def test_shards_are_level_and_rebalancing_moves_little(spark, sf_dir, frame):
    rows = sharding.balanced_shards(spark, sf_dir).toPandas()
    loads = rows.groupby("shard")["size"].sum()
    assert len(loads) == 40 and loads.max() < 1.1 * loads.min()
    assert all(sorted(places) == list(range(len(places))) for _, places in rows.groupby("shard")["slot"])
    slot_bytes = spark.createDataFrame([(i, 100 + i % 7) for i in range(400)], "virtual_slot int, bytes long")
    first = sharding.assign(slot_bytes, 9)
    grown = sharding.assign(slot_bytes, 10, first)
    both = first.join(grown.withColumnRenamed("shard", "new"), "virtual_slot").toPandas()
    assert (both["shard"] != both["new"]).mean() < 0.15
    assert both.groupby("new").size().min() >= 36
    records = sharding.measure(frame([(None, None), (None, "a"), (1, ""), (1, "")]))
    assert sorted(r["size"] for r in records.collect()) == [16, 16, 16, 17]


def test_url_rules(spark):
    urls = {"http://a.example.net/en/1": "allow", "http://a.example.net/enx": "block", "HTTPS://Example.COM/de/": "block",
            "http://notexample.com/de/": "allow", "http://x.org/fr/?q=://b.net/": "allow", "no scheme.net/": "allow", None: "allow",
            "": "allow", "http://x.net": "allow", "http://x.net/": "block", "http://x.net?a=/": "allow"}
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(i % 3, u, "x") for i, u in enumerate(urls)] + [(0, "http://x.net/", "x")],
                                  "page_id int, url string, host string")
    got = url_filter.judge(pages, rules).collect()
    assert len(got) == len(urls) + 1
    assert {r.url: r.verdict for r in got} == urls
    assert {r.url: r.host for r in got}["HTTPS://Example.COM/de/"] == "example.com"


def cheapest(roles):
    """Least cost over all ways to name the turns."""
    best = float("inf")
    for names in itertools.product((1, 2, 3), repeat=len(roles)):
        cost = chat_format.END_COST[names[-1]] if names else 0
        for role, before, now in zip(roles, (0, *names), names):
            cost += chat_format.turn_cost(role, before, now)
        best = min(best, cost)
    return best


def test_chats_are_legal_and_cheapest(spark):
    # Made-up turns; the part size of three rows makes conversations span several parts.
    rng = random.Random(6)
    names = {"system": 1, "user": 2, "assistant": 3, " User ": 2, None: 0, "tool": 0}
    chats = {c: [rng.choice([*names]) for _ in range(rng.randint(1, 7))] for c in [None, *range(25)]}
    turns = [(c, i, role, None if i == 3 else f"{c}-{i}") for c, roles in chats.items() for i, role in enumerate(roles)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = sorted(chat_format.repaired(frame, rows=3).collect(), key=lambda r: (r.part, r.nth))
    assert len(got) == len(turns)
    for conv, roles in chats.items():
        own = [r for r in got if r.conv_id == conv]
        whole = "".join(r.rendered for r in own)
        assert re.fullmatch("s?(ua)+", "".join(re.findall(r"<\|([sua])\w+\|>", whole)))
        assert all(f"{conv}-{i}" in whole for i in range(len(roles)) if i != 3)
        states = [chat_format.ROLES.index(r.new_role) + 1 for r in own]
        cost = chat_format.END_COST[states[-1]] + sum(
            chat_format.turn_cost(names[r], a, b) for r, a, b in zip(roles, [0, *states], states))
        assert cost == cheapest([names[r] for r in roles])
    assert chat_format.repaired(frame.limit(0)).count() == 0
