"""The closed tickets most similar to each unresolved one, against comparing all pairs."""

from __future__ import annotations

import math
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from docmarts.operators.text_search import search_block
from docmarts.plans.tickets import current_tickets, similar_resolved, ticket_versions
from docmarts.plans.common import raw


def check_against_all_pairs(tickets, found, k=5):
    bags = {t.ticket_id: Counter(" ".join(m for m in t.messages or [] if m is not None).lower().split()) for t in tickets}
    closed = {t.ticket_id for t in tickets if (t.status or "").strip().lower() == "closed"}
    having = Counter(w for bag in bags.values() for w in bag)
    total = sum(1 for bag in bags.values() if bag)
    vectors = {}
    for i, bag in bags.items():
        vector = {w: n * math.log(total / having[w]) for w, n in bag.items()}
        length = math.sqrt(sum(x * x for x in vector.values()))
        vectors[i] = {w: x / length for w, x in vector.items() if x} if length else {}
    own = defaultdict(list)
    for r in found:
        own[r.ticket_id].append((r.rank, r.similar_ticket_id, r.similarity))
    for i in bags.keys() - closed:
        cosine = {c: sum(x * vectors[c].get(w, 0) for w, x in vectors[i].items()) for c in closed}
        best = sorted((s for s in cosine.values() if s > 0), reverse=True)[:k]
        rows = sorted(own.pop(i, []))
        assert [r[0] for r in rows] == list(range(1, len(best) + 1))
        assert len({r[1] for r in rows}) == len(rows) and all(abs(cosine[r[1]] - r[2]) < 1e-9 for r in rows)
        assert all(abs(r[2] - s) < 1e-9 for r, s in zip(rows, best))
    assert not own


def test_all_tickets(spark, sf_dir):
    tickets = current_tickets(ticket_versions(raw(spark, sf_dir, "support_tickets")))
    check_against_all_pairs(tickets.collect(), similar_resolved(tickets).collect())


@pytest.mark.parametrize("block", [7, 1000])
def test_odd_tickets_in_small_blocks(spark, block):
    # Made-up messages: many subjects with words of their own, copies, and tickets without words.
    rng = random.Random(2)
    rows = [(1, "open", None), (2, " Closed", []), (3, None, ["", None]), (4, "closed", ["only here"]), (5, "open", ["Only  HERE", "x"])]
    for i in range(10, 150):
        subject = rng.randrange(12)
        words = [f"s{subject}-{rng.randrange(6)}" if rng.random() < 0.7 else f"w{rng.randrange(9)}" for _ in range(rng.randrange(1, 12))]
        rows.append((i, rng.choice(["open", "closed", "closed "]), [" ".join(words)]))
    rows += [(200 + i, "closed" if i % 2 else "pending", ["the same again"]) for i in range(40)]
    tickets = spark.createDataFrame(rows, "ticket_id long, status string, messages array<string>")
    check_against_all_pairs(tickets.collect(), similar_resolved(tickets, block=block).collect())
    assert similar_resolved(tickets.limit(0)).count() == 0


def test_block_of_frequent_and_rare_words():
    # Made-up vectors: half of the words are frequent, the others rare.
    rng = np.random.default_rng(4)

    def vectors(count, start):
        words = [np.unique(np.append(rng.integers(0, 40, 20), rng.integers(40, 2000, 5))) for _ in range(count)]
        weights = [w / np.sqrt((w * w).sum()) for w in (rng.random(len(x)) + 0.1 for x in words)]
        return pa.table({"id": np.arange(count) + start, "words": pa.array(words, pa.list_(pa.int64())),
                         "weights": pa.array(weights, pa.list_(pa.float64()))})

    def matrix(table):
        rows = np.zeros((len(table), 2000))
        for row, words, weights in zip(rows, table["words"].to_pylist(), table["weights"].to_pylist()):
            row[words] = weights
        return rows

    texts, queries = vectors(20_000, 0), vectors(2_000, 100_000)
    began = time.perf_counter()
    found = search_block(texts, queries, 5)
    took = time.perf_counter() - began
    all_texts = matrix(texts).T
    holders = [np.flatnonzero(row) for row in all_texts]
    began = time.perf_counter()
    cosine = np.zeros((100, len(texts)))
    for scores, words, weights in zip(cosine, queries["words"].to_pylist(), queries["weights"].to_pylist()):
        for word, weight in zip(words, weights):
            scores[holders[word]] += weight * all_texts[word, holders[word]]
    word_by_word = time.perf_counter() - began
    score = found["similarity"].to_numpy().reshape(-1, 5)[:100]
    assert np.allclose(score, -np.sort(-cosine, axis=1)[:, :5], atol=1e-12)
    text = found["text"].to_numpy().reshape(-1, 5)[:100]
    assert np.allclose(np.take_along_axis(cosine, text, axis=1), score, atol=1e-12)
    # Adding up the frequent words one by one takes four to five times as long as this loop does for a hundred queries.
    assert took < 2.5 * word_by_word
