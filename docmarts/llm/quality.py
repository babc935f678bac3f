"""Quality classifier: logistic regression on hashed word n-grams.

Trained with follow-the-regularised-leader updates (McMahan et al., "Ad Click
Prediction: a View from the Trenches", KDD 2013), which keep most weights at
exactly zero.  A text's score is a sparse dot product: the mean weight of its
n-grams, so long texts weigh no more than short ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmarts.llm.text_arrays import BYTE_VALUES, SPACES, flat_bytes, mix, slices, word_hashes

BITS = 18
SCALE = 20.0
BACK = 8
#: 0: white space; 1: letters, digits and all non-ASCII bytes; 2: punctuation.
KINDS = np.where(SPACES, 0, [1 if b > 127 or chr(b).isalnum() else 2 for b in range(256)]).astype(np.uint8)


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts, three for each word, and for each text where its own start.

    They are the word, the pair that it ends, and the n-gram since the same
    word stood last, known only by its length: up to ``BACK`` words, or else
    "not repeated".  The last kind lets text that goes round in circles look
    alike in any language.  The first word of a text pairs with a start mark.
    """
    data, offsets = flat_bytes(column)
    words, first = word_hashes(data, offsets, BYTE_VALUES, KINDS)
    before = np.zeros_like(words)
    before[1:] = words[:-1]
    before[first[:-1][first[:-1] < len(words)]] = 1
    pairs = mix(words * np.uint64(3) + before)
    since = np.zeros_like(words)
    for back in range(min(BACK, len(words) - 1), 0, -1):
        since[back:][words[back:] == words[:-back]] = back
    grams = np.stack([words, pairs, mix(since + np.uint64(1 << 40))], axis=1).reshape(-1)
    return (grams >> np.uint64(64 - BITS)).astype(np.int64), first * 3


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


def fit(batches: Iterable[pa.RecordBatch], epochs: int = 6, alpha: float = 0.5, beta: float = 1.0,
        l1: float = 0.2, l2: float = 0.01) -> np.ndarray:
    """Weights of all hashed n-grams, the last being the intercept, from rows of text and label."""
    size = (1 << BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    examples = []
    for batch in slices(batches):
        ids, first = features(batch.column("text"))
        for start, end, label in zip(first[:-1], first[1:], batch.column("label").to_pylist()):
            own, counts = np.unique(ids[start:end], return_counts=True)
            examples.append((np.append(own, size - 1), np.append(counts * (SCALE / max(end - start, 1)), 1.0), label))

    def weights(i):
        return np.where(np.abs(z[i]) <= l1, 0.0,
                        (np.sign(z[i]) * l1 - z[i]) / ((beta + np.sqrt(n[i])) / alpha + l2))

    for _ in range(epochs):
        for i, x, label in examples:
            w = weights(i)
            g = (sigmoid(w @ x) - label) * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    return weights(np.arange(size))


def score(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    ids, first = features(column)
    sums = np.concatenate([[0.0], np.cumsum(weights[ids])])
    count = np.diff(first)
    return sigmoid((sums[first[1:]] - sums[first[:-1]]) * SCALE / np.maximum(count, 1) + weights[-1])


def train(docs: DataFrame, labels: DataFrame, sample: int = 5000) -> np.ndarray:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their ids.

    ``labels`` has doc_id and label (0 or 1); rows with a null, documents
    without a label and repeats of a doc_id are passed over.  Without usable
    labels every weight is zero and every score 0.5.
    """
    chosen = labels.where("doc_id is not null and label is not null").dropDuplicates(["doc_id"]) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    examples = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .join(F.broadcast(chosen.select("doc_id", F.col("label").cast("double").alias("label"))), "doc_id") \
        .dropDuplicates(["doc_id"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        if table.num_rows:
            table = table.sort_by("doc_id").combine_chunks()
            order = np.argsort(mix(table["doc_id"].to_numpy().view(np.uint64)), kind="stable")
            w = fit(table.take(order).to_batches())
            used = np.flatnonzero(w)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(w[used])], names=["i", "weight"])

    found = examples.coalesce(1).mapInArrow(run, "i long, weight double").toPandas()  # at most 2**BITS + 1 rows
    weights = np.zeros((1 << BITS) + 1)
    weights[found.i] = found.weight
    return weights


def with_scores(docs: DataFrame, weights: np.ndarray, column: str = "score") -> DataFrame:
    """``docs`` with the score of each whole text, 0 to 1; null and empty texts get that of no words."""
    name = next(n for n in ("text_", *(f"text_{i}" for i in range(len(docs.columns)))) if n not in docs.columns)
    schema = docs.drop(column).withColumn(column, F.lit(0.0)).schema
    sent = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, name):
            scores = pa.array(score(batch.column(name), sent.value).astype(np.float64))
            columns = [batch.column(f) for f in schema.names[:-1]]
            yield pa.RecordBatch.from_arrays([*columns, scores], names=schema.names)

    return docs.drop(column).withColumn(name, F.col("text").cast("string")).mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a third, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside the held-out third."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    weights = train(docs, labels.where(~held_out()).select("doc_id", F.col("quality").alias("label")))
    scored = with_scores(docs.withColumn("held_out", held_out()), weights)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
