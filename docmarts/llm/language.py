"""Language identification from averaged embeddings of hashed subwords.

A text is the mean of the vectors of all byte sequences within its words
(Joulin et al., "Bag of Tricks for Efficient Text Classification", EACL 2017).  A
linear softmax on top tells the languages apart; both are trained by stochastic
gradient descent.  Scores are calibrated on texts kept from training, as is the
score under which a prediction counts as unsure.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmarts.llm.text_arrays import BYTE_VALUES, FOLDED_VALUES, flat_bytes, hash_runs, mix, slices, word_runs

BITS = 16
DIM = 16
WIDTHS = (1, 2, 3, 4)
#: Letters and all non-ASCII bytes make up words.
KINDS = np.array([b > 127 or chr(b).isalpha() for b in range(256)]).astype(np.uint8)
UNKNOWN = "und"


@dataclass(frozen=True)
class Model:
    """``vectors`` of the hashed subwords, ``weights`` (one more row for the intercept) and what calibration found."""

    languages: list[str]
    vectors: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    sure_from: float = 0.0


def subwords(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte sequences of each word, word after word, and where each word's own start.

    They have 1 to 4 bytes; those at an end of the word are told apart from those inside.
    """
    sizes = ends - starts
    word = np.repeat(np.arange(len(starts)), sizes)
    at = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[word]
    ids = np.full((len(word), len(WIDTHS)), -1, np.int64)
    for i, width in enumerate(WIDTHS):
        fits = at + width <= ends[word]
        begin = at[fits]
        edge = (begin == starts[word[fits]]) * 1 + (begin + width == ends[word[fits]]) * 2
        grams = mix(hash_runs(data, begin, begin + width, FOLDED_VALUES) + BYTE_VALUES[width * 4 + edge])
        ids[fits, i] = grams >> np.uint64(64 - BITS)
    used = ids >= 0
    return ids[used], np.concatenate([[0], np.cumsum(used.sum(axis=1))])[np.append(np.cumsum(sizes) - sizes, len(word))]


def distinct_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Subwords of each distinct word with their starts, the words of all texts, and where each text's own start."""
    data, offsets = flat_bytes(column)
    starts, ends = word_runs(data, offsets, KINDS)
    _, example, words = np.unique(hash_runs(data, starts, ends, FOLDED_VALUES), return_index=True, return_inverse=True)
    return *subwords(data, starts[example], ends[example]), words, np.searchsorted(starts, offsets)


def ranges_sum(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring places of ``first``; nothing sums to 0."""
    sums = np.zeros((len(first) - 1, *values.shape[1:]), values.dtype)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        sums[filled] = np.add.reduceat(values, first[filled])
    return sums


def means(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean subword vector of each text, with a 1 appended for the intercept."""
    grams, own, words, first = distinct_words(column)
    sums = ranges_sum(vectors[grams], own)
    counts = ranges_sum(np.diff(own)[words].astype(np.int64), first)
    mean = ranges_sum(sums[words], first) / np.maximum(counts, 1)[:, None]
    return np.concatenate([mean, np.ones((len(mean), 1))], axis=1)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def examples_of(column: pa.Array, short: int = 6) -> list[list[tuple[np.ndarray, np.ndarray]]]:
    """For each text with words its subwords and their shares, of the whole text and of a few words from it.

    Whole texts alone would teach little about short ones.
    """
    grams, own, words, first = distinct_words(column)
    examples = []
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        bags = []
        middle = start + (end - start) * 5 // 8
        for part in (words[start:end], words[middle:min(middle + short, end)]):
            if len(part):
                distinct, times = np.unique(part, return_counts=True)
                sizes = own[distinct + 1] - own[distinct]
                places = np.repeat(own[distinct] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
                ids, inverse = np.unique(grams[places], return_inverse=True)
                shares = np.bincount(inverse, np.repeat(times, sizes))
                bags.append((ids, (shares / shares.sum()).astype(np.float32)))
        examples.append(bags)
    return examples


def fit(texts: pa.Array, labels: np.ndarray, languages: list[str], epochs: int = 6, rate: float = 2.0,
        target: float = 0.99) -> Model:
    """Train on four fifths of the texts and calibrate on every fifth.

    Calibration finds the ``sharpness`` of the softmax that makes the labels
    likeliest, and the least score from which on ``target`` of the predictions
    are right.
    """
    random = np.random.default_rng(0)
    vectors = random.uniform(-1 / DIM, 1 / DIM, (1 << BITS, DIM)).astype(np.float32)
    weights = np.zeros((DIM + 1, len(languages)), np.float32)
    kept_out = np.arange(len(labels)) % 5 == 4
    examples = [(ids, shares, label) for bags, label, out in zip(examples_of(texts), labels.tolist(), kept_out.tolist())
                if not out for ids, shares in bags]
    steps = epochs * len(examples)
    for step in range(steps):
        if step % len(examples) == 0:
            order = random.permutation(len(examples))
        ids, shares, label = examples[order[step % len(examples)]]
        mean = np.append(shares @ vectors[ids], np.float32(1))
        error = softmax(mean @ weights)
        error[label] -= 1
        error *= rate * (1 - step / steps)
        back = weights[:-1] @ error
        weights -= np.outer(mean, error)
        vectors[ids] -= np.outer(shares, back)
    held, labels = texts.filter(pa.array(kept_out)), labels[kept_out]
    sharpness, sure_from = 1.0, 0.0
    if len(held):
        raw = means(held, vectors) @ weights
        row = np.arange(len(labels))
        # The last term stands for one wrong prediction of usual score, so that scores stay below 1 if all were right.
        def loss(s):
            p = softmax(raw * s)
            return -np.log(np.maximum(p[row, labels], 1e-12)).sum() - np.log(np.maximum(1 - p.max(axis=1).mean(), 1e-12))
        sharpness = float(min(np.geomspace(0.05, 4, 60), key=loss))
        p = softmax(raw * sharpness)
        order = np.argsort(-p.max(axis=1), kind="stable")
        right = np.cumsum((p.argmax(axis=1) == labels)[order]) / np.arange(1, len(order) + 1)
        good = np.flatnonzero(right >= target)
        sure_from = float(p.max(axis=1)[order][good[-1]]) if len(good) else 1.0
    return Model(languages, vectors, weights, sharpness, sure_from)


def train(docs: DataFrame, sample: int = 5000) -> Model:
    """Learn from ``docs`` (doc_id, text, lang), from at most ``sample`` of them.

    The sample takes equally many documents of each language as far as there
    are enough, chosen by a hash of their ids.  Documents with a null, texts
    without a letter and repeats of a doc_id are passed over.  Without any
    usable document the model knows no language.
    """
    usable = docs.where("doc_id is not null and lang is not null").where(F.col("text").rlike(r"\p{L}"))
    sizes = usable.groupBy("lang").agg(F.count("*").alias("size"))
    # About twice as many candidates as needed keep the ranking small, however many documents there are.
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    drawn = usable.select("doc_id", "lang").join(sizes, "lang").where(draw * F.col("size") <= 2 * sample) \
        .dropDuplicates(["doc_id"])
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = drawn.withColumn("rank", rank).where(F.col("rank") <= sample).orderBy("rank", "lang").limit(sample)
    examples = usable.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "lang")), "doc_id") \
        .dropDuplicates(["doc_id"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        if table.num_rows:
            table = table.sort_by("doc_id")
            table = table.take(np.argsort(mix(table["doc_id"].to_numpy().astype(np.uint64)), kind="stable")).combine_chunks()
            languages = sorted(set(table["lang"].to_pylist()))
            labels = np.array([languages.index(x) for x in table["lang"].to_pylist()])
            m = fit(table["text"].combine_chunks(), labels, languages)
            yield pa.RecordBatch.from_pylist([{
                "languages": languages, "vectors": m.vectors.tobytes(), "weights": m.weights.tobytes(),
                "sharpness": m.sharpness, "sure_from": m.sure_from}])

    found = examples.coalesce(1).mapInArrow(
        run, "languages array<string>, vectors binary, weights binary, sharpness double, sure_from double").first()
    if found is None:
        return Model([], np.zeros((1 << BITS, DIM), np.float32), np.zeros((DIM + 1, 0), np.float32))
    return Model(found.languages, np.frombuffer(found.vectors, np.float32).reshape(-1, DIM),
                 np.frombuffer(found.weights, np.float32).reshape(DIM + 1, -1), found.sharpness, found.sure_from)


def with_language(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with the language of each whole text: ``lang_pred``, its ``score`` (0 to 1) and whether it is ``sure``.

    A text that is null or has no letter is ``und`` with score 0 and not sure;
    so is every text if the model knows no language.  Columns of ``docs`` named
    like the new ones are replaced.
    """
    docs = docs.drop("lang_pred", "score", "sure")
    free = [n for n in (f"text_{i}" for i in range(len(docs.columns) + 2)) if n not in docs.columns]
    name, lettered = free[:2]
    schema = docs.withColumns({"lang_pred": F.lit(None).cast("string"), "score": F.lit(None).cast("double"),
                               "sure": F.lit(None).cast("boolean")}).schema
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in slices(batches, name):
            known = batch.column(lettered).to_numpy(zero_copy_only=False) & bool(model.languages)
            best, score = np.full(batch.num_rows, -1), np.zeros(batch.num_rows)
            if known.any():
                p = softmax(means(batch.column(name), model.vectors) @ model.weights * model.sharpness)
                best, score = np.where(known, p.argmax(axis=1), -1), np.where(known, p.max(axis=1), 0.0)
            columns = [batch.column(f) for f in schema.names[:-3]]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(names[best], pa.string()), pa.array(score), pa.array(known & (score >= model.sure_from))],
                names=schema.names)

    return docs.withColumns({name: F.col("text").cast("string"),
                             lettered: F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))}).mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a fifth, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learnt from the labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = train(docs.where(~held_out()).select("doc_id", "text", "lang"))
    return with_language(docs.select("doc_id", held_out().alias("held_out"), "text"), model) \
        .select("doc_id", "held_out", "lang_pred", "score", "sure")
