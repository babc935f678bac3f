"""Removal of passages that a document shares, line by line, with an earlier one.

A passage is a run of whole lines with enough words.  For each line, the
shortest such run that starts there and the shortest that ends there depend on
nothing but the lines themselves, so equal passages hold equal runs wherever
they stand, and these runs cover them.  A line goes when one of its runs also
stands in an earlier document.  No two documents are compared, so the work
grows with the lines, however many documents share a passage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmarts.llm.text_arrays import BYTE_VALUES, flat_bytes, hash_runs, mix, slices, word_runs
from docmarts.session import saved

LAST_ID = (1 << 63) - 1
MARKS = 1 << 20
MARK = f"shiftright(__row_key, 6) & {MARKS - 1}"


def shortest_runs(words: np.ndarray, doc: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First line, and the line after the last, of the shortest runs of ``min_words`` words from and up to each line.

    ``words`` holds the words of each line and ``doc`` its document; no run
    reaches into another document.
    """
    before = np.concatenate([[0], np.cumsum(words)])
    lines = np.arange(len(words))
    ends = np.searchsorted(before, before[:-1] + min_words, side="left")
    starts = np.searchsorted(before, before[1:] - min_words, side="right") - 1
    ahead = ends <= np.searchsorted(doc, doc, side="right")
    back = starts >= np.searchsorted(doc, doc, side="left")
    runs = np.concatenate([lines[ahead] * (len(words) + 1) + ends[ahead], starts[back] * (len(words) + 1) + lines[back] + 1])
    return np.divmod(np.unique(runs), len(words) + 1)


def runs_of(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per document and shortest run of lines with ``min_words`` words: its hash and its places."""
    names = ["row_key", "doc_id", "run", "start", "end"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = flat_bytes(batch.column("text"))
            if not len(data):
                continue
            starts = np.union1d(offsets[:-1], np.flatnonzero(data == 0x0A) + 1)
            starts = starts[starts < len(data)]
            ends = np.append(starts[1:], len(data))
            ends = ends - (data[ends - 1] == 0x0A)
            # An empty line has the hash 0, which would not count in a sum.
            hashes = mix(hash_runs(data, starts, ends, BYTE_VALUES) + np.uint64(1))
            words = word_runs(data, offsets)[0]
            words = np.searchsorted(words, ends) - np.searchsorted(words, starts)
            doc = np.searchsorted(offsets, starts, side="right") - 1
            first, last = shortest_runs(words, doc, min_words)
            runs = hash_runs(np.arange(len(starts)), first, last, hashes)
            own = doc[first]
            top = np.searchsorted(doc, own)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key").take(pa.array(own)), batch.column("doc_id").take(pa.array(own)),
                 pa.array(runs.view(np.int64)), *(pa.array((x - top).astype(np.int32)) for x in (first, last))], names=names)

    return docs.mapInArrow(run, "row_key long, doc_id long, run long, start int, end int")


def merged_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's overlapping runs of lines joined into separate ones, in order."""
    for batch in batches:
        starts, ends = [], []
        for spans in batch.column("shared"):
            start, end = (spans.values.field(f).to_numpy() for f in ("start", "end"))
            order = np.argsort(start, kind="stable")
            start, reach = start[order], np.maximum.accumulate(end[order])
            first = np.append(True, start[1:] > reach[:-1])
            starts.append(start[first])
            ends.append(reach[np.append(first[1:], True)])
        yield pa.RecordBatch.from_arrays([batch.column("row_key"), *(pa.array(x, pa.list_(pa.int32())) for x in (starts, ends))],
                                         names=["__row_key", "__starts", "__ends"])


def without_lines(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> tuple[pa.Array, pa.Array]:
    """``texts`` without the lines from each of ``starts`` up to ``ends``, and how many went."""
    kept, removed = [], []
    for text, start, end in zip(texts, starts, ends):
        text = text.as_py()
        if start.is_valid:
            lines, parts, at = text.split("\n"), [], 0
            for a, b in zip(start.values.to_pylist(), end.values.to_pylist()):
                parts += lines[at:a]
                at = b
            parts += lines[at:]
            text = "\n".join(parts)
            removed.append(len(lines) - len(parts))
        else:
            removed.append(0)
        kept.append(text)
    return pa.array(kept, pa.string()), pa.array(removed, pa.int32())


def marks(gone: DataFrame) -> DataFrame:
    """A bitmap of the rows that lose lines: at most ``MARKS`` rows of 64 bits, however many they are.

    Rows without a mark lose nothing and need no join.  With far more than a
    hundred million losing rows most marks are set, and more texts are
    shuffled for nothing; the result stays the same.
    """
    bit = F.expr("shiftleft(1L, cast(__row_key & 63 as int))")
    return gone.groupBy(F.expr(MARK).alias("__mark")).agg(F.bit_or(bit).alias("__bits"))


def without_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with passages removed that an earlier document (lower doc_id) has too; adds ``removed_lines``.

    A passage is a run of whole equal lines with ``min_words`` words or more in
    all; shorter common lines stay.  Rows that share a doc_id, or have none,
    count as parts of one document and lose nothing to each other; those
    without an id come last.  Null text stays null, and a text that repeats
    earlier ones entirely becomes empty.
    """
    docs = docs.drop("removed_lines")
    keyed = docs.withColumn("__row_key", F.xxhash64("doc_id", "text"))
    runs = saved(runs_of(keyed.select(F.col("__row_key").alias("row_key"),
                                      F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id"),
                                      F.col("text").cast("string").alias("text")), min_words), "dedup-runs")
    firsts = runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")) \
        .where("first <> last").drop("last")
    shared = runs.join(saved(firsts, "dedup-firsts"), "run").where("doc_id > first")
    # Rows that are equal in id and text have the same runs; a set keeps one of each.
    shared = shared.groupBy("row_key").agg(F.collect_set(F.struct("start", "end")).alias("shared"))
    gone = saved(shared.mapInArrow(merged_spans, "__row_key long, __starts array<int>, __ends array<int>"), "dedup-gone")
    marked = keyed.join(F.broadcast(marks(gone)), F.expr(MARK) == F.col("__mark"), "left") \
        .withColumn("__may_lose", F.coalesce(F.expr("shiftright(__bits, cast(__row_key & 63 as int)) & 1 = 1"), F.lit(False)))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    schema = docs.withColumn("removed_lines", F.lit(0)).schema
    losing = marked.where("__may_lose").join(gone, "__row_key", "left").select(*columns, "__starts", "__ends")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, removed = without_lines(*(batch.column(c) for c in ("text", "__starts", "__ends")))
            yield pa.RecordBatch.from_arrays(
                [texts if c == "text" else batch.column(c) for c in schema.names[:-1]] + [removed], names=schema.names)

    return marked.where("not __may_lose").select(*columns, F.lit(0).alias("removed_lines")) \
        .union(losing.mapInArrow(run, schema))


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the passages of 50 words or more that earlier ones have."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs)
