"""Detection of word sequences that go round in circles, however long the circle.

Squares (a stretch of words that follows itself at once) are caught on line:
whenever a block of 2**k words is complete, a catcher waits for the same block
to end again two to four block lengths later.  Each appended word moves the
suffix that ends with it past the catchers of every k.  What a catcher sees is a
repeat at a distance, and neighbouring repeats at one distance merge into a run.

Words are appended a slice of documents at a time, so that all suffixes of one
length are compared at once.  Words and blocks are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmarts.llm.text_arrays import BYTE_VALUES, SPACES, flat_bytes, hash_runs, mix, slices, word_runs

RUN = "struct<start: long, length: long, period: long>"
_ODD = np.uint64(0x9E3779B97F4A7C15)


def blocks_of(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of the 2**k words from each place on, for each k that squares in ``longest`` words need.

    They go round at the end, where ``words`` must hold a value found nowhere else.
    """
    blocks = [words]
    while 8 << (len(blocks) - 1) <= longest:
        last = blocks[-1]
        blocks.append(mix(last * _ODD + np.roll(last, -(1 << (len(blocks) - 1)))))
    return blocks


def repeats(blocks: list[np.ndarray], k: int, min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and distance of stretches of complete blocks that a catcher of 2**k words saw again.

    Left out are those too short to belong to a square or to a run of ``min_length`` words.
    """
    size = 1 << k
    table = blocks[k][:len(blocks[k]) // size * size].reshape(-1, size)
    seen = []
    for back in ((1, 2, 3) if k == 0 else (2, 3)):
        block, ahead = np.nonzero(table[back:] == table[:-back, :1])
        seen.append((block, ahead + back * size))
    block, distance = (np.concatenate(x) for x in zip(*seen))
    order = np.lexsort((block, distance))
    block, distance = block[order], distance[order]
    new = np.ones(len(block), bool)
    new[1:] = (distance[1:] != distance[:-1]) | (block[1:] != block[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(block))[:len(first)] - 1
    start, end, distance = block[first] * size, (block[last] + 1) * size, distance[first]
    # Less than a block is missing on either side.
    enough = end - start + 2 * (size - 1) >= np.maximum(min_length - distance, distance)
    return start[enough], end[enough], distance[enough]


def runs_in(words: np.ndarray, longest: int, min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run in ``words``, by start and period."""
    # As many closing values as the largest block has words keep all its blocks complete.
    pad = max(1, longest // 4)
    words = np.concatenate([words, mix(np.arange(pad, dtype=np.uint64) + np.uint64(1 << 50))])
    blocks = blocks_of(words, longest)
    found = []
    for k in range(len(blocks)):
        start, end, distance = repeats(blocks, k, min_length)
        for j in range(k - 1, -1, -1):
            size, same = 1 << j, blocks[j]
            before = np.maximum(start - size, 0)
            start = np.where((start >= size) & (same[before] == same[before + distance]), before, start)
            end = np.where(same[end] == same[end + distance], end + size, end)
        length = end - start + distance
        runs = length >= np.maximum(min_length, 2 * distance)
        found.append((start[runs], length[runs], distance[runs]))
    start, length, period = (np.concatenate(x) for x in zip(*found))
    # Multiples of a run's period repeat the same stretch.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def scanned(column: pa.Array, min_length: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and the text without repeated words."""
    data, offsets = flat_bytes(column)
    starts, ends = word_runs(data, offsets)
    first = np.searchsorted(starts, offsets)
    counts, texts = np.diff(first), len(column)
    # A value found nowhere else closes each text, so that no run goes on into the next.
    doc = np.repeat(np.arange(texts), counts)
    words = np.empty(len(starts) + texts, np.uint64)
    words[np.arange(len(starts)) + doc] = hash_runs(data, starts, ends, BYTE_VALUES)
    words[first[1:] + np.arange(texts)] = mix(np.arange(texts, dtype=np.uint64) + np.uint64(1 << 51))
    start, length, period = runs_in(words, int(counts.max(initial=0)), min_length)
    own = np.searchsorted(first[1:] + np.arange(texts), start, side="right")
    word = start - own
    gone = np.zeros(len(starts) + 1, np.int64)
    np.add.at(gone, word + period, 1)
    np.add.at(gone, word + length, -1)
    kept = np.cumsum(gone[:-1]) == 0

    runs = pa.StructArray.from_arrays([pa.array(x) for x in (word - first[own], length, period)], ["start", "length", "period"])
    cuts = np.searchsorted(own, np.arange(texts + 1)).astype(np.int32)
    # One byte of white space stays after each kept word but the last of a text.
    starts, ends, doc = starts[kept], ends[kept], doc[kept]
    more = np.append(doc[1:] == doc[:-1], False)[:len(doc)]
    edges = np.zeros(len(data) + 2, np.int8)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends + more, -1)
    text = data[np.cumsum(edges[:len(data)], dtype=np.int8) > 0]
    text = np.where(SPACES[text], np.uint8(0x20), text)
    sizes = np.bincount(doc, ends - starts + more, texts).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    collapsed = pa.Array.from_buffers(pa.large_string(), texts, [None, pa.py_buffer(ends), pa.py_buffer(text)])
    return pa.ListArray.from_arrays(pa.array(cuts), runs), collapsed.cast(pa.string())


def with_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """``docs`` with the ``runs`` of each whole text and its ``collapsed`` text.

    Words stand between white space and are numbered from 0.  A run is a
    stretch of at least ``min_length`` words and at least twice its period, in
    which words one period apart are equal, and which no neighbouring word
    continues; its period is the smallest that fits.  Runs come by start, then
    period, and may overlap.  ``collapsed`` joins with single spaces the words
    that no run holds after its first period.

    Null, empty and blank texts have no runs and collapse to ''.  Each row
    stands for itself, also where ids or texts repeat.  Columns of ``docs``
    named like the new ones are replaced.
    """
    docs = docs.drop("runs", "collapsed")
    name = next(n for n in ("text_", *(f"text_{i}" for i in range(len(docs.columns)))) if n not in docs.columns)
    schema = docs.withColumns({"runs": F.lit(None).cast(f"array<{RUN}>"), "collapsed": F.lit(None).cast("string")}).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, name):
            columns = [batch.column(f) for f in schema.names[:-2]]
            yield pa.RecordBatch.from_arrays([*columns, *scanned(batch.column(name), min_length)], names=schema.names)

    return docs.withColumn(name, F.col("text").cast("string")).mapInArrow(run, schema)


def longest_run(runs: Column) -> Column:
    """The run with most words; among equals the one that starts first, then that of smallest period."""
    return F.array_max(F.transform(runs, lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"), r.alias("run"))))["run"]


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the longest one, and SHA-256 digests of all runs and of the collapsed text."""
    found = with_runs(docs.select("doc_id", "text")).withColumn("longest", longest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
