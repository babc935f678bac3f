"""Whole text columns as flat byte arrays: words, word hashes and shingle sets.

Tasks that read text in Arrow batches use these to work on all texts of a
slice at once instead of looping over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text; a longer text stays whole."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths.astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, end - start)
            start = end
    pa.default_memory_pool().release_unused()


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and where each text starts; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
FOLDED_VALUES = BYTE_VALUES[np.frombuffer(bytes(range(256)).lower(), np.uint8)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least ``n`` of them."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 20)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = tuple(tables)
    return _powers


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes ``data[start:end]``, all at once from prefix sums."""
    if not len(starts):
        return np.empty(0, np.uint64)
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_runs(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends.

    A word is a run of bytes of one kind; kind 0 separates words.  Without
    ``kinds``, words are what stands between white space.
    """
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    kind = (~SPACES).astype(np.uint8)[data] if kinds is None else kinds[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    words = kind[cuts[:-1]] > 0
    return cuts[:-1][words], cuts[1:][words]


def word_hashes(data: np.ndarray, offsets: np.ndarray, values: np.ndarray = FOLDED_VALUES,
                kinds: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and for each text the index of its first word (one more entry than texts)."""
    starts, ends = word_runs(data, offsets, kinds)
    return hash_runs(data, starts, ends, values), np.searchsorted(starts, offsets)


def shingle_sets(words: np.ndarray, first: np.ndarray, width: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words gives its whole word sequence as one shingle; a
    text without words gives none.
    """
    weights = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    count = max(len(words) - width + 1, 0)
    runs = np.zeros(count, np.uint64)
    for j in range(width):
        runs += words[j:j + count] * weights[j]
    runs = mix(runs)
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - start >= width:
            found = np.sort(runs[start:end - width + 1])
            new = np.ones(len(found), bool)
            new[1:] = found[1:] != found[:-1]
            yield found[new]
        elif end > start:
            whole = (words[start:end] * weights[:end - start]).sum(dtype=np.uint64) + np.uint64(end - start)
            yield mix(np.array([whole], np.uint64))
        else:
            yield np.empty(0, np.uint64)
