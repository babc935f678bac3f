"""Token counts that follow edits without encoding whole texts again.

Each text is cut where white space follows other text, which is always a
boundary between pre-tokens.  Runs of such cuts are the leaves of a segment
tree of token counts.  An edit encodes the leaves it touches, up to the next
cuts that it cannot have moved, and updates the sums above them.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from docmarts.llm.text_arrays import SPACES, flat_bytes, slices

#: How the rank files of these vocabularies split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_WORDS = 64
REMEMBERED = 250_000
SLICE = 4 << 20


class Counter:
    """Token counts by a rank file; ships the ranks to tasks and builds its encoder there."""

    def __init__(self, ranks: bytes):
        self.ranks, self.known = ranks, {}
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoder = tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                                         mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs})

    def __reduce__(self):
        return Counter, (self.ranks,)

    @classmethod
    def load(cls, path: str) -> Counter:
        with open(path, "rb") as file:
            return cls(file.read())

    def count(self, text: bytes) -> int:
        return len(self.encoder.encode_ordinary(text.decode()))

    def counts(self, words: list[bytes]) -> np.ndarray:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for word in words:
            if word not in self.known:
                self.known[word] = self.count(word)
        return np.array([self.known[w] for w in words], np.int64)


def cuts_of(data: np.ndarray) -> np.ndarray:
    """Where white space follows a character that surely is none: ASCII, or a Latin or Cyrillic letter."""
    cut = np.zeros(len(data), bool)
    plain = (data > 0x20) & (data < 0x7F)
    plain[1:] |= (data[1:] >= 0x80) & np.isin(data[:-1], [0xC3, 0xD0, 0xD1])
    cut[1:] = SPACES[data[1:]] & plain[:-1]
    return cut


def build(leaves: np.ndarray) -> np.ndarray:
    """A segment tree: entry 1 is the total, entries 2i and 2i + 1 add up to entry i, leaves come last."""
    size = 1 << max(len(leaves) - 1, 0).bit_length()
    tree = np.zeros(2 * size, np.int64)
    tree[size:size + len(leaves)] = leaves
    while size > 1:
        size //= 2
        tree[size:2 * size] = tree[2 * size:4 * size].reshape(-1, 2).sum(axis=1)
    return tree


def revise(counter: Counter, text: bytes, starts: list[int], tree: list[int], at: int, removed: int,
           inserted: bytes) -> tuple[bytes, int]:
    """Apply one edit (byte positions); updates ``starts`` and ``tree``, returns the text and the bytes encoded."""
    end = at + removed
    first = max(bisect_right(starts, at - 1) - 1, 0)
    after = bisect_left(starts, end + 1)
    stop = starts[after] if after < len(starts) else len(text)
    part = text[starts[first]:at] + inserted + text[end:stop]
    moved = len(inserted) - removed
    size = len(tree) // 2
    for leaf in range(first, max(after, first + 1)):
        node, change = size + leaf, (counter.count(part) if leaf == first else 0) - tree[size + leaf]
        while node:
            tree[node] += change
            node //= 2
        if leaf > first:
            starts[leaf] = stop + moved
    starts[after:] = [s + moved for s in starts[after:]]
    return text[:at] + inserted + text[end:], len(part)


def counted(docs: DataFrame, counter: Counter) -> DataFrame:
    """``docs`` with n_tokens, leaf_starts (byte positions) and token_tree of each text; null counts as empty."""
    new = ["n_tokens", "leaf_starts", "token_tree"]
    docs = docs.drop(*new)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema),
                        "n_tokens long, leaf_starts array<long>, token_tree array<long>"])
    columns = docs.columns
    sent = docs.sparkSession.sparkContext.broadcast(counter)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE):
            data, offsets = flat_bytes(batch.column("text"))
            edge = np.ones(len(data) + 1, bool)
            edge[:-1] = cuts_of(data)
            edge[offsets] = True
            cuts = np.flatnonzero(edge)
            words = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1,
                                          [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)]).dictionary_encode()
            counts = sent.value.counts(words.dictionary.to_pylist())[words.indices.to_numpy()]
            first = np.searchsorted(cuts[:-1], offsets)
            starts, trees = [], []
            for a, b, origin in zip(first[:-1], first[1:], offsets):
                heads = np.arange(a, b, LEAF_WORDS)
                starts.append(cuts[heads] - origin if b > a else np.zeros(1, np.int64))
                trees.append(build(np.add.reduceat(counts[:b], heads) if b > a else np.zeros(1, np.int64)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array([int(t[1]) for t in trees], pa.int64()),
                 pa.array(starts, pa.list_(pa.int64())), pa.array(trees, pa.list_(pa.int64()))],
                names=[*columns, *new])

    return docs.mapInArrow(run, schema)


def recounted(docs: DataFrame, counter: Counter) -> DataFrame:
    """Apply the edits of each row and bring text, n_tokens, leaf_starts and token_tree up to date.

    ``docs`` comes from :func:`counted` and has ``edits``, an array of structs
    (at, removed, inserted): ``removed`` characters from position ``at`` give
    way to ``inserted``.  Edits apply in order, each to the text that the one
    before left; positions beyond the end mean the end.  Null or empty edits
    change nothing.  ``encoded_bytes`` tells how much text was encoded again.
    """
    docs = docs.drop("encoded_bytes")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "encoded_bytes long"])
    columns = docs.columns
    sent = docs.sparkSession.sparkContext.broadcast(counter)
    state = ["text", "n_tokens", "leaf_starts", "token_tree"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE):
            new: list[list] = [[], [], [], [], []]
            for text, total, starts, tree, edits in zip(*(batch.column(c).to_pylist() for c in [*state, "edits"])):
                spent = 0
                if edits:
                    body = (text or "").encode()
                    for edit in edits:
                        if edit is None:
                            continue
                        known = body.decode()
                        at = min(max(edit["at"] or 0, 0), len(known))
                        gone = known[at:at + max(edit["removed"] or 0, 0)]
                        body, cost = revise(sent.value, body, starts, tree, len(known[:at].encode()),
                                            len(gone.encode()), (edit["inserted"] or "").encode())
                        spent += cost
                    text, total = body.decode(), tree[1]
                for values, value in zip(new, (text, total, starts, tree, spent)):
                    values.append(value)
            done = dict(zip([*state, "encoded_bytes"], new))
            kinds = {"text": pa.string(), "n_tokens": pa.int64(), "encoded_bytes": pa.int64()}
            yield pa.RecordBatch.from_arrays(
                [pa.array(done[c], kinds.get(c, pa.list_(pa.int64()))) if c in done else batch.column(c)
                 for c in [*columns, "encoded_bytes"]], names=[*columns, "encoded_bytes"])

    return docs.mapInArrow(run, schema)


def default_counter() -> Counter:
    """The counter for ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR."""
    return Counter.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
