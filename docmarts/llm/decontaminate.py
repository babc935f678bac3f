"""Finds benchmark items in documents, allowing for small changes.

If an item stands in a text with at most k edits, at least one of any k + 1
pieces of it stands there unchanged (pigeonhole).  All pieces are looked up in
one pass over each text; around each hit, Myers' bit-parallel algorithm ("A
Fast Bit-Vector Algorithm for Approximate String Matching Based on Dynamic
Programming", JACM 1999) measures the edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 16 << 20
#: ASCII letters folded, other ASCII characters but digits as spaces; all other bytes stay.
FOLD = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def plain(text: str | None) -> str:
    """Words parted by single spaces, as one character per UTF-8 byte."""
    return b" ".join((text or "").encode().translate(FOLD).split()).decode("latin-1")


def nearest(item: str, text: str, errors: int, masks: dict[str, int] | None = None) -> tuple[int, int] | None:
    """Least edit distance of ``item`` to any part of ``text``, and where that part ends; None above ``errors``."""
    masks = masks_of(item) if masks is None else masks
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = full, 0, len(item)
    best = None
    for end, c in enumerate(text, 1):
        same = masks.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(diagonal | up) & full, up & diagonal
        if rise & top:
            score += 1
        elif fall & top:
            score -= 1
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(diagonal | rise) & full, rise & diagonal
        if score <= errors and (best is None or score < best[0]):
            best = score, end
    return best


def masks_of(item: str) -> dict[str, int]:
    """For each character the positions where an item has it, as bits."""
    masks: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        masks[c] |= 1 << i
    return dict(masks)


def parted(text: str, start: int, end: int) -> bool:
    """Whether ``text[start:end]``, one character per UTF-8 byte, is neither preceded nor followed by a letter or digit."""
    before, after = (part.encode("latin-1").decode(errors="ignore") for part in (text[max(start - 4, 0):start], text[end:end + 4]))
    return not before[-1:].isalnum() and not after[:1].isalnum()


class Item:
    """A benchmark item cut into one piece more than it may have errors; a short one must stand as whole words."""

    def __init__(self, item_id: int, text: str, errors: int, short: bool = False):
        self.item_id, self.text, self.errors, self.short = item_id, text, errors, short
        self.cuts = [len(text) * i // (errors + 1) for i in range(errors + 2)]
        self.parts: dict[tuple[int, int], tuple[str, dict[str, int]]] = {}

    def around(self, piece: int) -> list[tuple[int, int]]:
        """Halves of halves of the item that hold a piece, the smallest first and the whole last."""
        low, high = 0, self.errors + 1
        found = [(low, high)]
        while high - low > 2:
            middle = (low + high) // 2
            low, high = (low, middle) if piece < middle else (middle, high)
            found.append((low, high))
        return found[::-1]

    def verify(self, text: str, piece: int, start: int) -> tuple[int, int] | None:
        """Distance and end of the item around a piece that stands at ``start``.

        A part of j pieces may have j - 1 errors.  Whenever the item is within
        its errors, so are all parts around some piece, so the first part that
        is not ends the search for this piece.
        """
        hit = None
        for low, high in self.around(piece):
            if (low, high) not in self.parts:
                part = self.text[self.cuts[low]:self.cuts[high]]
                self.parts[low, high] = part, masks_of(part)
            part, masks = self.parts[low, high]
            errors = high - low - 1
            left = max(start - (self.cuts[piece] - self.cuts[low]) - errors, 0)
            right = start + self.cuts[high] - self.cuts[piece] + errors
            hit = nearest(part, text[left:right], errors, masks)
            if hit is None:
                return None
            hit = hit[0], left + hit[1]
        return hit


class Finder:
    """Looks up a block of items; ships the items to tasks and builds its automaton there."""

    def __init__(self, texts: list[tuple[int, str]], rate: float, min_length: int):
        self.texts, self.rate, self.min_length = texts, rate, min_length
        self.items = [Item(i, t, 0, True) if len(t) < min_length else Item(i, t, int(len(t) * rate)) for i, t in texts if t]
        places = defaultdict(list)
        for item in self.items:
            for n, (a, b) in enumerate(zip(item.cuts, item.cuts[1:])):
                places[item.text[a:b]].append((item, n))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, (len(piece), where))
        self.automaton.make_automaton()

    def __reduce__(self):
        return Finder, (self.texts, self.rate, self.min_length)

    def find(self, text: str | None) -> list[tuple[int, int, int]]:
        """(item_id, distance, number of the word where it ends) of each item found in a whole text."""
        if not self.items:
            return []
        text, found = plain(text), {}
        for end, (length, where) in self.automaton.iter(text):
            for item, piece in where:
                known = found.get(item)
                if known and (known[0] == 0 or end < known[1]):
                    continue
                if item.short and not parted(text, end + 1 - length, end + 1):
                    continue
                hit = item.verify(text, piece, end + 1 - length)
                if hit and (not known or hit[0] < known[0]):
                    found[item] = hit
        return [(item.item_id, distance, text.count(" ", 0, end)) for item, (distance, end) in found.items()]


def finders(benchmark: DataFrame, rate: float, min_length: int) -> Iterator[Finder]:
    """Finders for blocks of the benchmark of about ``BLOCK_BYTES`` each, so any size can be searched for."""
    items = benchmark.where("text is not null").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield Finder([(r.item_id, plain(r.text)) for r in own.collect()], rate, min_length)


def contaminations(docs: DataFrame, benchmark: DataFrame, rate: float = 0.08, min_length: int = 40) -> DataFrame:
    """(doc_id, item_id, distance, last_word) for each document and benchmark item that it contains.

    Case, punctuation and white space don't count.  An item may differ in up to
    ``rate`` of its bytes.  Items under ``min_length`` bytes must stand there
    unchanged, as whole words.  Null and empty texts contain nothing; repeated
    rows are reported each.
    """
    schema = "doc_id long, item_id long, distance int, last_word int"
    result = docs.sparkSession.createDataFrame([], schema)
    for finder in finders(benchmark, rate, min_length):
        sent = docs.sparkSession.sparkContext.broadcast(finder)

        def run(batches: Iterable[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc_id.as_py(), *hit) for doc_id, text in zip(batch.column("doc_id"), batch.column("text"))
                        for hit in sent.value.find(text.as_py())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], kind) for i, kind in
                     enumerate((pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
                    names=["doc_id", "item_id", "distance", "last_word"])

        result = result.union(docs.select("doc_id", "text").mapInArrow(run, schema))
    return result


def uncontaminated(docs: DataFrame, benchmark: DataFrame, rate: float = 0.08, min_length: int = 40) -> DataFrame:
    """Those rows of ``docs`` that contain no benchmark item, by the rules of :func:`contaminations`."""
    for finder in finders(benchmark, rate, min_length):
        sent = docs.sparkSession.sparkContext.broadcast(finder)

        def run(batches: Iterable[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not sent.value.find(t.as_py()) for t in batch.column("text")], pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return contaminations(spark.read.parquet(f"{source_dir}/documents.parquet"),
                          spark.read.parquet(f"{source_dir}/benchmark.parquet"))
