"""Similarity join of documents on the Jaccard similarity of their word n-grams.

A size-aware join after Deng, Tao and Li, "Overlap Set Similarity Joins with
Theoretical Guarantees" (SIGMOD 2018).  Two sets of n and m shingles link when
they share at least c(n, m) of them.

* Light sets (few shingles) list all their subsets of size c(n, m) for every
  possible partner size; two light sets link exactly when they share such a
  subset.
* Heavy sets enter inverted lists, one per shingle.  A set enters only the
  lists of its first shingles in a common order, frequent ones last; two
  linked sets must then meet, and in a least number of lists.
* The boundary between light and heavy is the largest size at which listing
  subsets costs no more than reading the lists, from measured counts.

Only connectivity is asked for, so pairs inside a group of near copies are not
all compared.  First every list links its members to one of them; then only
members that are still in another component than most of their list are
compared with the rest.  No possible link between two components is skipped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmarts.llm.text_arrays import flat_bytes, mix, shingle_sets, slices, word_hashes
from docmarts.operators.graphs import connected_components
from docmarts.session import saved

ORDER_BITS = 22
COUNTED = 2_000_000
REMEMBERED = 500_000
MARK_BITS = 28


def overlap(n, m, percent: int):
    """Fewest common members of sets of n and m members at this similarity; numbers or SQL text."""
    if isinstance(n, str):
        return f"ceil({percent} * ({n} + {m}) / {100 + percent}D - 1e-9)"
    return -(-percent * (n + m) // (100 + percent))


def prefix(n: int, percent: int) -> int:
    """Of how many first shingles a set must share one with any linked set."""
    return n - -(-percent * n // 100) + 1


@cache
def subset_sizes(n: int, percent: int) -> tuple[int, ...]:
    return tuple(sorted({overlap(n, m, percent) for m in range(-(-percent * n // 100), 100 * n // percent + 1)}))


def boundary(mean_list: float, percent: int) -> int:
    """Largest size up to which all subsets are fewer than the list entries they save reading."""
    n = 1
    while sum(comb(n + 1, c) for c in subset_sizes(n + 1, percent)) <= prefix(n + 1, percent) * (1 + mean_list):
        n += 1
    return n


@cache
def _choices(n: int, c: int) -> np.ndarray:
    return np.array(list(combinations(range(n), c)))


def subset_keys(members: np.ndarray, c: int) -> np.ndarray:
    """One hash for each subset of ``c`` members."""
    return mix(mix(members)[_choices(len(members), c)].sum(axis=1, dtype=np.uint64) + np.uint64(c))


def _set_id(members: np.ndarray) -> int:
    """A signed 64-bit id of a set; equal sets get equal ids."""
    total = mix(members ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64) + np.uint64(len(members))
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def _sets(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    data, offsets = flat_bytes(batch.column("text"))
    return shingle_sets(*word_hashes(data, offsets), width)


def profile(docs: DataFrame, width: int) -> DataFrame:
    """Rows (row_key, doc_id, set_id, size) of documents, and (bucket, seen) of shingles met often.

    ``seen`` counts, for shingles found in two different sets of some stretch
    of the input, the sets holding them.  It only serves to order shingles.
    """
    schema = "row_key long, doc_id long, set_id long, size long, bucket int, seen long"

    def often(sets: dict[int, np.ndarray]) -> pa.RecordBatch:
        shingles, seen = np.unique(np.concatenate([*sets.values()]), return_counts=True)
        buckets = (shingles[seen > 1] >> np.uint64(64 - ORDER_BITS)).astype(np.int32)
        none = pa.nulls(len(buckets), pa.int64())
        return pa.RecordBatch.from_arrays(
            [none, none, none, none, pa.array(buckets), pa.array(seen[seen > 1].astype(np.int64))],
            names=["row_key", "doc_id", "set_id", "size", "bucket", "seen"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = {}, 0
        for batch in slices(batches):
            sets = list(_sets(batch, width))
            ids = [_set_id(s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key"), batch.column("doc_id"), pa.array(ids, pa.int64()),
                 pa.array([len(s) for s in sets], pa.int64()), pa.nulls(len(sets), pa.int32()),
                 pa.nulls(len(sets), pa.int64())],
                names=["row_key", "doc_id", "set_id", "size", "bucket", "seen"])
            for set_id, members in zip(ids, sets):
                if set_id not in held:
                    held[set_id] = members
                    count += len(members)
            if count > COUNTED:
                yield often(held)
                held, count = {}, 0
        if held:
            yield often(held)

    return docs.mapInArrow(run, schema)


def list_entries(docs: DataFrame, ranks: np.ndarray, light: int, width: int, percent: int) -> DataFrame:
    """Rows (key, set_id, size, rest): subsets of light sets, first shingles of the others.

    ``rest`` is how many shingles of the set come from this one on, or minus
    the size of a subset.  ``ranks`` orders shingles by the top bits of their
    hash.  A set that repeats within a task enters once.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[int] = set()
        for batch in slices(batches):
            keys, ids, sizes, rests = [], [], [], []

            def enter(found: np.ndarray, rest: np.ndarray) -> None:
                keys.append(found)
                rests.append(rest)
                ids.append(np.full(len(found), set_id, np.int64))
                sizes.append(np.full(len(found), n, np.int32))

            for members in _sets(batch, width):
                n, set_id = len(members), _set_id(members)
                if not n or set_id in known:
                    continue
                if len(known) >= REMEMBERED:
                    known.clear()
                known.add(set_id)
                if n <= light:
                    for c in subset_sizes(n, percent):
                        found = subset_keys(members, c)
                        enter(found, np.full(len(found), -c, np.int32))
                if 100 * n // percent > light:
                    rank = ranks[members >> np.uint64(64 - ORDER_BITS)]
                    first = np.argsort(rank, kind="stable")[:prefix(n, percent)]
                    enter(members[first], n - np.arange(len(first), dtype=np.int32))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(ids)),
                     pa.array(np.concatenate(sizes)), pa.array(np.concatenate(rests))],
                    names=["key", "set_id", "size", "rest"])

    return docs.mapInArrow(run, "key long, set_id long, size int, rest int")


def _marks(keys: DataFrame) -> np.ndarray:
    """A bitmap in which every ``row_key`` of ``keys`` has its bit set, at most 2**MARK_BITS bits.

    It has 16 bits or more for each key while it is below that size; when it
    is full, it marks more of the other keys, but never misses one of these.
    """
    size = min(1 << max(16 * keys.count(), 1 << 15).bit_length(), 1 << MARK_BITS)
    bit = F.col("row_key").bitwiseAND(size - 1) + 1
    found = keys.groupBy(F.bitmap_bucket_number(bit).alias("part")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).toPandas()
    marks = np.zeros((size >> 15, 1 << 12), np.uint8)
    for part, bits in zip(found.part, found.bits):
        marks[part - 1] = np.frombuffer(bits, np.uint8)
    return marks.reshape(-1)


def _marked(batch: pa.RecordBatch, marks: np.ndarray) -> pa.RecordBatch:
    bits = batch.column("row_key").to_numpy() & (8 * len(marks) - 1)
    return batch.filter(pa.array((marks[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)))


def _verified(docs: DataFrame, rows: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose full sets are similar enough.

    One document for each set in the pairs is marked in a bitmap, so that no
    other text leaves the task that reads it.
    """
    wanted = saved(pairs.select(F.col("a").alias("set_id")).distinct()
                   .union(pairs.select("b").distinct()).distinct(), "join-wanted")
    marks = _marks(saved(rows.join(wanted, "set_id").groupBy("set_id").agg(F.min("row_key").alias("row_key"))
                         .select("row_key"), "join-holders"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[int] = set()
        for batch in slices(_marked(batch, marks) for batch in batches):
            found = {i: s for s in _sets(batch, width) if (i := _set_id(s)) not in known}
            if len(known) >= REMEMBERED:
                known.clear()
            known.update(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.int64()), pa.array([s.view(np.int64) for s in found.values()], pa.list_(pa.int64()))],
                names=["set_id", "members"])

    held = docs.mapInArrow(run, "set_id long, members array<long>").join(wanted, "set_id", "left_semi")
    held = saved(held.dropDuplicates(["set_id"]), "join-sets")
    side = lambda end: held.select(F.col("set_id").alias(end), F.col("members").alias(f"{end}_members"))
    common = F.size(F.array_intersect("a_members", "b_members"))
    either = F.size("a_members") + F.size("b_members") - common
    return saved(pairs.join(side("a"), "a").join(side("b"), "b").where(100 * common >= percent * either)
                 .select("a", "b"), "join-links")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text"))


def _grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Rows (row_key, doc_id, size, component) of keyed documents; component is null for those without words."""
    found = saved(profile(docs, width), "join-profile")
    rows = found.where("bucket is null").select("row_key", "doc_id", "set_id", "size")
    often = found.where("bucket is not null").groupBy("bucket").agg(F.sum("seen").alias("seen"))
    counts = often.toPandas()  # at most 2**ORDER_BITS rows
    ranks = np.zeros(1 << ORDER_BITS, np.uint8)
    ranks[counts.bucket] = np.minimum(8 * np.log2(counts.seen.astype(float)), 255).astype(np.uint8)
    shingles = rows.agg(F.sum("size")).first()[0] or 0
    light = boundary(float((counts.seen.astype(float) ** 2).sum()) / max(shingles, 1), percent)

    entries = list_entries(docs.select("text"), ranks, light, width, percent)
    in_list = Window.partitionBy("key")
    # Of the lists, only those of several sets matter; ``shared`` is how many of them a set is in,
    # ``turn`` the place of this one among them in the common order of shingles.
    own = Window.partitionBy("set_id", F.col("rest") > 0)
    lists = saved(entries.withColumn("least", F.min("set_id").over(in_list))
                  .withColumn("last", F.max("set_id").over(in_list))
                  .where("least <> last").drop("least", "last")
                  .repartition("set_id").dropDuplicates(["set_id", "key"])
                  .withColumn("shared", F.count("*").over(own))
                  .withColumn("turn", F.row_number().over(own.orderBy(F.desc("rest")))), "join-lists")

    # The set in most lists leads each list it is in: near copies have shingles of their own, their original has none.
    leaders = saved(lists.groupBy("key").agg(F.max(F.struct("shared", "set_id")).alias("leader"))
                    .select("key", F.col("leader.set_id").alias("pivot")), "join-leaders")
    # Of the leaders of its lists, each set is compared with the one it meets most and with the least one.
    to_pivot = lists.join(leaders, "key").where("set_id <> pivot") \
        .groupBy(F.col("set_id").alias("a"), F.col("pivot").alias("b")) \
        .agg(F.count("*").alias("met"), F.first("size").alias("size"), F.min("rest").alias("rest")) \
        .where(f"rest < 0 or met >= size * {(100 - percent) / 400}") \
        .groupBy("a").agg(F.max_by("b", "met").alias("most"), F.min("b").alias("least")) \
        .select("a", F.explode(F.array_distinct(F.array("most", "least"))).alias("b"))
    links = _verified(docs, rows, saved(to_pivot, "join-pairs"), width, percent)
    parts = saved(connected_components(links), "join-parts")

    merged = parts.select(F.col("node").alias("set_id"), F.col("component").alias("part"))
    members = saved(lists.join(merged, "set_id", "left")
                    .withColumn("part", F.coalesce("part", "set_id")), "join-members")
    main = saved(members.groupBy("key", "part").count().groupBy("key")
                 .agg(F.max_by("part", F.struct("count", "part")).alias("main"), F.count("*").alias("parts"))
                 .where("parts > 1").select("key", "main"), "join-main")
    stray = saved(members.join(main, "key").where("part <> main"), "join-stray")
    need = overlap("l.size", "r.size", percent)
    # Linked sets meet in at least so many lists of first shingles.
    least = f"{need} - ceil({percent} * greatest(l.size, r.size) / 100D - 1e-9) + 1"
    # All that they have in common comes from the first of these lists on, so it leaves enough in both sets.
    pairs = stray.alias("l").join(members.alias("r"), F.expr(
        "l.key = r.key and l.part <> r.part and (r.part = l.main or l.set_id < r.set_id)"
        f" and {percent} * greatest(l.size, r.size) <= 100 * least(l.size, r.size)"
        f" and if(l.rest < 0 or r.rest < 0, l.rest = r.rest and -l.rest >= {need},"
        f" least(l.rest, r.rest) >= {need} and least(l.shared - l.turn, r.shared - r.turn) + 1 >= {least})")) \
        .groupBy(F.least("l.set_id", "r.set_id").alias("a"), F.greatest("l.set_id", "r.set_id").alias("b")) \
        .agg(F.min("l.rest").alias("subset"), F.first(F.expr(least)).alias("least"))
    in_lists = saved(lists.where("rest > 0").groupBy("set_id").agg(F.collect_list("key").alias("keys")), "join-keys")
    keys = lambda end: in_lists.select(F.col("set_id").alias(end), F.col("keys").alias(f"{end}_keys"))
    pairs = saved(pairs, "join-candidates").join(keys("a"), "a", "left").join(keys("b"), "b", "left") \
        .withColumn("met", F.size(F.array_intersect("a_keys", "b_keys"))).where("subset < 0 or met >= least")
    pairs = saved(pairs.select("a", "b", "met"), "join-rest-pairs")
    # Best partners first: whenever two components merge, no other pair between them needs a look at its sets.
    for full in (False, True):
        chosen = pairs if full else saved(
            pairs.groupBy("a").agg(F.max_by("b", "met").alias("b"))
            .union(pairs.groupBy("b").agg(F.max_by("a", "met").alias("a")).select("a", "b")).distinct(), "join-best-pairs")
        if chosen.isEmpty():
            break
        links = links.union(_verified(docs, rows, chosen.select("a", "b"), width, percent))
        parts = saved(connected_components(links), "join-parts")
        part = lambda end: parts.select(F.col("node").alias(end), F.col("component").alias(f"{end}_part"))
        if not full:
            pairs = saved(pairs.join(chosen, ["a", "b"], "left_anti").join(part("a"), "a", "left").join(part("b"), "b", "left")
                          .where("coalesce(a_part, a) <> coalesce(b_part, b)").select("a", "b", "met"), "join-last-pairs")

    parts = parts.select(F.col("node").alias("set_id"), "component")
    return saved(rows.join(parts, "set_id", "left").select(
        "row_key", "doc_id", "size", F.when(F.col("size") > 0, F.coalesce("component", "set_id")).alias("component")),
        "join-groups")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by the Jaccard similarity of their word n-grams.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words
    stand between ASCII white space, A-Z folded.  Sets of distinct n-grams of
    ``width`` words link when 100 * common >= ``percent`` * all.  Fewer words
    count as one n-gram; a null, empty or blank text has none and links with
    nothing.  Returns one row per input row: doc_id, n_shingles and
    component_id, the least doc_id reachable by links (nulls last).  Rows that
    repeat a doc_id are documents of their own.  Sets are told apart by 64-bit
    hashes.
    """
    rows = _grouped(_keyed(docs), width, percent)
    least = saved(rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id")),
                  "join-least")
    return rows.join(least, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def without_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component of :func:`similar_documents`, the one with the least doc_id.

    Documents without words stay.  Rows that repeat both doc_id and text count
    as one document, so one of them stays.
    """
    rows = _grouped(_keyed(docs), width, percent).where("component is not null")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = saved(rows.groupBy("component").agg(F.min(order).alias("kept")), "join-kept")
    gone = saved(rows.join(kept, "component").where("row_key <> kept.row_key")
                 .select(F.col("row_key").alias("__row_key")).distinct(), "join-gone")
    same = Window.partitionBy("__row_key").orderBy("__row_key")
    return docs.withColumn("__row_key", F.xxhash64("doc_id", "text")).join(gone, "__row_key", "left_anti") \
        .withColumn("__copy", F.row_number().over(same)).where("__copy = 1").select(*(F.col(f"`{c}`") for c in docs.columns))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: five-word shingles, similarity 0.8."""
    return similar_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
