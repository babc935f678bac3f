"""Audit of how the sources of a language differ in their use of words.

Each task folds whole documents into stripes: for a term of a language, the
number of documents that have it and its occurrences in each source.  A full
task sends its stripes on and starts anew; equal terms meet in a shuffle, where
their stripes are added up.  Divergences come straight from the merged stripes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmarts.llm.text_arrays import flat_bytes, slices, word_runs
from docmarts.session import saved

#: Letters A to Z and all non-ASCII bytes make up terms.
TERM_BYTES = np.array([b > 127 or chr(b).isalpha() for b in range(256)]).astype(np.uint8)
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
STRIPE = "lang string, term string, documents long, sources array<string>, counts array<long>"
#: Cells (term and source) that a task holds before it sends its stripes on, and that one part of the audit takes.
HELD_CELLS = 1_000_000


def cells_of(batch: pa.RecordBatch) -> pa.Table:
    """Documents and occurrences of each term in each language and source of ``batch``."""
    data, offsets = flat_bytes(batch.column("text"))
    starts, ends = word_runs(data, offsets, TERM_BYTES)
    letters = LOWER[data[TERM_BYTES[data] > 0]]
    cuts = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    terms = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(cuts), pa.py_buffer(letters)])
    terms = terms.dictionary_encode()
    size = max(len(terms.dictionary), 1)
    doc = np.repeat(np.arange(batch.num_rows), np.diff(np.searchsorted(starts, offsets)))
    found, counts = np.unique(doc * size + terms.indices.to_numpy(), return_counts=True)
    langs, sources = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
    group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
    cells, own = np.unique(group[found // size] * size + found % size, return_inverse=True)
    group, term = np.divmod(cells, size)
    lang, source = np.divmod(group, max(len(sources.dictionary), 1))
    return pa.table({
        "lang": langs.dictionary.take(pa.array(lang)), "term": terms.dictionary.take(pa.array(term)).cast(pa.string()),
        "source": sources.dictionary.take(pa.array(source)), "documents": np.bincount(own, minlength=len(cells)),
        "count": np.bincount(own, counts, len(cells)).astype(np.int64)})


def added_up(tables: list[pa.Table]) -> pa.Table:
    """One row for each cell, with its documents and occurrences in all of ``tables``."""
    cells = pa.concat_tables(tables).combine_chunks()
    cells = cells.group_by(["lang", "term", "source"], use_threads=False).aggregate([("documents", "sum"), ("count", "sum")])
    return cells.rename_columns(["lang", "term", "source", "documents", "count"])


def packed(cells: pa.Table) -> pa.Table:
    """Cells as stripes, one for each language and term."""
    stripes = cells.group_by(["lang", "term"], use_threads=False) \
        .aggregate([("documents", "sum"), ("source", "list"), ("count", "list")])
    return stripes.rename_columns(["lang", "term", "documents", "sources", "counts"])


def unpacked(stripes: pa.RecordBatch) -> pa.Table:
    """Stripes as cells; the first cell of a stripe carries the documents of all."""
    own = pc.list_parent_indices(stripes.column("sources")).to_numpy()
    first = np.append(True, own[1:] != own[:-1])[:len(own)]
    return pa.table({
        "lang": stripes.column("lang").take(pa.array(own)), "term": stripes.column("term").take(pa.array(own)),
        "source": stripes.column("sources").flatten(),
        "documents": np.where(first, stripes.column("documents").to_numpy()[own], 0),
        "count": stripes.column("counts").flatten()})


def stripes_of(docs: DataFrame) -> DataFrame:
    """Stripes folded within each task; a term has one for each task that met it, or more from a full task."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in slices(batches, size=8 << 20):
            held.append(cells_of(batch))
            size += held[-1].num_rows
            if size > 2 * HELD_CELLS:
                held = [added_up(held)]
                size = held[0].num_rows
                if size > HELD_CELLS:
                    yield from packed(held[0]).to_batches(10_000)
                    held, size = [], 0
        if size:
            yield from packed(added_up(held)).to_batches(10_000)

    return docs.mapInArrow(run, STRIPE)


def merged(stripes: DataFrame, min_documents: int) -> DataFrame:
    """One stripe for each language and term that at least ``min_documents`` of the language's documents have."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            if not batch.num_rows:
                continue
            cells = added_up([*held, unpacked(batch)])
            # The last term may go on in the next batch.
            last = pc.and_(pc.equal(cells["lang"], batch.column("lang")[-1]), pc.equal(cells["term"], batch.column("term")[-1]))
            held = [cells.filter(last)]
            done = packed(cells.filter(pc.invert(last)))
            yield from done.filter(pc.greater_equal(done["documents"], min_documents)).to_batches()
        if held:
            done = packed(held[0])
            yield from done.filter(pc.greater_equal(done["documents"], min_documents)).to_batches()

    return stripes.repartition("lang", "term").sortWithinPartitions("lang", "term").mapInArrow(run, STRIPE)


def shares(counts: np.ndarray, totals: np.ndarray, kept: int) -> np.ndarray:
    """Smoothed share of each count in its total, in billionths and at least 1: 1 + floor(10**9 (count + 5) / (total + 5 kept)).

    Three digits at a time, so that counts up to 10**15 give exact results.
    """
    rest, whole = counts + 5, totals + 5 * kept
    share = np.zeros_like(rest)
    for _ in range(3):
        rest = rest * 1000
        share = share * 1000 + rest // whole
        rest = rest % whole
    return share + 1


def divergences(stripes: pa.Table, groups: pa.Table, top: int) -> pa.Table:
    """What some stripes of one language add to the audit.

    ``groups`` has all sources of the language with their ``total``
    occurrences, and ``kept``, the language's number of stripes.  The result
    holds the summed differences of each two sources, named in order, and for
    each source its ``top`` terms.
    """
    groups = groups.sort_by("source").combine_chunks()
    stripes = stripes.sort_by("term").combine_chunks()
    names, totals, kept = groups["source"].combine_chunks(), groups["total"].to_numpy(), groups["kept"][0].as_py()
    terms, lists = stripes["term"].combine_chunks(), stripes["sources"].combine_chunks()
    row = pc.list_parent_indices(lists).to_numpy().astype(np.int64)
    source = pc.index_in(lists.flatten(), names).to_numpy()
    counts = stripes["counts"].combine_chunks().flatten().to_numpy()
    share = shares(counts, totals[source], kept)
    absent = shares(np.zeros_like(totals), totals, max(kept, 1))
    sums = np.zeros((len(names), len(names)), np.int64)
    step = max(1, 2_000_000 // len(names))
    for start in range(0, len(terms), step):
        low, high = np.searchsorted(row, [start, start + step])
        table = np.repeat(absent[:, None], min(step, len(terms) - start), axis=1)
        table[source[low:high], row[low:high] - start] = share[low:high]
        for i in range(len(names) - 1):
            sums[i, i + 1:] += np.abs(table[i + 1:] - table[i]).sum(axis=1)
    one, other = np.triu_indices(len(names), 1)
    common = np.bincount(row, counts, len(terms)).astype(np.int64)
    more = share - shares(common, np.full(len(terms), totals.sum()), kept)[row] if len(row) else share
    order = np.lexsort((row, -more, source))
    order = order[more[order] > 0]
    ranks = np.arange(len(order)) - np.searchsorted(source[order], source[order])
    order = order[ranks < top]
    parts = [("pair", names.take(pa.array(one)), names.take(pa.array(other)), sums[one, other]),
             ("term", names.take(pa.array(source[order])), terms.take(pa.array(row[order])), more[order])]
    return pa.concat_tables([pa.table({
        "lang": pa.array([groups["lang"][0].as_py()] * len(value), pa.string()), "source": whose,
        "part": pa.array([part] * len(value), pa.string()), "item": item, "value": pa.array(value, pa.int64())})
        for part, whose, item, value in parts])


def divergence_audit(docs: DataFrame, min_documents: int = 30, top: int = 50) -> DataFrame:
    """How far the sources of each language lie apart, and which terms mark each source.

    Null text, lang and source count as ''.  Terms are runs of letters and
    non-ASCII characters, A to Z in lower case; a language keeps those that
    ``min_documents`` of its documents have.  Part ``pair`` ranks the other
    sources of the language by the sum of differences in the shares of all
    kept terms; part ``term`` ranks up to ``top`` terms that the source uses
    more than the language does.  A source without terms has a row for each
    other source; a language without kept terms has differences of 0; a lone
    source without marked terms has no row.  Other columns of ``docs`` are
    ignored.

    The sources of a language are held in each task: there is a row for each
    two of them, so their list is small beside the result.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    stripes = saved(merged(stripes_of(docs), min_documents), "divergence-stripes")
    parts = 1 + (stripes.agg(F.sum(F.size("sources"))).first()[0] or 0) // HELD_CELLS
    totals = stripes.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("cell")) \
        .groupBy("lang", F.col("cell.sources").alias("source")).agg(F.sum("cell.counts").alias("total"))
    kept = stripes.groupBy("lang").agg(F.count("*").alias("kept"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept, "lang", "left") \
        .na.fill(0, ["total", "kept"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    found = stripes.withColumn("part", F.pmod(F.xxhash64("term"), F.lit(parts)).cast("int")).groupBy("lang", "part") \
        .cogroup(groups.groupBy("lang", "part")) \
        .applyInArrow(lambda own, all_groups: divergences(own, all_groups, top),
                      "lang string, source string, part string, item string, value long")
    found = saved(found, "divergence-parts")
    pairs = found.where("part = 'pair'").groupBy("lang", "part", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.withColumn("ends", F.explode(F.array(F.struct("source", "item"), F.struct(
        F.col("item").alias("source"), F.col("source").alias("item"))))).select("lang", "ends.source", "part", "ends.item", "value")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = pairs.union(found.where("part = 'term'")).withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))


def source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit of all documents."""
    return divergence_audit(spark.read.parquet(f"{source_dir}/documents.parquet"))


#: The same audit stated term by term and source by source, for DuckDB.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
groups AS (SELECT DISTINCT lang, source FROM docs),
words AS (SELECT id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT id) >= 30),
counted AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
cells AS (
    SELECT lang, source, term, coalesce(n, 0) AS n FROM groups JOIN kept USING (lang)
    LEFT JOIN counted USING (lang, source, term)),
shares AS (
    SELECT *, 1 + (1000000000::HUGEINT * (n + 5)) // (sum(n) OVER g + 5 * count(*) OVER g) AS p
    FROM cells WINDOW g AS (PARTITION BY lang, source)),
common AS (
    SELECT lang, term, 1 + (1000000000::HUGEINT * (n + 5)) // (sum(n) OVER g + 5 * count(*) OVER g) AS q
    FROM (SELECT lang, term, sum(n) AS n FROM cells GROUP BY ALL) WINDOW g AS (PARTITION BY lang)),
found AS (
    SELECT g.lang, g.source, 'pair' AS part, o.source AS item, coalesce(d.value, 0) AS value
    FROM groups g JOIN groups o ON g.lang = o.lang AND g.source <> o.source
    LEFT JOIN (SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
               FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL) d
    ON d.lang = g.lang AND d.source = g.source AND d.item = o.source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares JOIN common USING (lang, term) WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
"""
