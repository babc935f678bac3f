"""Staging loads: raw collection -> clean typed table.

The seven loads share one shape, driven by a ``DatasetSpec``:

    drop _id -> unnest -> lists as text -> keep first per key -> drop incomplete
    -> fill null text -> parse times (fail on bad text) -> columns -> write

Step order matters and is fixed: dedup precedes the null drop (a key whose
first row is incomplete vanishes), the null drop precedes projection, dedup
precedes time parsing (two spellings of one date both survive), and the fill
precedes projection (a column absent from every document ends up null).

Each load is one lazy plan with a single shuffle, on the key, for the dedup.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmarts.functions.times import parse_utc_strict
from docmarts.operators.cleaning import (
    conform, dedup_first, drop_incomplete, explode_with_position, fill_blanks,
    flatten_struct, key_first, lists_to_text,
)
from docmarts.sinks.tables import append_new_keys, append_table, replace_table, table_exists
from docmarts.sources.collections import read_collection, read_table

POS = "__pos"


@dataclass(frozen=True)
class DatasetSpec:
    """How one collection is staged.

    ``columns``: a closed dataset's exact output columns (None keeps every
    field, key first).  ``explode``: (list column, element name) to unnest.
    ``drop_incomplete``: columns whose null drops the row (empty tuple: all).
    ``write``: 'replace' or 'append'.
    """

    name: str
    key: tuple[str, ...]
    list_text: tuple[str, ...] = ()
    explode: tuple[str, str] | None = None
    flatten: bool = False
    times: tuple[str, ...] = ()
    fill: bool = True
    drop_incomplete: tuple[str, ...] | None = None
    columns: tuple[tuple[str, str], ...] | None = None
    write: str = "replace"
    front: tuple[str, ...] = ()


SPECS: dict[str, DatasetSpec] = {
    "user_sessions": DatasetSpec(
        name="user_sessions", key=("session_id",), list_text=("pages_visited", "actions"),
        times=("start_time", "end_time")),
    "event_logs": DatasetSpec(
        name="event_logs", key=("event_id",), times=("timestamp",)),
    "search_queries": DatasetSpec(
        name="search_queries", key=("query_id",), list_text=("filters",), times=("timestamp",),
        columns=(("query_id", "bigint"), ("user_id", "bigint"), ("timestamp", "timestamp_ntz"),
                 ("query_text", "string"), ("filters", "string"), ("results_count", "bigint"))),
    "support_tickets": DatasetSpec(
        name="support_tickets", key=("ticket_id",), times=("created_at", "updated_at"),
        columns=(("ticket_id", "bigint"), ("user_id", "bigint"), ("issue_type", "string"),
                 ("status", "string"), ("created_at", "timestamp_ntz"),
                 ("updated_at", "timestamp_ntz"), ("messages", "array<string>"))),
    "moderation_queue": DatasetSpec(
        name="moderation_queue", key=("review_id",), list_text=("flags",), times=("submitted_at",)),
    "product_price_history": DatasetSpec(
        name="product_price_history", key=("product_id", "date"),
        explode=("price_changes", "price_change"), flatten=True, times=("date",), fill=False,
        drop_incomplete=("product_id", "date", "price", "currency", "current_price", "_seq"),
        columns=(("product_id", "bigint"), ("date", "timestamp_ntz"), ("price", "double"),
                 ("currency", "string"), ("current_price", "double")),
        write="append"),
    "user_recommendations": DatasetSpec(
        name="user_recommendations", key=("user_id", "recommended_product"),
        explode=("recommended_products", "recommended_product"), fill=False,
        drop_incomplete=()),
}


def first_rows(raw: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Unnested documents with lists as text, one row per key: the first in source order (``_seq``, then position)."""
    present = set(raw.columns)
    for col in spec.key + spec.times:
        if col not in present and not (spec.explode and col in ("date", spec.explode[1])):
            raise ValueError(f"{spec.name}: column '{col}' is absent from the documents")
    df = raw.drop("_id")
    order = ["_seq"]
    if spec.explode:
        src, alias = spec.explode
        if src not in present:
            raise ValueError(f"{spec.name}: column '{src}' is absent from the documents")
        df = explode_with_position(df, src, alias, POS)
        if spec.flatten:
            df = flatten_struct(df, alias)
        order.append(POS)
    if spec.list_text:
        df = lists_to_text(df, spec.list_text)
    return dedup_first(df, spec.key, order)


def finished(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """The steps after the dedup, each row on its own."""
    if spec.drop_incomplete is not None:
        cols = spec.drop_incomplete or [c for c in df.columns if c != POS]
        df = drop_incomplete(df, cols)
    if spec.fill:
        df = fill_blanks(df)
    if spec.times:
        df = df.withColumns({t: parse_utc_strict(t, f"{spec.name}.{t}") for t in spec.times})
    if POS in df.columns:
        df = df.drop(POS)
    if spec.columns is not None:
        return conform(df, spec.columns)
    return key_first(df, spec.key)


def transform(raw: DataFrame, spec: DatasetSpec) -> DataFrame:
    """The cleaning steps of one load, as a lazy plan over the raw documents."""
    return finished(first_rows(raw, spec), spec)


@dataclass
class LoadResult:
    """Outcome of one staging load."""

    dataset: str
    extracted: int
    transformed: int
    loaded: int
    table: DataFrame
    written: bool

    def audit_rows(self) -> list[tuple[str, str, int]]:
        return [(self.dataset, "extracted", self.extracted),
                (self.dataset, "transformed", self.transformed),
                (self.dataset, "loaded", self.loaded)]


def replicate(spark: SparkSession, raw_path: str, table_path: str, spec: DatasetSpec | str,
              fmt: str = "parquet", options: dict | None = None, skip_existing: bool = False,
              raw: DataFrame | None = None, load_id: str | None = None) -> LoadResult:
    """Run one staging load: read, clean, write; returns counts and the rows of this run.

    Empty input skips the write and keeps the previous table; an appending load
    then returns no rows.  A retry with the same ``load_id`` appends once.  Counts come
    from parquet metadata of the raw input and of the written rows, so they
    cost no extra pass over the data and are exact under task retries.
    """
    if isinstance(spec, str):
        spec = SPECS[spec]
    if raw is None:
        raw = read_collection(spark, raw_path, spec.name, fmt=fmt, options=options)
    extracted = raw.count()
    if extracted == 0:
        kept = spec.write != "append" and table_exists(spark, table_path)
        old = read_table(spark, table_path) if kept else None
        empty = transform(raw, spec)
        return LoadResult(spec.name, 0, 0, 0, old if old is not None else empty, False)
    cleaned = transform(raw, spec)
    if spec.write == "append":
        if skip_existing:
            folder = append_new_keys(cleaned, table_path, spec.key, load_id)
        else:
            folder = append_table(cleaned, table_path, load_id)
        rows = read_table(spark, folder) if table_exists(spark, folder) else cleaned.limit(0)
        loaded = rows.count()
        transformed = loaded if not skip_existing else cleaned.count()
        return LoadResult(spec.name, extracted, transformed, loaded, rows, True)
    replace_table(cleaned, table_path)
    table = read_table(spark, table_path)
    loaded = table.count()
    return LoadResult(spec.name, extracted, loaded, loaded, table, True)


def _load_job(spark: SparkSession, source_dir: str, name: str, staged_dir: str | None = None) -> DataFrame:
    from docmarts.plans.common import raw_path
    from docmarts.session import run_dir
    staged_dir = staged_dir or run_dir(spark, "staged")
    result = replicate(spark, raw_path(source_dir, name), f"{staged_dir}/{name}", name)
    return result.table


def replicate_user_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage sessions (one row per session id, lists as text) and return the staged table."""
    return _load_job(spark, source_dir, "user_sessions")


def replicate_event_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage event logs (one row per event id) and return the staged table."""
    return _load_job(spark, source_dir, "event_logs")


def replicate_search_queries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage search queries (one row per query id, fixed columns) and return the staged table."""
    return _load_job(spark, source_dir, "search_queries")


def replicate_support_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage support tickets (first document per ticket, fixed columns) and return the staged table."""
    return _load_job(spark, source_dir, "support_tickets")


def replicate_moderation_queue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage moderation reviews (one row per review, flags as text) and return the staged table."""
    return _load_job(spark, source_dir, "moderation_queue")


def replicate_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage price history (one row per product and change date) and return the rows appended."""
    return _load_job(spark, source_dir, "product_price_history")


def replicate_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage recommendations (one row per user and product) and return the staged table."""
    return _load_job(spark, source_dir, "user_recommendations")


def price_history_append_skip_existing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the price load twice with skip-existing on; the second run appends nothing.

    Returns the staged price table after both runs (without its load ids).
    """
    from docmarts.plans.common import raw_path
    from docmarts.session import run_dir
    from docmarts.sinks.tables import LOAD_ID
    table = f"{run_dir(spark, 'staged')}/product_price_history"
    for _ in range(2):
        replicate(spark, raw_path(source_dir, "product_price_history"), table,
                  "product_price_history", skip_existing=True)
    return read_table(spark, table).drop(LOAD_ID)
