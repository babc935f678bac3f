"""DataFrame operators: cleaning, unnesting and join/aggregate building blocks."""

from docmarts.operators.cleaning import (
    dedup_first,
    dedup_latest,
    distinct_documents,
    fill_blanks,
    drop_incomplete,
    conform,
    key_first,
    explode_with_position,
    flatten_struct,
    lists_to_text,
)

__all__ = [
    "dedup_first", "dedup_latest", "distinct_documents", "fill_blanks", "drop_incomplete",
    "conform", "key_first", "explode_with_position", "flatten_struct", "lists_to_text",
]
