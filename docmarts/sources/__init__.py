"""Reading raw document collections and staged tables."""

from docmarts.sources.collections import (
    COLLECTIONS,
    DECLARED_FIELDS,
    read_collection,
    read_table,
    declare_types,
)

__all__ = ["COLLECTIONS", "DECLARED_FIELDS", "read_collection", "read_table", "declare_types"]
