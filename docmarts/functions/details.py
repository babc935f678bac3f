"""Typed view of an event's JSON ``details`` text.

One parse per row with the full schema.  Spark nulls every field of a record
when one field has the wrong type, so rows whose fast parse came back empty
although they hold known keys are parsed again field by field; ``CASE WHEN``
evaluates that branch only for those rare rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys read from details and their types.
DETAILS_FIELDS = [
    ("product_id", "bigint"),
    ("qty", "bigint"),
    ("amount", "double"),
    ("currency", "string"),
    ("page", "string"),
    ("query", "string"),
    ("retry", "boolean"),
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _read_as(kind: str) -> str:
    """JSON text readers turn any value into a string, so string fields keep their JSON type first."""
    return "variant" if kind == "string" else kind


def _typed(value: Column, kind: str) -> Column:
    if kind != "string":
        return value
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def is_json_object(c) -> Column:
    """True when the whole text is one valid JSON object; false for other text, null for null.

    JSON readers stop after the first value.  Within a list, alone and with one
    more element, text that goes on after its object gives other lengths.
    """
    c = _col(c)
    length = lambda end: F.json_array_length(F.concat(F.lit("["), c, F.lit(end)))
    whole = F.json_object_keys(c).isNotNull() & (length("]") == 1) & (length(",0]") == 2)
    return F.when(c.isNotNull(), F.coalesce(whole, F.lit(False)))


def parse_details(c) -> Column:
    """Struct of the typed details fields; each is null when missing or of another type.

    Null, '' or text that is not a JSON object gives a struct of nulls.
    """
    c = _col(c)
    strict = {"allowNonNumericNumbers": "false"}
    fast = F.from_json(c, ", ".join(f"{n} {_read_as(t)}" for n, t in DETAILS_FIELDS), strict)
    keys = F.json_object_keys(c)
    known = F.array(*[F.lit(n) for n, _ in DETAILS_FIELDS])
    all_null = F.lit(True)
    for n, _ in DETAILS_FIELDS:
        all_null = all_null & fast[n].isNull()
    needs_slow = keys.isNotNull() & all_null & F.arrays_overlap(keys, known)
    slow = F.struct(*[_typed(F.from_json(c, f"{n} {_read_as(t)}", strict)[n], t).alias(n) for n, t in DETAILS_FIELDS])
    empty = F.struct(*[F.lit(None).cast(t).alias(n) for n, t in DETAILS_FIELDS])
    return (
        F.when(~F.coalesce(is_json_object(c), F.lit(False)), empty)
        .when(needs_slow, slow)
        .otherwise(F.struct(*[_typed(fast[n], t).alias(n) for n, t in DETAILS_FIELDS]))
    )
