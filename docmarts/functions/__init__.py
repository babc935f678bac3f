"""Column functions: built-in Spark expressions only, so they stay in codegen."""

from docmarts.functions.times import (
    ISO_8601_PATTERN,
    bad_time_text,
    parse_utc,
    parse_utc_strict,
    parse_utc_date,
    format_day_first,
    format_month,
    minutes_between_micros,
    micros_between,
)
from docmarts.functions.numbers import (
    round_half_up,
    ratio_half_up,
    minutes_half_up,
    exact_decimal,
)
from docmarts.functions.text import (
    array_to_text,
    normalize_term,
    normalize_label,
    with_term,
)
from docmarts.functions.details import parse_details, is_json_object

__all__ = [
    "ISO_8601_PATTERN", "bad_time_text", "parse_utc", "parse_utc_strict", "parse_utc_date",
    "format_day_first", "format_month", "minutes_between_micros", "micros_between",
    "round_half_up", "ratio_half_up", "minutes_half_up", "exact_decimal",
    "array_to_text", "normalize_term", "normalize_label", "with_term",
    "parse_details", "is_json_object",
]
