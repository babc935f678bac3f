"""Time text parsing, labels and durations.

Raw documents carry times as ISO 8601 text: a date, optionally a time with
fraction, optionally ``Z`` or an offset.  Zone-less text is UTC.  Parsed values
are ``timestamp_ntz`` holding the UTC wall clock, so they print the same
under any session zone once parsed (parsing itself needs the UTC session that
``docmarts.session.configure`` sets).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 calendar date, optional time (minutes, seconds, fraction), optional zone.
ISO_8601_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _blank(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def _instant(c: Column) -> Column:
    # try_cast honours a trailing Z or offset; the session zone (UTC) covers
    # zone-less text.  Converting to NTZ keeps the UTC wall clock.
    return c.try_cast("timestamp").cast("timestamp_ntz")


def bad_time_text(c) -> Column:
    """True for non-null, non-empty text that is not an ISO 8601 date or date-time."""
    c = _col(c)
    return (~_blank(c)) & (~c.rlike(ISO_8601_PATTERN) | _instant(c).isNull())


def parse_utc(c) -> Column:
    """ISO 8601 text to a UTC ``timestamp_ntz``; '' , null and bad text give null."""
    c = _col(c)
    return F.when(_blank(c) | bad_time_text(c), F.lit(None).cast("timestamp_ntz")).otherwise(_instant(c))


def parse_utc_strict(c, name: str) -> Column:
    """Like ``parse_utc`` but fails the job on text that is not ISO 8601.

    The error is raised while the plan runs, so a write that uses this column
    fails before it commits and leaves the previous table intact.
    """
    c = _col(c)
    return (
        F.when(_blank(c), F.lit(None).cast("timestamp_ntz"))
        .when(bad_time_text(c), F.raise_error(F.concat(
            F.lit(f"column {name}: not an ISO 8601 time: '"), c, F.lit("'"))).cast("timestamp_ntz"))
        .otherwise(_instant(c))
    )


def parse_utc_date(c) -> Column:
    """ISO 8601 date or date-time text to its UTC calendar date."""
    return F.to_date(parse_utc(c))


def format_month(ts) -> Column:
    """``yyyy-MM`` label of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")


def format_day_first(ts) -> Column:
    """``dd-MM-yyyy HH:mm`` label (24-hour clock, seconds dropped)."""
    return F.date_format(_col(ts), "dd-MM-yyyy HH:mm")


def micros_between(start, end) -> Column:
    """Signed microseconds from ``start`` to ``end``; null if either is null."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def minutes_between_micros(start, end) -> Column:
    """Signed fractional minutes as a double (for thresholds, not for rounding)."""
    return micros_between(start, end) / F.lit(60_000_000.0)
