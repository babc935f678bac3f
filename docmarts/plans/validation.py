"""Load event documents while diverting invalid ones to a quarantine table.

Each raw row (repeats included) is checked in order: 'bad_timestamp' when the
time text is non-empty and not ISO 8601, then 'bad_details' when the details
text is non-empty and not a JSON object.  Valid rows are staged exactly as
the event-log load stages them; the load then cannot fail on bad time text.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmarts.functions.details import is_json_object
from docmarts.functions.times import bad_time_text

log = logging.getLogger(__name__)

QUARANTINE_COLUMNS = ["_id", "_seq", "event_id", "reason"]


def with_reason(events_raw: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed check, or null for a valid row."""
    details = F.col("details")
    bad_details = details.isNotNull() & (details != "") & ~is_json_object(details)
    return events_raw.withColumn(
        "reason",
        F.when(bad_time_text("timestamp"), F.lit("bad_timestamp"))
        .when(bad_details, F.lit("bad_details")))


def load_with_quarantine(spark: SparkSession, raw_path: str, table_path: str, quarantine_path: str):
    """Stage valid event documents and write invalid ones to the quarantine table.

    Returns (quarantined rows read back, staging result).
    """
    from docmarts.plans.staging import SPECS, replicate
    from docmarts.sinks.tables import replace_table
    from docmarts.sources.collections import read_collection, read_table
    checked = with_reason(read_collection(spark, raw_path, "event_logs"))
    replace_table(checked.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS), quarantine_path)
    quarantined = read_table(spark, quarantine_path)
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    result = replicate(spark, raw_path, table_path, SPECS["event_logs"], raw=valid)
    log.info("event load: %d valid rows staged as %d events, %d rows quarantined",
             result.extracted, result.loaded, quarantined.count())
    return quarantined, result


def validate_and_quarantine_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job: load the event log with quarantine; returns the quarantined rows."""
    from docmarts.plans.common import raw_path
    from docmarts.session import run_dir
    base = run_dir(spark, "validated_events")
    quarantined, _ = load_with_quarantine(spark, raw_path(source_dir, "event_logs"),
                                          f"{base}/staged/event_logs", f"{base}/quarantine/event_logs")
    return quarantined
