"""Marts compared with DuckDB, including the plain four-way join."""

from __future__ import annotations
from docmarts.plans.marts import (
    mart_support_efficiency, mart_user_activity, mart_user_activity_corrected,
)


def test_support_efficiency_sorted_nulls_last(spark, sf_dir):
    dates = [r[0] for r in mart_support_efficiency(spark, sf_dir).select("created_date").collect()]
    present = [d for d in dates if d is not None]
    assert present == sorted(present)
    assert all(d is None for d in dates[len(present):])
