"""Helpers shared by the jobs: locating raw collections and cleaned views of them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from docmarts.sources.collections import read_collection


def raw_path(source_dir: str, name: str) -> str:
    """Path of a raw collection export ``<name>.parquet`` inside ``source_dir``."""
    return os.path.join(source_dir, f"{name}.parquet")


def raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """All raw documents of a collection, declared types applied."""
    return read_collection(spark, raw_path(source_dir, name), name)


def staged_rows(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The rows a staging load of ``name`` would write, as a lazy plan (nothing written)."""
    from docmarts.plans.staging import SPECS, transform
    return transform(raw(spark, source_dir, name), SPECS[name])
