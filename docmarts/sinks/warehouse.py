"""Tables in layers, read by layer and name.

A layer is a database of the session's catalog.  Each version of a table has a
folder of its own below the warehouse's root, and the catalog tells which one
counts.  Replacing a table writes a new version first and then switches the
catalog over, so readers see either all old or all new rows, and a failed write
changes nothing.  The version before is kept for readers that still use it.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from docmarts.session import configure
from docmarts.sinks.tables import Layout, _fs, _writer, new_load_id

log = logging.getLogger(__name__)


class Warehouse:
    """The tables below ``root``.

    A table of the same layer and name that lies elsewhere does not belong to
    the warehouse.  Writing the name takes it over if Spark does not manage the
    other table's files, which stay where they are; otherwise it fails.
    """

    def __init__(self, spark: SparkSession, root: str):
        configure(spark)
        fs, path = _fs(spark, root)
        self.spark, self.root = spark, fs.makeQualified(path).toString()
        self._written: list[str] = []

    def _described(self, layer: str, name: str) -> dict[str, str]:
        if not self.spark.catalog.tableExists(f"{layer}.{name}"):
            return {}
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED `{layer}`.`{name}`").where("col_name in ('Location', 'Type')").collect()
        return {r.col_name: r.data_type for r in rows}

    def folder(self, layer: str, name: str) -> str | None:
        """The folder of the version that counts, or None if the warehouse has no such table."""
        where = self._described(layer, name).get("Location", "")
        return where if where.startswith(f"{self.root}/") else None

    def exists(self, layer: str, name: str) -> bool:
        return self.folder(layer, name) is not None

    def read(self, layer: str, name: str) -> DataFrame:
        """The rows of a table; the same as ``spark.table("layer.name")``."""
        if not self.exists(layer, name):
            raise ValueError(f"the warehouse has no table {layer}.{name}")
        return self.spark.table(f"{layer}.{name}")

    def replace(self, df: DataFrame, layer: str, name: str, layout: Layout | None = None) -> None:
        """Make ``df`` the rows of a table, and its columns the table's; all or nothing."""
        version = f"{self.root}/{layer}/{name}/{new_load_id()}"
        self._write(df, version, layout)
        before = self.folder(layer, name)
        self._point(df, layer, name, version)
        self.drop_former(layer, name, keep=before)

    def append(self, df: DataFrame, layer: str, name: str, load_id: str | None = None) -> None:
        """Add ``df`` to a table as one load; a retry with the same ``load_id`` adds it once.

        Creates the table if it is missing.  The columns must be the table's.
        """
        version = self.folder(layer, name)
        if version is not None and self._columns(self.read(layer, name)) != self._columns(df):
            raise ValueError(f"the columns of the load differ from those of {layer}.{name}")
        target = version or f"{self.root}/{layer}/{name}/{new_load_id()}"
        self._write(df, f"{target}/{load_id or new_load_id()}", None)
        if version is None:
            self._written.append(target)
            self._point(df, layer, name, target)
        else:
            self.spark.catalog.refreshTable(f"{layer}.{name}")

    def drop_former(self, layer: str, name: str, keep: str | None = None) -> list[str]:
        """Delete all versions but the one that counts and ``keep``.

        Only versions that this object wrote are deleted.  Returns the folders
        of the others, which whoever runs the warehouse may delete.
        """
        fs, parent = _fs(self.spark, f"{self.root}/{layer}/{name}")
        stay, left = {self.folder(layer, name), keep}, []
        for status in fs.listStatus(parent) if fs.exists(parent) else []:
            path = status.getPath().toString()
            if path in stay:
                continue
            if path in self._written:
                fs.delete(status.getPath(), True)
            else:
                left.append(path)
        return left

    @staticmethod
    def _columns(df: DataFrame) -> list[tuple[str, str]]:
        return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]

    def _write(self, df: DataFrame, folder: str, layout: Layout | None) -> None:
        """Write below a name of its own and rename, so that a half-written folder never counts."""
        fs, target = _fs(self.spark, folder)
        draft = f"{self.root}/drafts/{uuid.uuid4().hex}"
        draft_path = _fs(self.spark, draft)[1]
        try:
            _writer(df, layout, "parquet", "errorifexists").save(draft)
            if fs.exists(target):
                return  # the same load got through before its retry
            fs.mkdirs(target.getParent())
            if not fs.rename(draft_path, target):
                raise RuntimeError(f"could not move the new rows to {folder}")
            self._written.append(target.toString())
        finally:
            if fs.exists(draft_path):
                fs.delete(draft_path, True)

    def _point(self, df: DataFrame, layer: str, name: str, folder: str) -> None:
        """Let the catalog read the table from ``folder``."""
        table, before = f"`{layer}`.`{name}`", self._described(layer, name)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
        if before and self.exists(layer, name) and self._columns(self.read(layer, name)) == self._columns(df):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
            return
        if before:
            if before.get("Type") != "EXTERNAL":
                raise ValueError(f"{layer}.{name} exists already and is not a table of this warehouse")
            self.spark.sql(f"DROP TABLE {table}")  # from the catalog only: its files stay
        # Each load of an appended table has its own folder.
        self.spark.catalog.createTable(f"{layer}.{name}", folder, "parquet", df.schema, recursiveFileLookup="true")
