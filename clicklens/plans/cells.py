"""Versioned-cell jobs over an exported cell table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import cells as ops
from clicklens.sources import read_lines, read_table, work_dir


def stored_cells(spark: SparkSession, root: str) -> DataFrame:
    """The cell table as stored: one row per version (same-version rows keep
    the greatest value)."""
    return ops.collapse_versions(read_table(spark, root, "cell_versions"))


# Versions as stored, and the newest version of each cell.
STORED_CELLS_SQL = """
SELECT row_key, family, qualifier, ts, max(value) AS value FROM cell_versions GROUP BY row_key, family, qualifier, ts
"""

CELLS_SCAN_LATEST_SQL = """
SELECT row_key, family, qualifier, value, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn
    FROM cell_versions
) WHERE rn = 1
"""

CELLS_EXPORT_JOB_SQL = f"""
SELECT row_key || chr(9) || family || chr(9) || qualifier || chr(9) || value || chr(9) || CAST(ts AS VARCHAR) AS line
FROM ({CELLS_SCAN_LATEST_SQL})
"""

CELLS_DROP_FAMILY_SQL = f"SELECT * FROM ({STORED_CELLS_SQL}) WHERE family <> 'tags'"

CELLS_DELETE_COLUMN_SQL = f"""
WITH s AS ({STORED_CELLS_SQL}),
newest AS (
    SELECT row_key, family, qualifier, max(ts) AS ts FROM s
    WHERE family = 'info' AND qualifier = 'email' GROUP BY ALL
)
SELECT * FROM s WHERE NOT EXISTS (
    SELECT 1 FROM newest n WHERE n.row_key = s.row_key AND n.family = s.family
      AND n.qualifier = s.qualifier AND n.ts = s.ts)
"""


def cells_scan_latest(spark: SparkSession, root: str) -> DataFrame:
    return ops.scan_latest(read_table(spark, root, "cell_versions"))


def cells_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Every visible cell written as one tab-separated line to a new folder;
    returns the lines read back."""
    out = work_dir(spark, "cells_export")
    ops.export_cells(read_table(spark, root, "cell_versions"), out)
    return read_lines(spark, out)


def cells_drop_family(spark: SparkSession, root: str) -> DataFrame:
    """The cell table without family 'tags', written to a new location."""
    out = work_dir(spark, "cells_drop_family")
    ops.write_cells(ops.cells_drop_family(stored_cells(spark, root), ["tags"]), out)
    return spark.read.parquet(out).select(*ops.COLUMNS)


def cells_delete_column(spark: SparkSession, root: str) -> DataFrame:
    """Delete the newest version of every info:email cell, written to a new
    location."""
    cells = stored_cells(spark, root)
    named = cells.where((F.col("family") == "info") & (F.col("qualifier") == "email")).select(*ops.CELL)
    out = work_dir(spark, "cells_delete_column")
    ops.write_cells(ops.cells_delete_column(cells, named, all_versions=False), out)
    return spark.read.parquet(out).select(*ops.COLUMNS)
