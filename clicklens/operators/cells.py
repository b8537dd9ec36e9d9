"""Versioned sparse cells in long format.

A cell is (row_key, family, qualifier); a version adds ``ts``. Reads return
the newest version of each cell; changes take a table of requests and return
a new DataFrame, written to a new location by ``write_cells``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.sources.text import read_lines

CELL = ["row_key", "family", "qualifier"]
VERSION = CELL + ["ts"]
COLUMNS = ["row_key", "family", "qualifier", "ts", "value"]
LINE = r"(?s)^([^\t]*)\t([^\t]*)\t([^\t]*)\t(.*)\t(-?[0-9]+)\z"


def parse_cell_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """Five-field tab-separated lines; the value is everything between the
    qualifier and the trailing timestamp, so it may itself hold tabs."""
    def g(i: int):
        return F.regexp_extract(F.col(col), LINE, i)

    return lines.where(F.col(col).rlike(LINE)).select(
        g(1).alias("row_key"),
        g(2).alias("family"),
        g(3).alias("qualifier"),
        g(5).cast("bigint").alias("ts"),
        g(4).alias("value"),
    )


def collapse_versions(cells: DataFrame) -> DataFrame:
    """One row per version; lines naming the same version keep the greatest
    value."""
    return cells.groupBy(*VERSION).agg(F.max("value").alias("value")).select(*COLUMNS)


def scan_latest(cells: DataFrame) -> DataFrame:
    """Newest version of each cell (greatest ts, then greatest value), as one
    partial aggregate over a (ts, value) struct."""
    return (
        cells.groupBy(*CELL)
        .agg(F.max(F.struct("ts", "value")).alias("v"))
        .select(*CELL, "v.value", "v.ts")
    )


def cells_get(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Visible cells of the requested row keys (``keys`` has ``row_key``)."""
    return scan_latest(cells.join(keys.select("row_key").distinct(), "row_key", "left_semi"))


def cells_put(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Add versions; a put at an existing version replaces its value, and
    puts naming the same version keep the greatest value."""
    new = collapse_versions(puts.select(*COLUMNS))
    kept = cells.select(*COLUMNS).join(new.select(*VERSION), VERSION, "left_anti")
    return kept.unionByName(new)


def cells_delete_column(cells: DataFrame, coords: DataFrame, all_versions: bool = False) -> DataFrame:
    """Delete the newest version of the named cells (``coords`` has the cell
    columns), exposing the one before; ``all_versions`` deletes them all."""
    named = coords.select(*CELL).distinct()
    if all_versions:
        return cells.join(named, CELL, "left_anti").select(*COLUMNS)
    newest = cells.join(named, CELL, "left_semi").groupBy(*CELL).agg(F.max("ts").alias("ts"))
    return cells.join(newest, VERSION, "left_anti").select(*COLUMNS)


def cells_delete_row(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Delete every cell and version of the named row keys."""
    return cells.join(keys.select("row_key").distinct(), "row_key", "left_anti").select(*COLUMNS)


def cells_drop_family(cells: DataFrame, families: list[str]) -> DataFrame:
    """Remove all data of the named families (exact names)."""
    return cells.where(~F.col("family").isin(*families)).select(*COLUMNS)


def cell_lines(cells: DataFrame) -> DataFrame:
    """Visible cells as ``row_key TAB family TAB qualifier TAB value TAB ts``."""
    v = scan_latest(cells)
    return v.select(
        F.concat_ws("\t", "row_key", "family", "qualifier", "value", F.col("ts").cast("string")).alias("line")
    )


def export_cells(cells: DataFrame, path: str) -> None:
    """Write each visible cell as one tab-separated text line."""
    cell_lines(cells).write.mode("errorifexists").text(path)


def write_cells(cells: DataFrame, location: str) -> None:
    """Store a cell table at a new location (never in place), clustered by
    row key so a row's versions sit together."""
    cells.select(*COLUMNS).repartition("row_key").sortWithinPartitions(*VERSION).write.mode(
        "errorifexists"
    ).parquet(location)


def import_cells(spark, path: str, location: str, existing: DataFrame | None = None) -> DataFrame:
    """Bulk-load five-field tab-separated cell lines from the folder ``path``
    onto ``existing`` cells (an empty table when absent) and write the result
    to the new ``location``; returns the stored table."""
    loaded = collapse_versions(parse_cell_lines(read_lines(spark, path)))
    result = loaded if existing is None else cells_put(existing, loaded)
    write_cells(result, location)
    return spark.read.parquet(location).select(*COLUMNS)
