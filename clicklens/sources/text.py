"""Text, delimited, JSON and date-partitioned readers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines (``line``) of a text file or of all files below a folder. Only
    line feeds end lines, so a carriage return stays part of its line."""
    return _lines(spark, path).select(F.col("value").alias("line"))


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of an ordinary folder of text files, told apart by name:
    ``file_name``, ``file_path`` (the path below the folder, from its slash on)
    and ``line``."""
    folder = path.rstrip("/")
    folder = folder.partition(":")[2] or folder
    below = F.substring_index("_metadata.file_path", folder, -1)
    return _lines(spark, path).select(
        F.col("_metadata.file_name").alias("file_name"), below.alias("file_path"), F.col("value").alias("line")
    )


def scan_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    sep: str,
) -> DataFrame:
    """Typed records split on ``sep`` (one or more characters), no header, no
    quoting or escaping; empty fields read as NULL."""
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", "false")
        .option("quote", "")
        .option("escape", "")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def scan_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON-lines files; the schema is inferred unless given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_date_range(
    df: DataFrame,
    start: str | dt.date | None,
    end: str | dt.date | None,
    date_col: str = "date",
) -> DataFrame:
    """Rows whose load date lies in ``[start, end]`` (inclusive; a missing end
    is unbounded). The predicate is a plain comparison on the partition column
    so Spark prunes partitions and pushes it to the Parquet scan."""
    cond = F.lit(True)
    if start:
        cond = cond & (F.col(date_col) >= F.lit(str(start)))
    if end:
        cond = cond & (F.col(date_col) <= F.lit(str(end)))
    # Compare as text and as a date: ISO dates order the same way, and the text
    # comparison is what the Parquet reader can push down.
    typed = F.lit(True)
    if start:
        typed = typed & (F.try_to_date(F.col(date_col), "yyyy-MM-dd") >= F.to_date(F.lit(str(start))))
    if end:
        typed = typed & (F.try_to_date(F.col(date_col), "yyyy-MM-dd") <= F.to_date(F.lit(str(end))))
    return df.where(cond & typed)
