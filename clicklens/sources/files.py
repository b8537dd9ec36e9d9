"""File listing as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_inventory(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """One row per file under ``path``: full ``path``, ``name`` and ``length``
    in bytes. Uses the binary-file source for listing only; file contents are
    never selected, so Spark does not read them."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", str(recursive).lower())
        .load(path)
        .select(
            F.col("path"),
            F.element_at(F.split(F.col("path"), "/"), -1).alias("name"),
            F.col("length").cast("bigint").alias("length"),
        )
    )
