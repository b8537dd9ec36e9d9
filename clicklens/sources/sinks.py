"""Writers: delimited text, partitioned folders, catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def sink_delimited(df: DataFrame, path: str, sep: str = "\t", mode: str = "errorifexists") -> None:
    """Write rows as delimited text lines without header or quoting.

    ``mode='overwrite'`` replaces the folder; ``'errorifexists'`` (alias
    ``'error'``) refuses to touch an existing folder."""
    mode = {"error": "errorifexists"}.get(mode, mode)
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in df.columns]).alias("value")
    df.select(line).write.mode(mode).text(path)


def sink_partitioned(df: DataFrame, path: str, key: str, mode: str = "errorifexists") -> None:
    """One output folder per value of ``key`` (any value, not a fixed list).

    Rows are clustered by the key first so each task writes few files; a value
    with very many rows is dealt over several tasks."""
    df.hint("rebalance", F.col(key)).write.mode(mode).partitionBy(key).parquet(path)


def table_load_delimited(
    spark: SparkSession,
    path: str,
    table: str,
    schema: StructType | str,
    location: str,
    sep: str = ",",
) -> DataFrame:
    """Create ``table`` at ``location`` if absent and append a delimited file.

    Appending never replaces: loading the same file twice doubles its rows."""
    from clicklens.sources.text import scan_delimited

    rows = scan_delimited(spark, path, schema, sep)
    rows.write.mode("append").format("parquet").option("path", location).saveAsTable(table)
    return spark.table(table)
