"""Intermediate tables that survive the loss of executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clicklens.sources.tables import work_dir


def written(df: DataFrame, name: str, options: dict[str, int] | None = None) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared checkpoint folder
    and read it back. What follows starts from these files, so a lost executor
    never makes Spark repeat, or renumber, the work that made them. ``options`` go to
    the writer."""
    path = work_dir(df.sparkSession, name)
    df.write.options(compression="zstd", **(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
