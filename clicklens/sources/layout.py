"""Storage layouts that let repeated jobs skip shuffles and scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_bucketed(
    df: DataFrame,
    table: str,
    path: str,
    key: str,
    buckets: int,
    partition_by: str | None = None,
) -> DataFrame:
    """Store ``df`` as a catalog table at ``path`` with ``buckets`` buckets
    on ``key`` (sorted within each bucket), optionally partitioned by a load
    column such as the date.

    Jobs that group or join on ``key`` and read the table through the catalog
    (``spark.table``) then find their input already clustered and skip the
    shuffle; partition filters still prune dates. Size ``buckets`` so one
    bucket of one partition fits a task (for example total bytes / 256 MB)."""
    writer = df.write.mode("errorifexists").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.bucketBy(buckets, key).sortBy(key).saveAsTable(table)
    return df.sparkSession.table(table) if hasattr(df, "sparkSession") else SparkSession.active().table(table)
