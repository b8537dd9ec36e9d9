"""Numbered lines of text files that are dropped into a folder.

Files of any size are read in splits, side by side. Each line is stored with its
place in its split; its number in the file follows from the counts of lines in
the splits before, a table with a row per split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.streaming.sinks import read_batches, run_available, write_batch

SPLIT = ["batch_id", "file_path", "split"]


def file_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of each new file, with the split that they are read in. Only
    line feeds end lines."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path).select(
        "_metadata.file_path", "_metadata.file_name", F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("line")
    )


def numbered(lines: DataFrame) -> DataFrame:
    """Stored lines with ``line_no``, from 1 within each file."""
    splits = lines.groupBy(*SPLIT).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("batch_id", "file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(*SPLIT, "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    number = F.col("place") - F.col("first") + F.col("before") + 1
    return lines.join(splits, SPLIT).select("file_name", number.cast("bigint").alias("line_no"), "line")


def run_file_lines(
    spark: SparkSession, path: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Store the lines of all files in ``path`` that are new since the last run,
    and return those of every run: ``file_name``, ``line_no`` and ``line``."""

    def on_batch(lines: DataFrame, batch_id: int) -> None:
        # Rows of a split follow each other in one task, so their ids have no gaps.
        write_batch(lines.withColumn("place", F.monotonically_increasing_id()), out, batch_id)

    run_available(file_lines_stream(spark, path, max_files_per_trigger), checkpoint, on_batch, "append")
    schema = "file_path string, file_name string, split bigint, line string, place bigint"
    return numbered(read_batches(spark, out, schema))
