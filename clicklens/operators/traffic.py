"""Mobile traffic logs: per-phone byte totals, sorts and secondary sort.

A record is tab-separated; the phone is the second field and the up and down
byte counts are the third and second fields from the end (after trailing
empty fields are dropped), so records with and without optional middle fields
parse alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.operators.relational import with_position

MIN_FIELDS = 9

# The end of a valid record: the up and down counts, a non-empty last field and
# any trailing tabs. The fields before are only counted, by their tabs, so that a
# line may have any number of them.
ENDING = r"\t([0-9]+)\t([0-9]+)\t[^\t]+\t*\z"


def _valid():
    up = F.regexp_extract("line", ENDING, 1).try_cast("bigint")
    down = F.regexp_extract("line", ENDING, 2).try_cast("bigint")
    trimmed = F.rtrim("line", F.lit("\t"))
    tabs = F.length(trimmed) - F.length(F.replace(trimmed, F.lit("\t"), F.lit("")))
    return F.coalesce((tabs >= MIN_FIELDS - 1) & up.isNotNull() & down.isNotNull(), F.lit(False))


def flow_records(lines: DataFrame) -> DataFrame:
    """Valid records as (phone, up, down), one per line, repeats kept."""
    return lines.where(_valid()).select(
        F.get(F.split("line", "\t", 3), 1).alias("phone"),
        F.regexp_extract("line", ENDING, 1).cast("bigint").alias("up"),
        F.regexp_extract("line", ENDING, 2).cast("bigint").alias("down"),
    )


def flow_rejects(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Lines that are not valid records, with the columns in ``keep``."""
    return lines.where(~_valid()).select(*keep)


def traffic_totals(records: DataFrame) -> DataFrame:
    """Up, down and total bytes per phone (partial aggregate per task)."""
    return (
        records.groupBy("phone")
        .agg(F.sum("up").cast("bigint").alias("up"), F.sum("down").cast("bigint").alias("down"))
        .withColumn("total", F.col("up") + F.col("down"))
    )


def traffic_sorted(totals: DataFrame) -> DataFrame:
    """All phones by total ascending, then phone; ``position`` from 1. Tied
    totals keep every phone."""
    t = totals.select("phone", "up", "down", (F.col("up") + F.col("down")).alias("total"))
    return with_position(t, [F.asc("total"), F.asc("phone")])


def secondary_sort(pairs: DataFrame, key: str = "key", value: str = "value", partitions: int | None = None) -> DataFrame:
    """Cluster rows so each key's rows share one partition, sorted by key then
    value within the partition, and number each key's rows by value (``seq``).

    The window's clustering reuses the hash partitioning on ``key``, so the
    whole operator is one shuffle."""
    clustered = pairs.repartition(partitions, key) if partitions else pairs.repartition(key)
    w = Window.partitionBy(key).orderBy(F.asc(value))
    return clustered.withColumn("seq", F.row_number().over(w).cast("bigint")).sortWithinPartitions(key, value)


def sort_two_keys(pairs: DataFrame, first: str = "first", second: str = "second") -> DataFrame:
    """Global ascending sort on two integer columns with a 1-based position."""
    return with_position(pairs.select(first, second), [F.asc(first), F.asc(second)])
