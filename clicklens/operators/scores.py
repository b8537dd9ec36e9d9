"""Course score records: averages and the best records per course."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _fields(lines: DataFrame) -> DataFrame:
    return lines.select("*", F.split(F.col("line"), "\t", -1).alias("_f"))


def _valid():
    scores = F.slice(F.col("_f"), 3, F.greatest(F.size("_f") - 2, F.lit(0)))
    return (F.size("_f") >= 2) & F.forall(scores, lambda s: s.rlike(DECIMAL))


def score_averages(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per valid line: course, name and the mean of its scores as a double
    (NULL when it has none, never NaN). A line is valid with at least two
    fields and only decimal scores."""
    f = _fields(lines).where(_valid())
    scores = F.transform(F.slice(F.col("_f"), 3, F.greatest(F.size("_f") - 2, F.lit(1))), lambda s: s.cast("double"))
    n = F.size("_f") - 2
    total = F.aggregate(scores, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return f.select(
        *(keep or []),
        F.get(F.col("_f"), 0).alias("course"),
        F.get(F.col("_f"), 1).alias("name"),
        F.when(n > 0, total / n).cast("double").alias("avg_score"),
    )


def score_rejects(lines: DataFrame, keep: list[str]) -> DataFrame:
    return _fields(lines).where(~_valid()).select(*keep)


def course_top_n(averages: DataFrame, n: int = 3) -> DataFrame:
    """Best ``n`` records per course by average (NULL last), then name; ties
    never extend the cut. Planned with a per-partition group limit before the
    shuffle, so a large course ships at most ``n`` rows per task."""
    w = Window.partitionBy("course").orderBy(F.desc_nulls_last("avg_score"), F.asc("name"))
    return (
        averages.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("course", "rank", "name", "avg_score")
    )
