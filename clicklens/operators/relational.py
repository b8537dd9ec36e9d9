"""Relational building blocks: dimension joins, global positions,
tagged unions, intersections and per-partition user code."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A dimension whose caller proves that it has at most this many rows is broadcast.
BROADCAST_MAX_ROWS = 100_000


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    rows_at_most: int | None = None,
) -> DataFrame:
    """Join a fact table to a dimension. Spark broadcasts the dimension where its
    size in bytes is small and shuffles both sides otherwise. A caller that knows
    a bound on the dimension's rows, which Spark can't derive, passes it as
    ``rows_at_most``."""
    small = rows_at_most is not None and rows_at_most <= BROADCAST_MAX_ROWS
    return fact.join(F.broadcast(dim) if small else dim, on, how)


def possibly_listed(rows: DataFrame, listed: DataFrame, key: str, bits: int = 1 << 25) -> DataFrame:
    """``rows`` with a boolean ``_maybe``: false only if ``key`` is surely not in
    ``listed``. The hashes of the listed keys set bits of a bitmap, kept as one row
    per 64 bits. It is broadcast, and has at most ``bits`` / 64 rows however many
    keys are listed; more keys only leave more rows in doubt. Both keys need the
    same type, as equal numbers of different types have different hashes."""
    def place(column: Column | str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(bits))

    words = (
        listed.where(F.col(key).isNotNull())
        .select(place(key).alias("_place"))
        .groupBy(F.shiftright("_place", 6).alias("_word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(_place % 64 AS int)))").alias("_bits"))
    )
    placed = rows.withColumn("_place", place(key)).withColumn("_word", F.shiftright("_place", 6))
    is_set = F.getbit("_bits", (F.col("_place") % 64).cast("int")) == 1
    return placed.join(F.broadcast(words), "_word", "left").select(
        *rows.columns, F.coalesce(is_set & F.col(key).isNotNull(), F.lit(False)).alias("_maybe")
    )


def without_listed(
    rows: DataFrame, listed: DataFrame, key: str, broadcast_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """The rows whose ``key`` is not in ``listed``; rows without a key stay.

    A list of at most ``broadcast_rows`` keys is counted and broadcast. For a
    longer one, a bitmap lets the rows that are surely not listed skip the join,
    so only listed rows and a few others are shuffled."""
    keys = listed.select(key).where(F.col(key).isNotNull()).distinct()
    if keys.limit(broadcast_rows + 1).count() <= broadcast_rows:
        return rows.join(F.broadcast(keys), key, "left_anti").select(*rows.columns)
    if rows.schema[key].dataType != keys.schema[key].dataType:
        return rows.join(keys, key, "left_anti").select(*rows.columns)
    marked = possibly_listed(rows, keys, key)
    doubtful = marked.where("_maybe").join(keys, key, "left_anti")
    return marked.where("NOT _maybe").select(*rows.columns).unionByName(doubtful.select(*rows.columns))


def with_position(df: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """Globally sort ``df`` and number its rows 1, 2, ... in that order.

    The sort is a range exchange plus per-partition sorts. Within a partition,
    ``monotonically_increasing_id`` carries (partition index, row index); the
    per-partition row counts form a table no larger than the number of
    partitions, whose running sums give each partition's offset. The sorted,
    numbered rows are checkpointed once (to the shared checkpoint folder) so
    the counts and the rows come from the same materialisation, survive
    executor loss, and the input is sorted only once. No window without
    partitioning, so no single task ever holds all rows."""
    numbered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    numbered = numbered.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_idx", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return numbered.join(F.broadcast(offsets), "_part").select(
        (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_idx") + 1).cast("bigint").alias(name),
        *[F.col(c) for c in df.columns],
    )


def tagged_union(parts: list[tuple[str, DataFrame]], tag: str = "source") -> DataFrame:
    """Stack inputs with duplicates kept, each row labelled with its source."""
    frames = [df.withColumn(tag, F.lit(label)) for label, df in parts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def intersect_keys(small: DataFrame, large: DataFrame, key: str) -> DataFrame:
    """Distinct ``key`` values present in both inputs.

    The large side is only scanned and semi-joined against the small side's
    distinct keys (broadcast when small), then deduplicated with a
    partial aggregate, so the large side never shuffles row by row."""
    keys = small.select(key).distinct()
    return join_dimension(large.select(key), keys, key, "left_semi").distinct()


def map_partitions(
    df: DataFrame,
    fn: Callable[[Iterator], Iterator],
    schema: str,
) -> DataFrame:
    """Run user code over each partition as Arrow-backed pandas batches.

    ``fn`` receives an iterator of pandas DataFrames and yields pandas
    DataFrames with ``schema``; row splitting never changes the result as long
    as ``fn`` is row-wise."""
    return df.mapInPandas(fn, schema)


def cogroup_lists(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_value: str,
    right_value: str,
    left_name: str = "lefts",
    right_name: str = "rights",
) -> DataFrame:
    """Per key, the sorted values of each side, duplicates kept; an absent side
    gives an empty array. One shuffle: a tagged union grouped once."""
    lt = left.select(F.col(key), F.col(left_value).alias("_l"), F.lit(None).cast(right.schema[right_value].dataType).alias("_r"))
    rt = right.select(F.col(key), F.lit(None).cast(left.schema[left_value].dataType).alias("_l"), F.col(right_value).alias("_r"))
    return (
        lt.unionByName(rt)
        .groupBy(key)
        .agg(
            F.array_sort(F.collect_list("_l")).alias(left_name),
            F.array_sort(F.collect_list("_r")).alias(right_name),
        )
    )
