"""Optional filters: a filter whose parameter is missing passes every row and
is not planned at all, so it costs nothing and never blocks pushdown."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _missing(v) -> bool:
    return v is None or v == ""


def filter_optional_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Inclusive range on ``col``; applied only when both bounds are given
    (then NULL fails)."""
    if _missing(lo) or _missing(hi):
        return df
    return df.where(F.col(col).between(int(lo), int(hi)))


def filter_optional_overlap(df: DataFrame, col: str, choices: str | None, sep: str = ",") -> DataFrame:
    """``col`` equals one of the ``sep``-separated choices exactly; NULL
    fails. No choices: every row passes."""
    if _missing(choices):
        return df
    return df.where(F.col(col).isin(*choices.split(sep)))


def filter_optional_equal(df: DataFrame, col: str, value: str | None) -> DataFrame:
    """Case-sensitive equality; no value: every row passes."""
    if _missing(value):
        return df
    return df.where(F.col(col) == F.lit(value))
