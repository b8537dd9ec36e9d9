"""Strict time parsing that does not depend on the session time zone.

Log times are UTC wall-clock text. Parsing appends an explicit ``+00:00`` so
the resulting TIMESTAMP is the right instant whatever the session zone is, and
impossible dates or clock values give NULL instead of rolling over.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ACTION_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_strict_utc(c: str | Column, fmt: str = ACTION_TIME_FORMAT) -> Column:
    """TIMESTAMP of text in ``fmt`` read as UTC; NULL when it does not parse."""
    return F.try_to_timestamp(F.concat(_col(c), F.lit("+00:00")), F.lit(fmt + "XXX"))


def epoch_ms_to_ts(c: str | Column) -> Column:
    """TIMESTAMP from epoch milliseconds."""
    return F.timestamp_millis(_col(c))


def epoch_ms_to_date(c: str | Column) -> Column:
    """UTC calendar date of epoch milliseconds (independent of session zone)."""
    return F.date_from_unix_date(F.floor(_col(c) / F.lit(86_400_000)).cast("int"))


def parse_action_time(c: str | Column) -> Column:
    """Action time: strict ``yyyy-MM-dd HH:mm:ss`` UTC, else exactly 13 ASCII
    digits read as epoch milliseconds, else NULL."""
    col = _col(c)
    return F.coalesce(
        parse_strict_utc(col),
        F.when(col.rlike(r"^[0-9]{13}\z"), epoch_ms_to_ts(col.try_cast("bigint"))),
    )


def utc_date_of_text(c: str | Column) -> Column:
    """UTC date of strictly parsed action-time text (NULL when unparsable)."""
    col = _col(c)
    return F.when(parse_strict_utc(col).isNotNull(), F.to_date(F.substring(col, 1, 10)))
