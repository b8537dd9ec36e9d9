"""Typing and cleaning of raw log columns, and time-bucketed volumes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions import (
    ACTION_TIME_FORMAT,
    digit_id,
    kv_lookup,
    kv_replace_first,
    parse_action_time,
    parse_strict_utc,
    strip_one_each_end,
)

# Bucket label formats per grain.
GRAIN_FORMATS = {
    "day": "yyyy-MM-dd",
    "compact_day": "yyyyMMdd",
    "hour": "yyyy-MM-dd_HH",
    "minute": "yyyyMMddHHmm",
}


def normalize_times(actions: DataFrame) -> DataFrame:
    """Typed load date and action time with a parse flag.

    ``action_ts`` is the strict ``yyyy-MM-dd HH:mm:ss`` UTC reading, or epoch
    milliseconds when the text is exactly 13 digits; anything else is NULL."""
    ts = parse_action_time("action_time")
    return actions.select(
        "session_id",
        "action_time",
        F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("load_date"),
        ts.alias("action_ts"),
        ts.isNotNull().alias("parse_ok"),
    )


ACTION_IDS = [f"{step}_{thing}_id" for step in ("click", "order", "pay") for thing in ("category", "product")]


def typed_actions(actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The action log with typed times and ids, each different row once, and
    the rows whose time can't be read, as they came. ``date`` becomes the UTC
    day of the action, so a row that was loaded late lands in its own day."""
    timed = actions.withColumn("action_ts", parse_action_time("action_time"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("action_ts") / F.lit(86_400_000_000)).cast("int"))
    typed = timed.where("action_ts is not null").select(
        day.alias("date"), "user_id", "session_id", "page_id", "action_ts", "city_id", "search_keywords",
        *[digit_id(c).alias(c) for c in ACTION_IDS],
    )
    return typed.distinct(), timed.where("action_ts is null").select(actions.columns)


def _wall_clock(col: str):
    """The strictly parsed text as a zone-free timestamp, so formatting it
    does not depend on the session time zone."""
    return F.when(parse_strict_utc(col).isNotNull(), F.to_timestamp_ntz(F.col(col), F.lit(ACTION_TIME_FORMAT)))


def time_bucket_counts(actions: DataFrame, grain: str = "hour", col: str = "action_time") -> DataFrame:
    """Rows per time bucket, over rows whose time parses strictly."""
    fmt = GRAIN_FORMATS[grain]
    wall = _wall_clock(col)
    return (
        actions.select(F.date_format(wall, fmt).alias("bucket"))
        .where(F.col("bucket").isNotNull())
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def recent_day_counts(actions: DataFrame, as_of: str | dt.date, col: str = "action_time") -> DataFrame:
    """Rows on the UTC day ``as_of`` and the day before, by action time.

    Always two rows; the prefix test on the text is pushed to the scan, and
    only matching rows are parsed."""
    today = dt.date.fromisoformat(str(as_of))
    yesterday = today - dt.timedelta(days=1)
    t, y = today.isoformat(), yesterday.isoformat()
    rows = actions.where(F.col(col).startswith(t) | F.col(col).startswith(y)).where(parse_strict_utc(col).isNotNull())
    day = F.substring(F.col(col), 1, 10)
    agg = rows.agg(F.count_if(day == t).alias("t"), F.count_if(day == y).alias("y"))
    return agg.select(
        F.explode(
            F.array(
                F.struct(F.lit(today).alias("day"), F.col("t").cast("bigint").alias("count")),
                F.struct(F.lit(yesterday).alias("day"), F.col("y").cast("bigint").alias("count")),
            )
        ).alias("r")
    ).select("r.day", "r.count")


def clean_string_columns(actions: DataFrame) -> DataFrame:
    """Blank flag and one-comma trim of the keywords; category id padded to
    two digits when shorter (longer values and NULL unchanged)."""
    kw = F.col("search_keywords")
    cat = F.col("click_category_id")
    return actions.select(
        "session_id",
        (kw.isNull() | (kw == "")).alias("keywords_blank"),
        strip_one_each_end(kw, ",").alias("keywords_clean"),
        F.when(F.length(cat) < 2, F.lpad(cat, 2, "0")).otherwise(cat).alias("category_2d"),
    )


def unpack_kv_records(df: DataFrame, col: str, fields: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """One column per field of packed ``k=v|k=v`` records (output name ->
    key); see ``clicklens.functions.kv_lookup`` for the matching rule."""
    return df.select(*(keep or []), *[kv_lookup(F.col(col), key).alias(name) for name, key in fields.items()])


def update_kv_records(df: DataFrame, col: str, field: str, value: str, name: str = "record") -> DataFrame:
    """Backfill ``field`` in place in packed records, keeping pair order."""
    return df.select(kv_replace_first(F.col(col), field, value).alias(name))
