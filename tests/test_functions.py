import datetime as dt

from pyspark.sql import functions as F

from clicklens.functions import (
    parse_action_time,
    parse_strict_utc,
)


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_strict_utc_parsing_rejects_impossible_values(spark):
    rows = [("2026-11-01 16:05:12",), ("2026-02-30 10:00:00",), ("2026-11-01 25:00:00",), ("2026/11/01 10:00:00",),
            ("",), ("1793496466144",), ("2026-11-1 1:02:03",)]
    got = _one(spark, rows, "s string", F.unix_seconds(parse_strict_utc("s")))
    assert got == [int(dt.datetime(2026, 11, 1, 16, 5, 12, tzinfo=dt.timezone.utc).timestamp())] + [None] * 6


def test_action_time_accepts_epoch_millis(spark):
    got = _one(spark, [("1793496466144",), ("179349646614",), ("2026-11-01 00:00:00",)], "s string",
               F.unix_millis(parse_action_time("s")))
    assert got == [1793496466144, None, 1793491200000]


def test_parsing_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _one(spark, [("2026-11-01 00:00:00",)], "s string", F.unix_seconds(parse_strict_utc("s")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [1793491200]
