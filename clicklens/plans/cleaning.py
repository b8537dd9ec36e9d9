"""Typing, cleaning and volume jobs over the action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import cleaning as ops
from clicklens.sources import read_table


def _actions(spark, root):
    return read_table(spark, root, "user_visit_action")


_STRICT = "try_strptime(action_time, '%Y-%m-%d %H:%M:%S')"

NORMALIZE_TIMES_SQL = f"""
SELECT session_id, action_time, try_strptime(date, '%Y-%m-%d')::DATE AS load_date,
       coalesce({_STRICT},
                CASE WHEN regexp_full_match(action_time, '[0-9]{{13}}')
                     THEN make_timestamp(CAST(action_time AS BIGINT) * 1000) END) AS action_ts,
       coalesce({_STRICT},
                CASE WHEN regexp_full_match(action_time, '[0-9]{{13}}')
                     THEN make_timestamp(CAST(action_time AS BIGINT) * 1000) END) IS NOT NULL AS parse_ok
FROM user_visit_action
"""

TIME_BUCKET_COUNTS_SQL = f"""
SELECT strftime({_STRICT}, '%Y-%m-%d_%H') AS bucket, count(*) AS count
FROM user_visit_action WHERE {_STRICT} IS NOT NULL GROUP BY 1
"""

RECENT_DAY_COUNTS_SQL = f"""
WITH d(day) AS (VALUES (DATE '2026-11-20'), (DATE '2026-11-19'))
SELECT d.day, count(a.action_time) AS count
FROM d LEFT JOIN user_visit_action a ON CAST({_STRICT} AS DATE) = d.day
GROUP BY d.day
"""

CLEAN_STRING_COLUMNS_SQL = """
SELECT session_id,
       search_keywords IS NULL OR search_keywords = '' AS keywords_blank,
       regexp_replace(regexp_replace(search_keywords, '^,', ''), ',$', '') AS keywords_clean,
       CASE WHEN length(click_category_id) < 2 THEN lpad(click_category_id, 2, '0')
            ELSE click_category_id END AS category_2d
FROM user_visit_action
"""

APPROX_DAILY_VISITORS_SQL = """
SELECT date, CAST(count(DISTINCT user_id) AS DOUBLE) AS visitors FROM user_visit_action GROUP BY date
"""


def normalize_times(spark: SparkSession, root: str) -> DataFrame:
    return ops.normalize_times(_actions(spark, root))


def time_bucket_counts(spark: SparkSession, root: str) -> DataFrame:
    """Actions per hour, labelled ``yyyy-MM-dd_HH``."""
    return ops.time_bucket_counts(_actions(spark, root), "hour")


def recent_day_counts(spark: SparkSession, root: str) -> DataFrame:
    """Actions on 2026-11-20 and the day before."""
    return ops.recent_day_counts(_actions(spark, root), "2026-11-20")


def clean_string_columns(spark: SparkSession, root: str) -> DataFrame:
    return ops.clean_string_columns(_actions(spark, root))


def approx_daily_visitors(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per load date (HyperLogLog++, partial
    sketches per partition; repeats and hot users cost nothing extra)."""
    return (
        _actions(spark, root)
        .groupBy("date")
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("visitors"))
    )
