"""Audience reports over the action log, and the log's daily load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import audience, cleaning
from clicklens.sources import read_table, work_dir

_TIMED_SQL = """
a AS (
    SELECT *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS ts FROM user_visit_action
    WHERE try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)"""

USER_RETENTION_SQL = f"""
WITH {_TIMED_SQL},
f AS (SELECT user_id, min(ts::DATE) AS cohort_day FROM a GROUP BY user_id),
c AS (SELECT cohort_day, count(*) AS cohort_users FROM f GROUP BY cohort_day)
SELECT cohort_day, CAST(ts::DATE - cohort_day AS INTEGER) AS days_later, count(DISTINCT user_id) AS users,
       any_value(cohort_users) AS cohort_users, count(DISTINCT user_id) / any_value(cohort_users) AS retention
FROM a JOIN f USING (user_id) JOIN c USING (cohort_day) GROUP BY 1, 2
"""


def _named_sql(column: str) -> str:
    return f"""SELECT session_id, TRY_CAST({column} AS BIGINT) AS category_id, ts FROM a
               WHERE regexp_full_match({column}, '[0-9]+') AND TRY_CAST({column} AS BIGINT) IS NOT NULL"""


CATEGORY_FUNNEL_SQL = f"""
WITH {_TIMED_SQL},
c AS (SELECT session_id, category_id, min(ts) AS t FROM ({_named_sql("click_category_id")}) GROUP BY ALL),
o AS (
    SELECT session_id, category_id, min(e.ts) AS t FROM ({_named_sql("order_category_id")}) e
    JOIN c USING (session_id, category_id) WHERE e.ts >= c.t GROUP BY ALL
),
p AS (
    SELECT DISTINCT session_id, category_id, TRUE AS paid FROM ({_named_sql("pay_category_id")}) e
    JOIN o USING (session_id, category_id) WHERE e.ts >= o.t
)
SELECT category_id, count(*) AS click_sessions, count(o.t) AS order_sessions, count(paid) AS pay_sessions,
       count(o.t) / count(*) AS order_rate, count(paid) / nullif(count(o.t), 0) AS pay_rate
FROM c LEFT JOIN o USING (session_id, category_id) LEFT JOIN p USING (session_id, category_id)
GROUP BY category_id
"""

DAILY_HOT_KEYWORDS_SQL = """
WITH k AS (
    SELECT try_strptime(date, '%Y-%m-%d')::DATE AS day, user_id, nfc_normalize(lower(trim(part))) AS keyword
    FROM user_visit_action, unnest(string_split(search_keywords, ',')) AS t(part)
),
n AS (
    SELECT day, keyword, count(DISTINCT user_id) AS users FROM k
    WHERE day IS NOT NULL AND keyword <> '' GROUP BY day, keyword
)
SELECT day, CAST(row_number() OVER w AS INTEGER) AS rank, keyword, users FROM n
WINDOW w AS (PARTITION BY day ORDER BY users DESC, keyword) QUALIFY row_number() OVER w <= 10
"""


def _id_sql(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '[0-9]+') THEN TRY_CAST({column} AS BIGINT) END AS {column}"


ACTION_LOG_LOAD_SQL = f"""
WITH t AS (
    SELECT * REPLACE ({", ".join(_id_sql(c) for c in cleaning.ACTION_IDS)}),
           coalesce(try_strptime(action_time, '%Y-%m-%d %H:%M:%S'),
                    CASE WHEN regexp_full_match(action_time, '[0-9]{{13}}')
                         THEN make_timestamp(CAST(action_time AS BIGINT) * 1000) END) AS action_ts
    FROM user_visit_action
)
SELECT DISTINCT action_ts::DATE AS date, user_id, session_id, page_id, action_ts, city_id, search_keywords,
       {", ".join(cleaning.ACTION_IDS)}
FROM t WHERE action_ts IS NOT NULL
"""


def _actions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_visit_action")


def user_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return audience.user_retention(_actions(spark, root))


def category_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    return audience.category_funnel(_actions(spark, root))


def daily_hot_keywords_job(spark: SparkSession, root: str) -> DataFrame:
    """Each day's ranking stored in a folder named for the day as ``yyyyMMdd``,
    and read back with the day as a date."""
    out = work_dir(spark, "hot_keywords")
    found = audience.daily_hot_keywords(_actions(spark, root))
    found.select("rank", "keyword", "users", F.date_format("day", "yyyyMMdd").alias("day_key")).write.partitionBy(
        "day_key"
    ).parquet(out)
    back = spark.read.schema("rank int, keyword string, users bigint, day_key string").parquet(out)
    return back.select(F.to_date("day_key", "yyyyMMdd").alias("day"), "rank", "keyword", "users")


def load_actions(actions: DataFrame, path: str) -> DataFrame:
    """Store the typed log in the new folder ``path``: ``actions`` with a folder
    per day, and in ``quarantine`` the rows without a readable time as they came.
    Each load makes a complete new store, so a rerun leaves no repeated or stale
    rows. Returns the stored table."""
    typed, unread = cleaning.typed_actions(actions)
    unread.write.parquet(f"{path}/quarantine")
    typed.hint("rebalance", F.col("date")).write.partitionBy("date").parquet(f"{path}/actions")
    stored = actions.sparkSession.read.schema(typed.schema).parquet(f"{path}/actions")
    return stored.select(typed.columns)


def action_log_load_job(spark: SparkSession, root: str) -> DataFrame:
    return load_actions(_actions(spark, root), work_dir(spark, "action_log"))
