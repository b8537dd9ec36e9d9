"""Batch ad-click jobs over the click message log and the blocklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.operators import ads as ops
from clicklens.sources import read_table


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ad_click_log")


def blocklist(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ad_blocklist")


def clean_clicks(spark: SparkSession, root: str) -> DataFrame:
    return ops.clean_clicks(messages(spark, root), blocklist(spark, root))


# Valid messages once per id, typed; listed users removed in CLEAN_CLICKS.
PARSED_CLICKS_SQL = """
WITH m AS (
    SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM ad_click_log
),
v AS (
    SELECT *, string_split(value, ',') AS f FROM m
    WHERE regexp_full_match(value, '[0-9]+(,[0-9]+){4}')
      AND TRY_CAST(string_split(value, ',')[1] AS BIGINT) IS NOT NULL
      AND TRY_CAST(string_split(value, ',')[2] AS BIGINT) IS NOT NULL
      AND TRY_CAST(string_split(value, ',')[3] AS BIGINT) IS NOT NULL
      AND TRY_CAST(string_split(value, ',')[4] AS BIGINT) IS NOT NULL
      AND TRY_CAST(string_split(value, ',')[5] AS BIGINT) IS NOT NULL
)
SELECT topic, kafka_partition, kafka_offset, arrival_ts,
       make_timestamp(CAST(f[1] AS BIGINT) * 1000) AS click_ts,
       CAST(make_timestamp(CAST(f[1] AS BIGINT) * 1000) AS DATE) AS click_date,
       CAST(f[2] AS BIGINT) AS province_id, CAST(f[3] AS BIGINT) AS city_id,
       CAST(f[4] AS BIGINT) AS user_id, CAST(f[5] AS BIGINT) AS ad_id
FROM v
"""

CLEAN_CLICKS_SQL = f"""
WITH p AS ({PARSED_CLICKS_SQL})
SELECT * FROM p WHERE user_id NOT IN (SELECT user_id FROM ad_blocklist WHERE user_id IS NOT NULL)
"""

_CLICK_COLUMNS = "topic, kafka_partition, kafka_offset, click_ts, click_date, province_id, city_id, user_id, ad_id"

STREAM_AD_CLICK_PARSE_SQL = f"WITH p AS ({PARSED_CLICKS_SQL}) SELECT {_CLICK_COLUMNS} FROM p"
STREAM_AD_BLOCKLIST_FILTER_SQL = f"WITH c AS ({CLEAN_CLICKS_SQL}) SELECT {_CLICK_COLUMNS} FROM c"

STREAM_AD_DYNAMIC_BLOCKLIST_SQL = f"""
WITH c AS ({CLEAN_CLICKS_SQL})
SELECT click_date, user_id, ad_id, count(*) AS clicks FROM c GROUP BY ALL HAVING count(*) >= 100
"""

STREAM_AD_CITY_COUNTS_SQL = f"""
WITH c AS ({CLEAN_CLICKS_SQL})
SELECT click_date, province_id, city_id, ad_id, count(*) AS clicks FROM c GROUP BY ALL
"""

AD_CLICK_TREND_SQL = f"""
WITH c AS ({CLEAN_CLICKS_SQL}),
m AS (SELECT ad_id, date_trunc('minute', click_ts) AS minute, count(*) AS clicks FROM c GROUP BY ALL)
SELECT ad_id, minute, clicks, CAST(sum(clicks) OVER (
    PARTITION BY ad_id ORDER BY minute RANGE BETWEEN INTERVAL 59 MINUTE PRECEDING AND CURRENT ROW) AS BIGINT) AS hour_clicks
FROM m
"""

STREAM_AD_PROVINCE_TOP_N_SQL = f"""
WITH c AS ({CLEAN_CLICKS_SQL}),
s AS (SELECT click_date, province_id, ad_id, count(*) AS clicks FROM c GROUP BY ALL),
r AS (
    SELECT province_id, CAST(row_number() OVER (PARTITION BY province_id
               ORDER BY clicks DESC, click_date, ad_id) AS INTEGER) AS rank, click_date, ad_id, clicks
    FROM s
)
SELECT * FROM r WHERE rank <= 10
"""

PROVINCE_TOP_ADS_SQL = f"""
WITH c AS ({CLEAN_CLICKS_SQL}),
s AS (SELECT click_date, province_id, ad_id, count(*) AS clicks FROM c GROUP BY ALL),
r AS (
    SELECT click_date, province_id, CAST(row_number() OVER (PARTITION BY click_date, province_id
               ORDER BY clicks DESC, ad_id) AS INTEGER) AS rank, ad_id, clicks
    FROM s
)
SELECT * FROM r WHERE rank <= 10
"""

ELAPSED_TIMES_SQL = f"""
WITH p AS ({PARSED_CLICKS_SQL}),
d AS (SELECT *, epoch_us(arrival_ts) - epoch_us(click_ts) AS us FROM p)
SELECT topic, kafka_partition, kafka_offset,
       CAST(CASE WHEN us >= 0 THEN us // 1000000 ELSE -((-us) // 1000000) END AS BIGINT) AS seconds,
       click_ts < arrival_ts AS is_before, click_ts > arrival_ts AS is_after
FROM d
"""

APPROX_AD_REACH_SQL = f"""
WITH c AS ({CLEAN_CLICKS_SQL})
SELECT click_date, ad_id, CAST(count(DISTINCT user_id) AS DOUBLE) AS reach FROM c GROUP BY ALL
"""


def province_top_ads(spark: SparkSession, root: str) -> DataFrame:
    """Top ten ads per day and province by clicks (batch)."""
    top = ops.province_top_ads(ops.city_counts(clean_clicks(spark, root)), 10, per_day=True)
    return top.select("click_date", "province_id", "rank", "ad_id", "clicks")


def elapsed_times(spark: SparkSession, root: str) -> DataFrame:
    return ops.elapsed_times(messages(spark, root))


def approx_ad_reach(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_reach(clean_clicks(spark, root))
