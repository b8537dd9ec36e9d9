"""Relational jobs over profiles, actions, cities, tasks and the blocklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import filters, relational
from clicklens.plans.sessions import ACTION_COLUMNS
from clicklens.sources import read_table
from clicklens.sources import scan_date_range as scan_dates
from clicklens.functions import ref_present

USER_COLUMNS = ["user_id", "username", "name", "age", "professional", "city", "sex"]


def _users(spark, root):
    return read_table(spark, root, "user_info")


def _actions(spark, root):
    return read_table(spark, root, "user_visit_action")


def _blocklist(spark, root):
    return read_table(spark, root, "ad_blocklist")


JOIN_ANTI_SQL = """
SELECT * FROM user_visit_action a WHERE NOT EXISTS (SELECT 1 FROM ad_blocklist b WHERE b.user_id = a.user_id)
"""
PROJECT_MAP_SQL = "SELECT user_id, 'www' || username AS label FROM user_info"
FILTER_ROWS_SQL = "SELECT * FROM user_info WHERE user_id % 2 = 0"
JOIN_INNER_SQL = """
SELECT a.session_id, a.user_id, a.page_id, a.action_time, u.age, u.professional, u.sex
FROM user_visit_action a JOIN user_info u ON u.user_id = a.user_id
"""
JOIN_CROSS_SQL = "SELECT c.city_id, c.city_name, t.task_id, t.task_name FROM city_info c CROSS JOIN task t"
DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM user_visit_action"
UNION_ALL_SQL = """
SELECT user_id, 'user_info' AS source FROM user_info
UNION ALL SELECT user_id, 'ad_blocklist' FROM ad_blocklist
"""
INTERSECT_DISTINCT_SQL = "SELECT user_id FROM ad_blocklist INTERSECT SELECT user_id FROM user_visit_action"
SORT_BY_KEY_SQL = "SELECT row_number() OVER (ORDER BY user_id) AS position, user_id, username FROM user_info"
FILTER_VALID_ID_SQL = """
SELECT * FROM user_visit_action
WHERE click_product_id IS NOT NULL AND click_product_id NOT IN ('', 'null', 'NULL')
"""
FILTER_OPTIONAL_RANGE_SQL = "SELECT * FROM user_info WHERE age BETWEEN 20 AND 40"
FILTER_OPTIONAL_OVERLAP_SQL = "SELECT * FROM user_info WHERE professional IN ('teacher', 'nurse', 'chef')"
FILTER_OPTIONAL_EQUAL_SQL = "SELECT * FROM user_info WHERE sex = 'male'"
SCAN_DATE_RANGE_SQL = """
SELECT * FROM user_visit_action
WHERE TRY_CAST(date AS DATE) BETWEEN DATE '2026-11-10' AND DATE '2026-11-12'
"""
SQL_OVER_VIEW_SQL = """
SELECT c.area, count(DISTINCT u.user_id) AS users
FROM user_info u JOIN city_info c ON c.city_name = u.city GROUP BY c.area
"""
SQL_LABEL_FUNCTION_SQL = "SELECT city_id, CAST(city_id AS VARCHAR) || ':' || city_name AS label FROM city_info"


def join_anti(spark: SparkSession, root: str) -> DataFrame:
    """Action rows of users not on the blocklist."""
    return relational.without_listed(_actions(spark, root), _blocklist(spark, root), "user_id").select(*ACTION_COLUMNS)


def project_map(spark: SparkSession, root: str) -> DataFrame:
    return _users(spark, root).select("user_id", F.concat(F.lit("www"), F.col("username")).alias("label"))


def filter_rows(spark: SparkSession, root: str) -> DataFrame:
    return _users(spark, root).where(F.col("user_id") % 2 == 0)


def join_inner(spark: SparkSession, root: str) -> DataFrame:
    """Actions with their users' profiles. The profile table is broadcast
    after a size check; otherwise the join shuffles and adaptive execution
    splits the crawler account's oversized partition."""
    acts = _actions(spark, root).select("session_id", "user_id", "page_id", "action_time")
    users = _users(spark, root).select("user_id", "age", "professional", "sex")
    return relational.join_dimension(acts, users, "user_id", "inner").select(
        "session_id", "user_id", "page_id", "action_time", "age", "professional", "sex"
    )


def join_cross(spark: SparkSession, root: str) -> DataFrame:
    """Every city paired with every report task, whatever their numbers."""
    cities = read_table(spark, root, "city_info").select("city_id", "city_name")
    tasks = read_table(spark, root, "task").select("task_id", "task_name")
    return cities.crossJoin(tasks)


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    return _actions(spark, root).select(*ACTION_COLUMNS).distinct()


def union_all(spark: SparkSession, root: str) -> DataFrame:
    return relational.tagged_union(
        [
            ("user_info", _users(spark, root).select("user_id")),
            ("ad_blocklist", _blocklist(spark, root).select("user_id")),
        ]
    )


def intersect_distinct(spark: SparkSession, root: str) -> DataFrame:
    return relational.intersect_keys(_blocklist(spark, root), _actions(spark, root), "user_id")


def sort_by_key(spark: SparkSession, root: str) -> DataFrame:
    return relational.with_position(_users(spark, root).select("user_id", "username"), [F.asc("user_id")])


def filter_valid_id(spark: SparkSession, root: str) -> DataFrame:
    return _actions(spark, root).where(ref_present("click_product_id")).select(*ACTION_COLUMNS)


def filter_optional_range(spark: SparkSession, root: str) -> DataFrame:
    return filters.filter_optional_range(_users(spark, root), "age", 20, 40).select(*USER_COLUMNS)


def filter_optional_overlap(spark: SparkSession, root: str) -> DataFrame:
    return filters.filter_optional_overlap(_users(spark, root), "professional", "teacher,nurse,chef").select(
        *USER_COLUMNS
    )


def filter_optional_equal(spark: SparkSession, root: str) -> DataFrame:
    return filters.filter_optional_equal(_users(spark, root), "sex", "male").select(*USER_COLUMNS)


def scan_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Action rows loaded 2026-11-10..2026-11-12 (inclusive)."""
    return scan_dates(_actions(spark, root), "2026-11-10", "2026-11-12").select(*ACTION_COLUMNS)


def sql_over_view(spark: SparkSession, root: str) -> DataFrame:
    """Users per area, answered in SQL over registered views."""
    _users(spark, root).createOrReplaceTempView("user_info")
    read_table(spark, root, "city_info").createOrReplaceTempView("city_info")
    return spark.sql(
        """
        SELECT c.area, count(DISTINCT u.user_id) AS users
        FROM user_info u JOIN city_info c ON c.city_name = u.city
        GROUP BY c.area
        """
    )


def sql_label_function(spark: SparkSession, root: str) -> DataFrame:
    """City labels through a SQL function ``label(id, name, sep)``."""
    spark.sql(
        """
        CREATE OR REPLACE TEMPORARY FUNCTION label(id BIGINT, name STRING, sep STRING)
        RETURNS STRING
        RETURN CASE WHEN id IS NULL OR name IS NULL OR sep IS NULL THEN NULL
                    ELSE concat(CAST(id AS STRING), sep, name) END
        """
    )
    read_table(spark, root, "city_info").createOrReplaceTempView("city_info")
    return spark.sql("SELECT city_id, label(city_id, city_name, ':') AS label FROM city_info")


def map_partitions(spark: SparkSession, root: str) -> DataFrame:
    """A greeting per user, computed by user code over each partition."""

    # Defined locally so it ships to Python workers by value.
    def greet(batches):
        for pdf in batches:
            yield pdf.assign(greeting="hello" + pdf["user_id"].astype("int64").astype(str))[["user_id", "greeting"]]

    return relational.map_partitions(_users(spark, root).select("user_id"), greet, "user_id bigint, greeting string")
