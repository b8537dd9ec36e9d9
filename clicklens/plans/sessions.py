"""Session-analysis jobs over the action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import sessions as ops
from clicklens.plans.products import read_by_task, write_by_task
from clicklens.plans.tasks import days_of_tasks, flatten_json_params, report_tasks, task_rows, task_scope
from clicklens.sources import read_table, scan_date_range, work_dir

ACTION_COLUMNS = [
    "date",
    "user_id",
    "session_id",
    "page_id",
    "action_time",
    "city_id",
    "search_keywords",
    "click_category_id",
    "click_product_id",
    "order_category_id",
    "order_product_id",
    "pay_category_id",
    "pay_product_id",
]


def actions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_visit_action")


# Valid category ids in their three roles, shared by the category queries.
_CATEGORY_ROLES_SQL = """
roles AS (
    SELECT 'click' AS role, click_category_id AS raw FROM user_visit_action
    UNION ALL SELECT 'order', order_category_id FROM user_visit_action
    UNION ALL SELECT 'pay', pay_category_id FROM user_visit_action
),
valid AS (
    SELECT role, TRY_CAST(raw AS BIGINT) AS category_id
    FROM roles WHERE regexp_full_match(raw, '[0-9]+')
),
counts AS (
    SELECT category_id,
           count(*) FILTER (WHERE role = 'click') AS click_count,
           count(*) FILTER (WHERE role = 'order') AS order_count,
           count(*) FILTER (WHERE role = 'pay') AS pay_count
    FROM valid WHERE category_id IS NOT NULL GROUP BY category_id
)"""

CATEGORY_ACTION_COUNTS_SQL = f"""
WITH {_CATEGORY_ROLES_SQL}
SELECT category_id, click_count, order_count, pay_count FROM counts
"""

TOP_CATEGORIES_SQL = f"""
WITH {_CATEGORY_ROLES_SQL},
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC,
                                   pay_count DESC, category_id) AS INTEGER) AS rank,
           category_id, click_count, order_count, pay_count
    FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
"""

CATEGORY_UNIVERSE_SQL = f"""
WITH {_CATEGORY_ROLES_SQL}
SELECT DISTINCT category_id FROM valid WHERE category_id IS NOT NULL
"""

SESSION_STEPS_SQL = """
SELECT session_id, count(*) AS step_length FROM user_visit_action GROUP BY session_id
"""

_STRICT_TS_SQL = "try_strptime(action_time, '%Y-%m-%d %H:%M:%S')"

SESSION_STEP_DISTRIBUTION_SQL = """
WITH s AS (SELECT session_id, count(*) AS n FROM user_visit_action GROUP BY session_id),
b AS (
    SELECT CASE WHEN n <= 3 THEN '1_3' WHEN n <= 6 THEN '4_6' WHEN n <= 9 THEN '7_9'
                WHEN n <= 29 THEN '10_29' WHEN n <= 59 THEN '30_59' ELSE '60' END AS bucket
    FROM s
),
names(bucket) AS (VALUES ('1_3'), ('4_6'), ('7_9'), ('10_29'), ('30_59'), ('60'))
SELECT names.bucket, CAST(count(b.bucket) AS BIGINT) AS sessions,
       count(b.bucket) / (SELECT count(*) FROM s)::DOUBLE AS ratio
FROM names LEFT JOIN b USING (bucket) GROUP BY names.bucket
"""

SESSION_DURATION_DISTRIBUTION_SQL = f"""
WITH s AS (
    SELECT session_id,
           coalesce(epoch(max({_STRICT_TS_SQL})) - epoch(min({_STRICT_TS_SQL})), 0) AS v
    FROM user_visit_action GROUP BY session_id
),
b AS (
    SELECT CASE WHEN v < 1 THEN '0s' WHEN v < 4 THEN '1s_4s' WHEN v < 7 THEN '4s_7s'
                WHEN v < 10 THEN '7s_10s' WHEN v < 30 THEN '10s_30s' WHEN v < 60 THEN '30s_60s'
                WHEN v < 180 THEN '1m_3m' WHEN v < 600 THEN '3m_10m' WHEN v < 1800 THEN '10m_30m'
                ELSE '30m' END AS bucket
    FROM s
),
names(bucket) AS (VALUES ('0s'), ('1s_4s'), ('4s_7s'), ('7s_10s'), ('10s_30s'), ('30s_60s'),
                         ('1m_3m'), ('3m_10m'), ('10m_30m'), ('30m'))
SELECT names.bucket, CAST(count(b.bucket) AS BIGINT) AS sessions,
       count(b.bucket) / (SELECT count(*) FROM s)::DOUBLE AS ratio
FROM names LEFT JOIN b USING (bucket) GROUP BY names.bucket
"""

SESSION_SUMMARY_SQL = f"""
WITH kw AS (
    SELECT session_id, coalesce(list_sort(list_distinct(list_filter(flatten(list(string_split(search_keywords, ','))),
                                                           lambda x: x <> ''))), []) AS keywords
    FROM user_visit_action GROUP BY session_id
)
SELECT a.session_id, min(user_id) AS user_id,
       min({_STRICT_TS_SQL}) AS start_time,
       CAST(coalesce(epoch(max({_STRICT_TS_SQL})) - epoch(min({_STRICT_TS_SQL})), 0) AS BIGINT) AS visit_length,
       count(*) AS step_length,
       any_value(kw.keywords) AS keywords,
       coalesce(list_sort(list_distinct(list(TRY_CAST(click_category_id AS BIGINT))
             FILTER (WHERE regexp_full_match(click_category_id, '[0-9]+')
                     AND TRY_CAST(click_category_id AS BIGINT) IS NOT NULL))), []) AS click_category_ids
FROM user_visit_action a JOIN kw USING (session_id)
GROUP BY a.session_id
"""


# Task parameters, the date-filtered rows of each session task and its kept
# sessions, shared by the three task-driven queries.
_TASK_SESSIONS_SQL = """
t AS (
    SELECT task_id,
           nullif(CASE WHEN json_valid(task_param) THEN json_extract_string(task_param, '$.startDate[0]') END, '') AS sd,
           nullif(CASE WHEN json_valid(task_param) THEN json_extract_string(task_param, '$.endDate[0]') END, '') AS ed,
           nullif(CASE WHEN json_valid(task_param) THEN json_extract_string(task_param, '$.startAge[0]') END, '') AS sa,
           nullif(CASE WHEN json_valid(task_param) THEN json_extract_string(task_param, '$.endAge[0]') END, '') AS ea,
           nullif(CASE WHEN json_valid(task_param) THEN json_extract_string(task_param, '$.professionals[0]') END, '') AS profs,
           nullif(CASE WHEN json_valid(task_param) THEN json_extract_string(task_param, '$.cities[0]') END, '') AS cities,
           nullif(CASE WHEN json_valid(task_param) THEN json_extract_string(task_param, '$.sex[0]') END, '') AS sex,
           nullif(CASE WHEN json_valid(task_param) THEN json_extract_string(task_param, '$.keywords[0]') END, '') AS kws,
           nullif(CASE WHEN json_valid(task_param) THEN json_extract_string(task_param, '$.categoryIds[0]') END, '') AS cats
    FROM task WHERE task_type = 'session'
),
r AS (
    SELECT t.task_id, t.kws, t.cats, a.*
    FROM t JOIN user_visit_action a
      ON (t.sd IS NULL OR CAST(a.date AS DATE) >= CAST(t.sd AS DATE))
     AND (t.ed IS NULL OR CAST(a.date AS DATE) <= CAST(t.ed AS DATE))
),
s AS (
    SELECT r.task_id, r.session_id, min(r.user_id) AS user_id,
           bool_or(list_has_any(string_split(r.search_keywords, ','), string_split(r.kws, ','))) AS kw_hit,
           bool_or(regexp_full_match(r.click_category_id, '[0-9]+') AND list_contains(
               list_transform(list_filter(string_split(r.cats, ','), lambda x: regexp_full_match(x, '[0-9]+')),
                              lambda x: TRY_CAST(x AS BIGINT)),
               TRY_CAST(r.click_category_id AS BIGINT))) AS cat_hit
    FROM r
    GROUP BY r.task_id, r.session_id
),
kept AS (
    SELECT s.task_id, s.session_id, s.user_id
    FROM s JOIN t USING (task_id) LEFT JOIN user_info u ON u.user_id = s.user_id
    WHERE (t.kws IS NULL OR coalesce(s.kw_hit, false))
      AND (t.cats IS NULL OR coalesce(s.cat_hit, false))
      AND (TRY_CAST(t.sa AS INT) IS NULL OR TRY_CAST(t.ea AS INT) IS NULL
           OR coalesce(u.age BETWEEN TRY_CAST(t.sa AS INT) AND TRY_CAST(t.ea AS INT), false))
      AND (t.profs IS NULL OR coalesce(list_contains(string_split(t.profs, ','), u.professional), false))
      AND (t.cities IS NULL OR coalesce(list_contains(string_split(t.cities, ','), u.city), false))
      AND (t.sex IS NULL OR coalesce(u.sex = t.sex, false))
)"""

SESSION_FILTER_SQL = f"""
WITH {_TASK_SESSIONS_SQL}
SELECT task_id, session_id, user_id FROM kept
"""

SESSION_CATEGORY_REPORT_SQL = f"""
WITH {_TASK_SESSIONS_SQL},
roles AS (
    SELECT r.task_id, x.role, x.raw
    FROM r SEMI JOIN kept ON kept.task_id = r.task_id AND kept.session_id = r.session_id,
    LATERAL (VALUES ('click', r.click_category_id), ('order', r.order_category_id),
                    ('pay', r.pay_category_id)) AS x(role, raw)
),
counts AS (
    SELECT task_id, TRY_CAST(raw AS BIGINT) AS category_id,
           count(*) FILTER (WHERE role = 'click') AS click_count,
           count(*) FILTER (WHERE role = 'order') AS order_count,
           count(*) FILTER (WHERE role = 'pay') AS pay_count
    FROM roles WHERE regexp_full_match(raw, '[0-9]+') AND TRY_CAST(raw AS BIGINT) IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT task_id, CAST(row_number() OVER (PARTITION BY task_id ORDER BY click_count DESC,
               order_count DESC, pay_count DESC, category_id) AS INTEGER) AS rank,
           category_id, click_count, order_count, pay_count
    FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
"""

SESSION_AGGREGATE_REPORT_SQL = f"""
WITH {_TASK_SESSIONS_SQL},
lengths AS (
    SELECT r.task_id, r.session_id, count(*) AS steps,
           coalesce(epoch(max({_STRICT_TS_SQL})) - epoch(min({_STRICT_TS_SQL})), 0) AS v
    FROM r SEMI JOIN kept ON kept.task_id = r.task_id AND kept.session_id = r.session_id
    GROUP BY r.task_id, r.session_id
),
labelled AS (
    SELECT task_id, 'step_length' AS kind,
           CASE WHEN steps <= 3 THEN '1_3' WHEN steps <= 6 THEN '4_6' WHEN steps <= 9 THEN '7_9'
                WHEN steps <= 29 THEN '10_29' WHEN steps <= 59 THEN '30_59' ELSE '60' END AS bucket
    FROM lengths
    UNION ALL
    SELECT task_id, 'visit_length',
           CASE WHEN v < 1 THEN '0s' WHEN v < 4 THEN '1s_4s' WHEN v < 7 THEN '4s_7s'
                WHEN v < 10 THEN '7s_10s' WHEN v < 30 THEN '10s_30s' WHEN v < 60 THEN '30s_60s'
                WHEN v < 180 THEN '1m_3m' WHEN v < 600 THEN '3m_10m' WHEN v < 1800 THEN '10m_30m'
                ELSE '30m' END
    FROM lengths
),
names(kind, bucket) AS (VALUES ('step_length', '1_3'), ('step_length', '4_6'), ('step_length', '7_9'),
    ('step_length', '10_29'), ('step_length', '30_59'), ('step_length', '60'),
    ('visit_length', '0s'), ('visit_length', '1s_4s'), ('visit_length', '4s_7s'), ('visit_length', '7s_10s'),
    ('visit_length', '10s_30s'), ('visit_length', '30s_60s'), ('visit_length', '1m_3m'),
    ('visit_length', '3m_10m'), ('visit_length', '10m_30m'), ('visit_length', '30m')),
grid AS (SELECT t.task_id, names.kind, names.bucket FROM t, names),
totals AS (SELECT task_id, count(*) AS n FROM kept GROUP BY task_id)
SELECT g.task_id, g.kind, g.bucket, CAST(count(l.bucket) AS BIGINT) AS sessions,
       count(l.bucket) / nullif(any_value(coalesce(totals.n, 0)), 0)::DOUBLE AS ratio
FROM grid g
LEFT JOIN labelled l ON l.task_id = g.task_id AND l.kind = g.kind AND l.bucket = g.bucket
LEFT JOIN totals ON totals.task_id = g.task_id
GROUP BY g.task_id, g.kind, g.bucket
"""


def category_action_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.category_action_counts(actions(spark, root))


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    """The ten top categories over all logged actions."""
    return ops.top_categories(actions(spark, root), 10)


def category_universe(spark: SparkSession, root: str) -> DataFrame:
    return ops.category_universe(actions(spark, root))


def session_steps(spark: SparkSession, root: str) -> DataFrame:
    return ops.session_steps(actions(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.session_summary(actions(spark, root))


def session_step_distribution(spark: SparkSession, root: str) -> DataFrame:
    return ops.session_step_distribution(actions(spark, root))


def session_duration_distribution(spark: SparkSession, root: str) -> DataFrame:
    return ops.session_duration_distribution(actions(spark, root))


def flatten_task_params(spark: SparkSession, root: str) -> DataFrame:
    return flatten_json_params(read_table(spark, root, "task"))


# ---------------------------------------------------------------- task reports


class SessionTasks:
    """The session tasks (or just ``task_id``) and what they need of the log.

    The log is limited to the span of all date ranges and reduced to a row per
    day and session. With ``store``, those rows are written there once, so that
    several reports share one pass over the log."""

    def __init__(self, spark: SparkSession, root: str, task_id: int | None = None, store: str | None = None):
        tasks = report_tasks(spark, root, "session", task_id)
        self.filters, self.scope = ops.session_task_filters(tasks), task_scope(tasks)
        log = actions(spark, root)
        self.task_days = days_of_tasks(log, self.filters, self.scope)
        self.days = ops.session_days(scan_date_range(log, self.scope.start, self.scope.end), self.filters)
        if store:
            self.days.write.parquet(store)
            self.days = spark.read.parquet(store)
        self.rows = task_rows(self.days, self.task_days, self.scope)
        self.users = read_table(spark, root, "user_info")

    def kept(self, rows: DataFrame | None = None) -> DataFrame:
        rows = self.rows if rows is None else rows
        return ops.task_session_filter(rows, self.users, self.filters, self.scope.user_filters, self.scope.tasks)

    def top_categories(self) -> DataFrame:
        kept = self.kept(self.rows.where("NOT f_all"))
        ranked = ops.task_top_categories(self.days, self.task_days, self.rows, kept, 10)
        return ranked.select(F.col("task_id").cast("bigint"), *ranked.columns[1:])

    def length_shares(self) -> DataFrame:
        shares = ops.task_length_shares(self.kept(), self.filters, tasks_at_most=self.scope.tasks)
        return shares.select(F.col("task_id").cast("bigint"), "kind", "bucket", "sessions", "ratio")


def session_filter(spark: SparkSession, root: str, task_id: int | None = None) -> DataFrame:
    """Kept sessions of every session task (or of ``task_id``)."""
    return SessionTasks(spark, root, task_id).kept().select(F.col("task_id").cast("bigint"), "session_id", "user_id")


def session_category_report(spark: SparkSession, root: str, task_id: int | None = None) -> DataFrame:
    """Per session task: the ten top categories over the rows of its kept
    sessions."""
    return SessionTasks(spark, root, task_id).top_categories()


def session_aggregate_report(spark: SparkSession, root: str, task_id: int | None = None) -> DataFrame:
    """Per session task: share of kept sessions in each visit-length and
    step-length bucket (all buckets, empty ones 0)."""
    return SessionTasks(spark, root, task_id).length_shares()


def _stored(spark: SparkSession, root: str, report: DataFrame, output: str, task_id: int | None) -> DataFrame:
    """Write a report to ``output``, one folder per task, and read it back."""
    write_by_task(report, report_tasks(spark, root, "session", task_id), output)
    return read_by_task(spark, output, report.schema)


def run_aggregate_report(spark: SparkSession, root: str, output: str, task_id: int | None = None) -> DataFrame:
    """Write the bucket shares of every session task (or ``task_id``) to
    ``output``, one folder per task, and return what is stored there."""
    return _stored(spark, root, session_aggregate_report(spark, root, task_id), output, task_id)


def run_session_report(spark: SparkSession, root: str, output: str, task_id: int | None = None) -> DataFrame:
    """Run the whole session job for every session task (or ``task_id``) in one
    pass over the log: bucket shares go to ``{output}/aggregates`` and top
    categories, which are returned as stored, to ``{output}/top_categories``."""
    tasks = SessionTasks(spark, root, task_id, work_dir(spark, "session_days"))
    _stored(spark, root, tasks.length_shares(), f"{output}/aggregates", task_id)
    return _stored(spark, root, tasks.top_categories(), f"{output}/top_categories", task_id)


def session_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole session job for every task, into a new folder."""
    return run_session_report(spark, root, work_dir(spark, "session_report"))


def session_shares_job(spark: SparkSession, root: str) -> DataFrame:
    """The bucket shares of every session task, stored in a new folder."""
    return run_aggregate_report(spark, root, work_dir(spark, "session_shares"))


PAGE_FLOW = [1, 2, 3, 4, 5, 6, 7]


def page_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Conversion along the page flow 1 -> 2 -> ... -> 7."""
    return ops.page_conversion(actions(spark, root), PAGE_FLOW)


def top_category_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The ten sessions clicking most on each of the ten top categories."""
    return ops.top_category_sessions(actions(spark, root), 10, 10)


PAGE_CONVERSION_SQL = f"""
WITH timed AS (
    SELECT session_id, page_id, {_STRICT_TS_SQL} AS ts FROM user_visit_action WHERE {_STRICT_TS_SQL} IS NOT NULL
),
j AS (
    SELECT lag(page_id) OVER (PARTITION BY session_id ORDER BY ts, page_id) AS from_page, page_id AS to_page
    FROM timed
),
steps(step, from_page, to_page) AS (VALUES (1, 1, 2), (2, 2, 3), (3, 3, 4), (4, 4, 5), (5, 5, 6), (6, 6, 7)),
c AS (
    SELECT s.step, s.from_page, s.to_page, count(j.to_page) AS jumps
    FROM steps s LEFT JOIN j ON j.from_page = s.from_page AND j.to_page = s.to_page
    GROUP BY ALL
),
v AS (SELECT count(*) AS n FROM timed WHERE page_id = 1)
SELECT c.step, CAST(c.from_page AS BIGINT) AS from_page, CAST(c.to_page AS BIGINT) AS to_page, c.jumps,
       c.jumps / nullif(CASE WHEN c.step = 1 THEN (SELECT n FROM v) ELSE p.jumps END, 0)::DOUBLE AS rate
FROM c LEFT JOIN c p ON p.step = c.step - 1
"""

TOP_CATEGORY_SESSIONS_SQL = f"""
WITH {_CATEGORY_ROLES_SQL},
top AS (
    SELECT category_id FROM counts
    ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10
),
per AS (
    SELECT TRY_CAST(click_category_id AS BIGINT) AS category_id, session_id, count(*) AS clicks
    FROM user_visit_action
    WHERE regexp_full_match(click_category_id, '[0-9]+')
      AND TRY_CAST(click_category_id AS BIGINT) IN (SELECT category_id FROM top)
    GROUP BY ALL
),
r AS (
    SELECT category_id, CAST(row_number() OVER (PARTITION BY category_id ORDER BY clicks DESC, session_id) AS INTEGER)
               AS rank, session_id, clicks
    FROM per
)
SELECT * FROM r WHERE rank <= 10
"""
