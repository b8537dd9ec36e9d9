"""Task-driven session and product reports: every task in one plan."""

import io
import json
import os
from contextlib import redirect_stdout

import pytest
from clicklens.plans import sessions as session_plans
from clicklens.sources import read_table

ACTION_SCHEMA = (
    "date string, user_id bigint, session_id bigint, page_id bigint, action_time string, city_id bigint, "
    "search_keywords string, click_category_id string, click_product_id string, order_category_id string, "
    "order_product_id string, pay_category_id string, pay_product_id string"
)


def _actions(spark, rows):
    cols = [c.split()[0] for c in ACTION_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], ACTION_SCHEMA)


def _task(task_id, params, task_type="session"):
    text = None if params is None else json.dumps({k: [v] for k, v in params.items()})
    return (task_id, f"task {task_id}", task_type, text)


def _root(spark, scratch):
    """A small table folder with odd rows: a slash-written load date, a user
    without a profile, a zero-padded category id and a malformed date bound."""
    root = os.path.join(scratch, "tables")
    acts = _actions(spark, [
        {"date": "2026-11-02", "session_id": 1, "user_id": 10, "search_keywords": "tea,cake",
         "action_time": "2026-11-02 10:00:00"},
        {"date": "2026-11-02", "session_id": 1, "user_id": 10, "click_category_id": "5",
         "action_time": "2026-11-02 10:00:05"},
        {"date": "2026-11-03", "session_id": 2, "user_id": 11, "search_keywords": "Tea", "click_category_id": "7"},
        {"date": "2026-11-03", "session_id": 3, "user_id": 99, "search_keywords": "tea"},
        {"date": "2026-11-05", "session_id": 4, "user_id": 12, "click_category_id": "07", "city_id": 1,
         "click_product_id": "3"},
        {"date": "2026/11/04", "session_id": 5, "user_id": 10, "click_category_id": "5"},
    ])
    acts.write.parquet(f"{root}/user_visit_action.parquet")
    spark.createDataFrame(
        [(10, 30, "teacher", "X", "male"), (11, 30, "teacher", "X", "male"), (12, 50, "chef", "Y", "female")],
        "user_id bigint, age int, professional string, city string, sex string",
    ).write.parquet(f"{root}/user_info.parquet")
    spark.createDataFrame([(1, "c1", "north")], "city_id bigint, city_name string, area string").write.parquet(
        f"{root}/city_info.parquet")
    tasks = [
        _task(1, None),
        _task(2, {"startDate": "2026-11-02", "endDate": "2026-11-03", "keywords": "tea"}),
        _task(3, {"startDate": "garbage"}),
        _task(4, {"categoryIds": "7,x"}),
        _task(5, {"startAge": "20", "endAge": "40", "sex": "male"}),
        _task(6, {"cities": "Y", "endDate": "2026-11-05"}),
        _task(7, {"startDate": "2026-11-05", "endDate": "2026-11-05"}, "product"),
        _task(8, {"startAge": "20"}),
    ]
    spark.createDataFrame(tasks, "task_id bigint, task_name string, task_type string, task_param string").write.parquet(
        f"{root}/task.parquet")
    return root


def test_all_session_tasks_in_one_plan(spark, scratch):
    root = _root(spark, scratch)
    got = {(r.task_id, r.session_id) for r in session_plans.session_filter(spark, root).collect()}
    want = {(1, s) for s in range(1, 6)}
    want |= {(2, 1), (2, 3)}                   # 'Tea' differs from 'tea'
    want |= {(4, 2), (4, 4)}                   # '07' is category 7; 'x' is not an id
    want |= {(5, 1), (5, 2), (5, 5)}           # user 99 has no profile
    want |= {(6, 4)}                           # the slash date fails the end bound
    want |= {(8, s) for s in range(1, 6)}      # one age bound alone filters nothing
    assert got == want
    one = session_plans.session_filter(spark, root, task_id=2).collect()
    assert sorted((r.task_id, r.session_id, r.user_id) for r in one) == [(2, 1, 10), (2, 3, 99)]


def test_task_reports_prune_partitions_at_run_time(spark, small_root, scratch):
    root = os.path.join(scratch, "partitioned")
    for name in ("task", "user_info"):
        read_table(spark, small_root, name).write.parquet(f"{root}/{name}.parquet")
    read_table(spark, small_root, "user_visit_action").write.partitionBy("date").parquet(
        f"{root}/user_visit_action.parquet")
    df = session_plans.session_category_report(spark, root)
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    assert "dynamicpruningexpression" in buf.getvalue()
    flat = session_plans.session_category_report(spark, small_root)
    assert sorted(tuple(r) for r in df.collect()) == sorted(tuple(r) for r in flat.collect())


def test_one_task_pushes_its_date_span_to_the_scan(spark, scratch):
    root = _root(spark, scratch)
    df = session_plans.session_category_report(spark, root, task_id=2)
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    p = buf.getvalue()
    assert "GreaterThanOrEqual(date,2026-11-02)" in p and "LessThanOrEqual(date,2026-11-03)" in p
    assert [(r.task_id, r.category_id) for r in df.collect()] == [(2, 5)]


def test_tasks_meet_days_of_sessions_not_actions(spark, small_root, scratch):
    """However many tasks overlap, what is repeated for each is a row per day
    and session; both reports read these rows from one stored pass."""
    tasks = session_plans.SessionTasks(spark, small_root, store=f"{scratch}/days")
    log = read_table(spark, small_root, "user_visit_action")
    sessions = log.select("date", "session_id").distinct()
    assert tasks.days.count() <= sessions.count() < log.count()
    assert tasks.rows.count() == tasks.days.join(tasks.task_days, "date").count()
    for report in (tasks.length_shares(), tasks.top_categories()):
        files = {f.rsplit("/", 2)[-2] for f in report.inputFiles()}
        assert "days" in files


def test_log_is_aggregated_once_for_tasks_with_and_without_user_filters(spark, scratch):
    root = _root(spark, scratch)
    # User 10 has two profiles, one user has none and one profile lacks its id.
    more = spark.createDataFrame([(10, 35, "cook", "Z", "male"), (None, 30, "cook", "Y", "male")], read_table(spark, root, "user_info").schema)
    more.write.mode("append").parquet(f"{root}/user_info.parquet")
    kept = session_plans.session_filter(spark, root)
    got = sorted((r.task_id, r.session_id) for r in kept.where("task_id IN (1, 5, 6)").collect())
    # Only tasks that look at profiles count a session once per matching profile.
    assert got == [(1, s) for s in range(1, 6)] + [(5, 1), (5, 1), (5, 2), (5, 5), (5, 5), (6, 4)]
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("min(user_id") == 3  # per category, day and task
