"""Physical plan shapes the jobs rely on for scale."""

import io
import os
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from clicklens.operators import graph, scores
from clicklens.plans import relational, sessions
from clicklens.sources import read_table, scan_date_range


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def physical(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_date_range_is_pushed_to_the_scan(spark, small_root):
    p = plan(relational.scan_date_range(spark, small_root))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2026-11-10), LessThanOrEqual(date,2026-11-12)" in p


def test_date_range_prunes_partitions(spark, small_root, scratch):
    path = os.path.join(scratch, "actions")
    read_table(spark, small_root, "user_visit_action").write.partitionBy("date").parquet(path)
    df = scan_date_range(spark.read.parquet(path), "2026-11-10", "2026-11-12")
    p = plan(df)
    part_filters = [line for line in p.splitlines() if "PartitionFilters:" in line][0]
    assert "2026-11-10" in part_filters and "2026-11-12" in part_filters
    assert {r.date.isoformat() for r in df.select("date").distinct().collect()} == {
        "2026-11-10", "2026-11-11", "2026-11-12"}


def test_top_categories_prunes_columns_and_takes_top_k(spark, small_root):
    p = plan(sessions.top_categories(spark, small_root))
    assert "ReadSchema: struct<click_category_id:string,order_category_id:string,pay_category_id:string>" in p
    assert "TakeOrderedAndProject" in p
    assert "partial_count" in p


def test_profile_join_is_broadcast_after_check(spark, small_root):
    assert "BroadcastHashJoin" in plan(relational.join_inner(spark, small_root))


def test_top_n_per_course_limits_before_shuffle(spark, small_root):
    avgs = scores.score_averages(read_table(spark, small_root, "course_scores"))
    p = plan(scores.course_top_n(avgs, 3))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_common_friends_join_is_salted(spark, small_root):
    edges = graph.friend_edges(read_table(spark, small_root, "friend_lists"))
    p = plan(graph.common_friends(edges))
    assert "xxhash64(owner" in p and "sequence(0" in p


def test_no_row_at_a_time_python(spark, small_root):
    for job in (sessions.session_summary, sessions.top_categories, relational.join_anti, relational.sort_by_key):
        p = plan(job(spark, small_root))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_user_code_runs_as_arrow_batches(spark, small_root):
    p = plan(relational.map_partitions(spark, small_root))
    assert "MapInPandas" in p and "BatchEvalPython" not in p


def test_global_position_sorts_once(spark, small_root):
    p = plan(relational.sort_by_key(spark, small_root))
    assert p.count("rangepartitioning") == 0  # sorted once into the checkpoint
    assert "BroadcastHashJoin" in p


def test_aggregates_are_partial(spark, small_root):
    for job in (sessions.session_steps, sessions.category_universe):
        p = plan(job(spark, small_root))
        assert "partial_" in p or "HashAggregate" in p
    acts = read_table(spark, small_root, "user_visit_action")
    assert "partial_count" in plan(acts.groupBy("session_id").agg(F.count(F.lit(1))))


def test_bucketed_action_log_skips_the_session_shuffle(spark, small_root, scratch):
    import uuid

    from clicklens.operators import sessions as ops
    from clicklens.sources.layout import write_bucketed

    name = f"actions_{uuid.uuid4().hex[:8]}"
    acts = read_table(spark, small_root, "user_visit_action")
    table = write_bucketed(acts, name, os.path.join(scratch, name), "session_id", 4)
    p = physical(ops.session_steps(table))
    assert "Exchange hashpartitioning(session_id" not in p and "Bucketed: true" in p
    assert "Exchange hashpartitioning(session_id" in physical(ops.session_steps(acts))
    got = sorted(tuple(r) for r in ops.session_steps(table).collect())
    assert got == sorted(tuple(r) for r in ops.session_steps(acts).collect())


def test_page_conversion_has_no_cross_join(spark, small_root):
    p = plan(sessions.page_conversion(spark, small_root))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    # No window keyed by session: a long session never sits in one task.
    assert "windowspecdefinition(session_id" not in p and "lag(" not in p


def test_page_jumps_split_a_hot_session(spark):
    from clicklens.operators import sessions as ops

    # Made-up log: session 1 holds most actions, with repeated times; one
    # time does not parse and is left out.
    rows = [(1, (i * 7) % 5 + 1, f"2026-11-01 10:{i // 60:02d}:{i % 60:02d}") for i in range(0, 3000, 2)]
    rows += [(1, 3, "2026-11-01 10:00:00"), (1, 2, "bad time")]
    rows += [(s, p, f"2026-11-01 11:00:0{p}") for s in (2, 3) for p in (1, 2, 4)]
    df = spark.createDataFrame(rows, "session_id bigint, page_id bigint, action_time string").repartition(7)
    got = sorted(tuple(r) for r in ops.page_jumps(df).collect())
    want = []
    timed = sorted((s, t, p) for s, p, t in rows if t != "bad time")
    for (s1, _, p1), (s2, _, p2) in zip(timed, timed[1:]):
        if s1 == s2:
            want.append((s1, p1, p2))
    assert got == sorted(want)
