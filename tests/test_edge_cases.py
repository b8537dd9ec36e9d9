"""Hand-worked cases for the decisions the jobs take on odd input."""

import pytest

from clicklens.operators import (
    cells,
    filters,
    graph,
    scores,
    sessions,
    snapshots,
    traffic,
)
from clicklens.operators.cleaning import unpack_kv_records

ACTION_SCHEMA = (
    "date string, user_id bigint, session_id bigint, page_id bigint, action_time string, city_id bigint, "
    "search_keywords string, click_category_id string, click_product_id string, order_category_id string, "
    "order_product_id string, pay_category_id string, pay_product_id string"
)


def actions(spark, rows):
    """Rows given as dicts over the action-log columns; the rest are NULL."""
    cols = [c.split()[0] for c in ACTION_SCHEMA.split(", ")]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, ACTION_SCHEMA)


def test_common_friends(spark):
    lines = spark.createDataFrame([("A:B,C,D",), ("B:A,C",), ("E:C,D,D",)], "line string")
    got = {(r.user_a, r.user_b): r.friends for r in graph.common_friends(graph.friend_edges(lines)).collect()}
    assert got == {("A", "B"): ["C"], ("A", "E"): ["C", "D"], ("B", "E"): ["C"]}


def test_common_friends_salted_matches_plain(spark):
    # Made-up lists where one friend is shared by everyone, forcing several
    # owner buckets for it.
    lines = [f"u{i}:hot,f{i % 7},f{i % 3}, u{(i + 1) % 40}" for i in range(40)]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    edges = graph.friend_edges(df)
    salted = {(r.user_a, r.user_b): r.friends for r in graph.common_friends(edges, cell_owners=5).collect()}
    plain = {(r.user_a, r.user_b): r.friends for r in graph.common_friends(edges, cell_owners=10_000).collect()}
    e = [(r.owner, r.friend) for r in edges.collect()]
    brute = {}
    for a, fa in e:
        for b, fb in e:
            if fa == fb and a < b:
                brute.setdefault((a, b), set()).add(fa)
    assert salted == plain == {k: sorted(v) for k, v in brute.items()}


def test_friend_edges_cleaning(spark):
    lines = spark.createDataFrame([("u1: u2, u2,u1,,",), ("u1:u3",), ("u4:",), ("u5",)], "line string")
    got = sorted((r.owner, r.friend) for r in graph.friend_edges(lines).collect())
    assert got == [("u1", "u2"), ("u1", "u3")]


def test_traffic_sorted_keeps_ties(spark):
    totals = spark.createDataFrame([("p1", 10, 20), ("p2", 20, 10), ("p3", 1, 1)], "phone string, up long, down long")
    got = [r.phone for r in traffic.traffic_sorted(totals).orderBy("position").collect()]
    assert got == ["p3", "p1", "p2"]


def test_flow_records_from_the_end(spark):
    # Made-up traffic lines: with and without optional host and category.
    lines = [
        "1\t13800000000\tdev\t1.1.1.1\thost\tcat\t3\t4\t100\t200\t200",
        "2\t13800000000\tdev\t1.1.1.1\t\t\t3\t4\t5\t6\t200\t\t",
        "3\t13900000000\tdev\t1.1.1.1\t3\t4\t-\t6\t200",
        "4\tshort",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = sorted(tuple(r) for r in traffic.traffic_totals(traffic.flow_records(df)).collect())
    assert got == [("13800000000", 105, 206, 311)]


def test_secondary_sort_layout(spark):
    pairs = spark.createDataFrame([("abc", 10), ("abd", 1), ("abc", 2)], "key string, value long")
    out = traffic.secondary_sort(pairs, partitions=3)
    parts = out.rdd.glom().collect()
    seen = {}
    for i, rows in enumerate(parts):
        keys = [(r.key, r.value) for r in rows]
        assert keys == sorted(keys)
        for k, _ in keys:
            assert seen.setdefault(k, i) == i
    assert sorted((r.key, r.seq, r.value) for r in out.collect()) == [("abc", 1, 2), ("abc", 2, 10), ("abd", 1, 1)]


def test_course_top_n_ties(spark):
    lines = spark.createDataFrame([(f"math\t{n}\t90",) for n in "dcba"] + [("math\te",), ("math\tf\tabsent",)],
                                  "line string")
    got = scores.course_top_n(scores.score_averages(lines), 3).orderBy("rank").collect()
    assert [r.name for r in got] == ["a", "b", "c"]


def test_score_averages_without_scores_is_null(spark):
    lines = spark.createDataFrame([("math\tx",), ("math\ty\t1\t2",), ("math\tz\t1.5\t-0.5",)], "line string")
    got = {r.name: r.avg_score for r in scores.score_averages(lines).collect()}
    assert got == {"x": None, "y": 1.5, "z": 0.5}


def test_category_action_counts_one_row_feeds_two(spark):
    df = actions(spark, [{"session_id": 1, "order_category_id": "1", "pay_category_id": "2", "click_category_id": "Null"}])
    got = sorted(tuple(r) for r in sessions.category_action_counts(df).collect())
    assert got == [(1, 0, 1, 0), (2, 0, 0, 1)]


def test_session_step_distribution(spark):
    rows = []
    for sid, n in enumerate([1, 3, 4, 6, 7, 9, 10, 29, 30, 59, 60]):
        rows += [{"session_id": sid, "action_time": "2026-11-01 00:00:00"}] * n
    got = {r.bucket: r.sessions for r in sessions.session_step_distribution(actions(spark, rows)).collect()}
    assert got == {"1_3": 2, "4_6": 2, "7_9": 2, "10_29": 2, "30_59": 2, "60": 1}


def test_session_duration_distribution(spark):
    rows = []
    for sid, secs in enumerate([0, 1, 3, 4, 1799, 1800]):
        rows.append({"session_id": sid, "action_time": "2026-11-01 00:00:00"})
        m, s = divmod(secs, 60)
        rows.append({"session_id": sid, "action_time": f"2026-11-01 00:{m:02d}:{s:02d}"})
    rows.append({"session_id": 99, "action_time": "bad"})
    got = {r.bucket: (r.sessions, r.ratio) for r in sessions.session_duration_distribution(actions(spark, rows)).collect()}
    assert got["0s"][0] == 2 and got["1s_4s"][0] == 2 and got["4s_7s"][0] == 1
    assert got["10m_30m"][0] == 1 and got["30m"][0] == 1
    assert sum(v[0] for v in got.values()) == 7 and len(got) == 10
    assert sum(v[1] for v in got.values()) == pytest.approx(1.0)


def test_filter_optional_range_missing_bound(spark):
    df = spark.createDataFrame([(10,), (30,), (None,)], "age int")
    assert filters.filter_optional_range(df, "age", 20, None).count() == 3
    assert filters.filter_optional_range(df, "age", "", 40).count() == 3
    assert [r.age for r in filters.filter_optional_range(df, "age", 20, 40).collect()] == [30]


def test_filter_optional_overlap_and_equal(spark):
    df = spark.createDataFrame([("teacher", "male"), ("Teacher", "Male"), (None, None)], "p string, s string")
    assert filters.filter_optional_overlap(df, "p", "teacher,chef").count() == 1
    assert filters.filter_optional_overlap(df, "p", None).count() == 3
    assert filters.filter_optional_equal(df, "s", "male").count() == 1
    assert filters.filter_optional_equal(df, "s", "").count() == 3


def test_unpack_kv_records(spark):
    df = spark.createDataFrame([("a=1|a=2",), ("a=|a=3",), ("a=x=y",)], "r string")
    got = [r.a for r in unpack_kv_records(df, "r", {"a": "a"}).collect()]
    assert got == ["1", "3", None]


def test_session_filter_user_and_keyword_filters(spark):
    acts = actions(spark, [
        {"session_id": 1, "user_id": 10, "search_keywords": "tea,cake", "date": "2026-11-02"},
        {"session_id": 1, "user_id": 10, "click_category_id": "5", "date": "2026-11-02"},
        {"session_id": 2, "user_id": 11, "search_keywords": "Tea", "date": "2026-11-02"},
        {"session_id": 3, "user_id": 99, "search_keywords": "tea", "date": "2026-11-02"},
    ])
    users = spark.createDataFrame([(10, 30, "teacher", "X", "male"), (11, 30, "teacher", "X", "male")],
                                  "user_id bigint, age int, professional string, city string, sex string")
    p = sessions.SessionParams(keywords="tea", category_ids="5,7", start_age="20", end_age="40", sex="male")
    assert [r.session_id for r in sessions.session_filter(acts, users, p).collect()] == [1]
    p2 = sessions.SessionParams(keywords="tea")
    assert sorted(r.session_id for r in sessions.session_filter(acts, users, p2).collect()) == [1, 3]


def test_cells_delete_column_exposes_previous(spark):
    c = spark.createDataFrame([("r", "info", "email", 1, "x"), ("r", "info", "email", 2, "y")],
                              "row_key string, family string, qualifier string, ts long, value string")
    named = c.select(*cells.CELL).distinct()
    latest = cells.scan_latest(cells.cells_delete_column(c, named)).collect()
    assert [(r.value, r.ts) for r in latest] == [("x", 1)]
    assert cells.cells_delete_column(c, named, all_versions=True).count() == 0


def test_cells_put_replaces_same_version(spark):
    schema = "row_key string, family string, qualifier string, ts long, value string"
    c = spark.createDataFrame([("r", "s", "q", 1, "a"), ("r", "s", "q", 2, "b")], schema)
    puts = spark.createDataFrame([("r", "s", "q", 1, "p1"), ("r", "s", "q", 1, "p2"), ("r", "s", "q", 3, "c")], schema)
    got = sorted((r.ts, r.value) for r in cells.cells_put(c, puts).collect())
    assert got == [(1, "p2"), (2, "b"), (3, "c")]


def test_cells_latest_breaks_ties_by_value(spark):
    c = spark.createDataFrame([("r", "f", "q", 5, "a"), ("r", "f", "q", 5, "b"), ("r", "f", "q", 4, "z")],
                              "row_key string, family string, qualifier string, ts long, value string")
    assert [(r.value, r.ts) for r in cells.scan_latest(c).collect()] == [("b", 5)]


def test_snapshot_diff(spark):
    old = spark.createDataFrame([("a", "1"), ("b", "2")], "key string, value string")
    new = spark.createDataFrame([("b", "3"), ("c", "4")], "key string, value string")
    got = sorted(tuple(r) for r in snapshots.snapshot_diff(old, new).collect())
    assert got == [("a", "removed", "1", None), ("b", "changed", "2", "3"), ("c", "added", None, "4")]


def test_snapshot_apply_changes(spark):
    snap = spark.createDataFrame([("a", "1"), ("b", "2"), ("keep", "k")], "key string, value string")
    changes = spark.createDataFrame(
        [("a", 1, "delete", ""), ("b", 5, "set", "x"), ("b", 5, "delete", ""), ("c", 2, "set", "y"),
         ("missing", 3, "delete", "")],
        "key string, seq long, op string, value string",
    )
    got = sorted(tuple(r) for r in snapshots.snapshot_apply_changes(snap, changes).collect())
    assert got == [("b", "x"), ("c", "y"), ("keep", "k")]


def test_common_friends_never_shuffles_pairs(spark, monkeypatch):
    # Made-up lists: everyone lists one friend, so the pairs far outnumber the lists.
    lines = spark.createDataFrame([(f"u{i:03}:hot,f{i % 50},ü{i % 9}",) for i in range(300)], "line string")
    monkeypatch.setattr(graph, "PAIRS_AT_ONCE", 100)
    pairs = graph.common_friends(graph.friend_edges(lines))
    got = {(r.user_a, r.user_b): r.friends for r in pairs.collect()}
    lists = {f"u{i:03}": {"hot", f"f{i % 50}", f"ü{i % 9}"} for i in range(300)}
    assert got == {(a, b): sorted(lists[a] & lists[b]) for a in lists for b in lists if a < b}
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "user_a" not in "".join(x for x in plan.splitlines() if "Exchange" in x)
