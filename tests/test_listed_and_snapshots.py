"""Anti-joins with long lists, and snapshots compared by checksums."""

import random

import pytest

from clicklens.operators import relational, snapshots
from clicklens.plans import relational as jobs
from clicklens.sources import read_table


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_unlisted_rows_stay_whatever_the_length_of_the_list(spark, broadcast_rows):
    rows = [(i % 50 if i % 7 else None, f"row {i % 20}") for i in range(400)]
    listed = [(i,) for i in range(0, 60, 3)] * 2 + [(None,)]
    got = relational.without_listed(
        spark.createDataFrame(rows, "id bigint, note string").select("note", "id"),
        spark.createDataFrame(listed, "id bigint"), "id", broadcast_rows,
    )
    assert got.columns == ["note", "id"]
    want = [(note, i) for i, note in rows if i is None or i % 3]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_empty_lists_and_other_key_types(spark, broadcast_rows):
    rows = spark.range(10)
    assert relational.without_listed(rows, rows.limit(0), "id", broadcast_rows).count() == 10
    narrow = rows.where("id < 4").selectExpr("cast(id AS int) AS id")
    assert relational.without_listed(rows, narrow, "id", broadcast_rows).count() == 6


def test_the_bitmap_misses_no_listed_key_and_doubts_few_others(spark):
    listed = spark.range(0, 400_000, 4)
    marked = relational.possibly_listed(spark.range(400_000), listed, "id")
    counts = {(r.hit, r._maybe): r["count"] for r in marked.selectExpr("id % 4 = 0 AS hit", "_maybe").groupBy("hit", "_maybe").count().collect()}
    assert counts[(True, True)] == 100_000 and (True, False) not in counts
    assert counts[(False, True)] < 3000
    # A full bitmap leaves every row in doubt, and loses none.
    assert relational.possibly_listed(spark.range(1000), listed, "id", bits=64).where("_maybe").count() == 1000


def test_both_ways_give_the_same_actions(spark, small_root):
    actions, listed = read_table(spark, small_root, "user_visit_action"), read_table(spark, small_root, "ad_blocklist")
    long = relational.without_listed(actions, listed, "user_id", broadcast_rows=0)
    short = jobs.join_anti(spark, small_root)
    assert long.count() == short.count() > 0
    assert long.select(*short.columns).exceptAll(short).count() == 0


def _changes(old, new):
    for key in old.keys() | new.keys():
        if key not in new:
            yield key, "removed", old[key], None
        elif key not in old:
            yield key, "added", None, new[key]
        elif old[key] != new[key]:
            yield key, "changed", old[key], new[key]


@pytest.mark.parametrize("buckets", [1, 16, 1 << 16])
def test_snapshot_changes_match_a_plain_comparison(spark, buckets):
    rng = random.Random(buckets)
    old = {f"k{i}": rng.choice(["", "a", "b", None]) for i in range(300)} | {None: "same"}
    new = {k: v for k, v in old.items() if k is None or rng.random() > 0.1} | {"k3": "x", "k4": None, "new": "", "none": None}
    frames = [spark.createDataFrame(list(s.items()), "key string, value string") for s in (old, new)]
    got = snapshots.snapshot_diff(*frames, buckets=buckets).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, _changes(old, new)))


def test_only_buckets_that_differ_are_joined(spark):
    old = spark.range(20_000).selectExpr("cast(id AS string) AS key", "cast(id * 2 AS string) AS value")
    new = old.selectExpr("key", "CASE WHEN key IN ('5', '77') THEN 'other' ELSE value END AS value").repartition(5)
    assert snapshots.differing_buckets(old, old.repartition(3), "key", "value", 1024).count() == 0
    assert snapshots.differing_buckets(old, new, "key", "value", 1024).count() == 2
    assert sorted(r.key for r in snapshots.snapshot_diff(old, new).collect()) == ["5", "77"]
    # Two entries that swap their values differ, though the values are the same.
    swapped = old.selectExpr("key", "CASE key WHEN '1' THEN '4' WHEN '2' THEN '2' ELSE value END AS value")
    assert snapshots.snapshot_diff(old, swapped, buckets=1).count() == 2
