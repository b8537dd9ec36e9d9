"""The twelve transformations with recorded expected results."""

from collections import Counter

from pyspark.sql import functions as F

from clicklens.operators import relational


def test_project_map(spark):
    df = spark.createDataFrame([("AAA",), ("BBB",), ("CCC",)], "s string")
    got = [r[0] for r in df.select(F.concat(F.lit("www"), "s")).collect()]
    assert sorted(got) == ["wwwAAA", "wwwBBB", "wwwCCC"]


def test_filter_rows(spark):
    got = [r[0] for r in spark.range(1, 10).where(F.col("id") % 2 == 0).collect()]
    assert sorted(got) == [2, 4, 6, 8]


def test_group_collect(spark):
    df = spark.createDataFrame(list(zip([1, 2, 3, 1, 2, 3], "abcdef")), "k int, v string")
    got = {r.k: r.v for r in df.groupBy("k").agg(F.array_sort(F.collect_list("v")).alias("v")).collect()}
    assert got == {1: ["a", "d"], 2: ["b", "e"], 3: ["c", "f"]}


def test_sum_by_key(spark):
    df = spark.createDataFrame([(1, 10), (2, 20), (3, 30), (1, 91), (2, 82), (3, 73)], "k int, v int")
    got = {r.k: r.t for r in df.groupBy("k").agg(F.sum("v").alias("t")).collect()}
    assert got == {1: 101, 2: 102, 3: 103}


def test_sort_by_key_positions(spark):
    df = spark.createDataFrame([(5, "eee"), (4, "ddd"), (1, "aaa"), (2, "bbb"), (3, "ccc")], "k int, v string")
    got = relational.with_position(df, ["k"]).orderBy("position").collect()
    assert [(r.position, r.k) for r in got] == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]


def test_join_inner(spark):
    left = spark.createDataFrame([(1, "aaa"), (2, "bbb"), (3, "ccc"), (4, "dddd")], "k int, name string")
    right = spark.createDataFrame([(1, 100), (2, 90), (3, 80), (4, 70)], "k int, score int")
    got = sorted(tuple(r) for r in relational.join_dimension(left, right, "k").collect())
    assert got == [(1, "aaa", 100), (2, "bbb", 90), (3, "ccc", 80), (4, "dddd", 70)]


def test_cogroup_lists(spark):
    names = spark.createDataFrame(list(zip([1, 2, 3, 1, 2, 3], ["aaa", "bbb", "ccc", "AAA", "BBB", "CCC"])),
                                  "k int, name string")
    scores = spark.createDataFrame(list(zip([1, 2, 3, 1, 2, 3], [80, 80, 90, 20, 90, 80])), "k int, score int")
    got = {r.k: (r.lefts, r.rights) for r in relational.cogroup_lists(names, scores, "k", "name", "score").collect()}
    assert got == {1: (["AAA", "aaa"], [20, 80]), 2: (["BBB", "bbb"], [80, 90]), 3: (["CCC", "ccc"], [80, 90])}


def test_intersect_distinct(spark):
    a = spark.range(1, 7).withColumnRenamed("id", "k")
    b = spark.range(3, 10).withColumnRenamed("id", "k")
    assert sorted(r.k for r in relational.intersect_keys(a, b, "k").collect()) == [3, 4, 5, 6]


def test_union_all(spark):
    a = spark.range(1, 7)
    b = spark.range(3, 9)
    got = Counter(r.id for r in relational.tagged_union([("a", a), ("b", b)]).collect())
    assert sum(got.values()) == 12 and all(got[i] == 2 for i in range(3, 7))


def test_join_cross(spark):
    a = spark.createDataFrame([(1,), (2,), (3,)], "n int")
    b = spark.createDataFrame([("a",), ("b",), ("c",)], "s string")
    assert a.crossJoin(F.broadcast(b)).count() == 9


def test_map_partitions(spark):
    def hello(batches):
        for pdf in batches:
            yield pdf.assign(s="hello" + pdf["id"].astype(str))[["s"]]

    got = relational.map_partitions(spark.range(1, 9).repartition(3), hello, "s string").collect()
    assert sorted(r.s for r in got) == [f"hello{i}" for i in range(1, 9)]
