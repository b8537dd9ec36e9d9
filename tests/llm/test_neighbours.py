"""Nearest neighbours against brute force. All vectors are made up."""

import numpy as np
from pyspark.sql import functions as F

from clicklens.llm import neighbours

SCHEMA = "vec_id bigint, embedding array<float>, list int, score string"


def brute_force(rows, asked, k):
    """Exact neighbours of the asked ids, the scores added column by column."""
    good = {i: v for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    ids = np.array(sorted(good))
    vectors = np.array([good[i] for i in ids], "f4").astype(float)
    for i in asked:
        if i in good:
            score = neighbours.inner_products(np.tile(vectors[ids == i], (len(ids), 1)), vectors)
            order = np.lexsort((ids, -score))
            yield i, [(int(ids[j]), float(score[j])) for j in order if ids[j] != i][:k]


def found(spark, rows, k=5, **options):
    table = spark.createDataFrame([(i, v, 0, "x") for i, v in rows], SCHEMA)
    out = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 4 == 0, k, **options).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_odd_vectors_copies_and_ties(spark):
    rng = np.random.default_rng(0)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(80)]
    rows += [(i, [1.0, *[0.0] * 5]) for i in range(100, 140)]  # more copies than neighbours asked for
    rows += [(200, None), (204, []), (208, [0.0] * 6), (212, [1.0, None, *[0.0] * 4]), (216, [float("nan")] * 6)]
    rows += [(220, [float("inf")] * 6), (224, [1.0, 2.0])]
    expected = dict(brute_force([r for r in rows if r[0] != 224], range(0, 240, 4), 5))
    assert found(spark, rows + rows[100:], lists=1) == expected
    assert found(spark, rows[:3]) == {0: dict(brute_force(rows[:3], [0], 5))[0]}
    assert found(spark, rows[:1]) == found(spark, []) == {}


def test_recall_over_many_lists_and_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_BYTES", 8 * 40 * 50)  # lists must be cut
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 40))
    rows = [(i, (centres[i % 7 % 12] + rng.normal(size=40) * rng.choice([0.3, 1])).tolist()) for i in range(3000)]
    got, hits = found(spark, rows, k=10), 0
    exact = dict(brute_force(rows, range(0, 3000, 4), 10))
    assert got.keys() == exact.keys() and all(len(x) == 10 for x in got.values())
    for i, best in exact.items():
        hits += len(set(best) & set(got[i]))
    assert hits > 0.95 * 10 * len(exact)
