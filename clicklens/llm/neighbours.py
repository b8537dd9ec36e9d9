"""Nearest neighbours by inner product among all vectors of a table.

An index of centroids, fitted on a bounded sample, deals the vectors into lists.
A query probes the lists whose centroids are nearest to it. Inside a list,
vectors are scanned in blocks of columns after a random rotation: then the
distance over the first ``d`` of ``D`` columns, times ``D / d``, estimates the
whole distance, and a hypothesis test gives a candidate up as soon as it is
surely too far. What is left is scored exactly on the original vectors.

The first probe of each query goes alone, as its results bound the distances
for all later ones. Lists are cut into cells of bounded numbers of vectors and
of queries, so a full list is spread over tasks. Of equal vectors only those
with the smallest ids can be among the nearest, so no more of them are indexed,
and equal queries are answered once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.llm.tables import written
from clicklens.sources.tables import read_table

DOUBT = 2.1  # standard deviations beyond which a candidate is given up
BLOCK = 16  # columns scanned between two tests
CELL_BYTES = 8_000_000
SAMPLE_BYTES = 32_000_000
MOST_LISTS = 8192
FOUND = "query binary, id bigint, score double"


def vectors_of(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Id and vector, as little-endian doubles, of the rows that have both: no
    null or non-finite component, and not all zero."""
    rows = table.select(
        table[id_column].cast("bigint").alias("id"), table[vector_column].cast("array<double>").alias("vector")
    ).where("id IS NOT NULL AND vector IS NOT NULL")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            values = lists.flatten().to_numpy(zero_copy_only=False) + 0.0  # nulls become NaN, -0.0 becomes 0.0
            ends = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
            bad = np.concatenate(([0], np.cumsum(~np.isfinite(values))))
            some = np.concatenate(([0], np.cumsum(values != 0)))
            good = (bad[ends[1:]] == bad[ends[:-1]]) & (some[ends[1:]] > some[ends[:-1]])
            raw = values.astype("<f8").tobytes()
            vectors = [raw[8 * ends[i] : 8 * ends[i + 1]] for i in np.flatnonzero(good).tolist()]
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(good)), pa.array(vectors, pa.binary())], ["id", "vector"])

    return rows.mapInArrow(run, "id bigint, vector binary")


def matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(-1, size)


def squares(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For each vector all centroids, nearest first."""
    return np.argsort(squares(centroids) - 2 * vectors @ centroids.T, axis=1, kind="stable")


@dataclass
class Index:
    """Centroids of the lists, and how many lists a query probes."""

    centroids: np.ndarray
    probes: int
    seed: int

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, k: int, recall: float, seed: int = 7, rounds: int = 10) -> Index:
        """Cluster the sample, and probe as many lists as it takes to find
        ``recall`` of the sample's own nearest neighbours. These lie further
        apart than those of the whole table, so the table needs no more."""
        rng = np.random.default_rng(seed)
        sample = np.unique(sample, axis=0)
        lists = min(lists, len(sample))
        centroids = sample[rng.choice(len(sample), lists, replace=False)]
        for _ in range(rounds):
            own = np.concatenate([
                (squares(centroids) - 2 * part @ centroids.T).argmin(1)
                for part in np.array_split(sample, -(-len(sample) // 4096))
            ])
            order = np.argsort(own, kind="stable")
            counts = np.bincount(own, minlength=lists)
            full = np.flatnonzero(counts)
            sums = np.add.reduceat(sample[order], (np.cumsum(counts) - counts)[full], axis=0)
            centroids[full] = sums / counts[full, None]
        own = nearest_centroids(sample, centroids)[:, 0] if lists * len(sample) < 2**26 else own
        asked = rng.choice(len(sample), min(500, len(sample)), replace=False)
        scores = sample[asked] @ sample.T
        scores[np.arange(len(asked)), asked] = -np.inf
        near = np.argsort(-scores, axis=1)[:, : min(k, len(sample) - 1)]
        place = np.argsort(nearest_centroids(sample[asked], centroids), axis=1)
        needed = np.sort(np.take_along_axis(place, own[near], axis=1).ravel()) + 1
        probes = int(needed[min(len(needed) - 1, int(recall * len(needed)))]) if len(needed) else lists
        return cls(centroids, probes, seed)

    def rotation(self) -> np.ndarray:
        size = self.centroids.shape[1]
        return np.linalg.qr(np.random.default_rng(self.seed).normal(size=(size, size)))[0]


def scan(queries: np.ndarray, vectors: np.ndarray, turn: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a vector whose inner product may reach the query's
    ``least``. Each block of columns brings the distance nearer to the whole
    one; candidates that fail the test are not looked at again."""
    size = queries.shape[1]
    q, x = (queries @ turn).astype("f4"), (vectors @ turn).astype("f4")
    norms = squares(queries)[:, None] + squares(vectors)
    # The largest distance that still qualifies, with room for rounding.
    limit = (norms - 2 * least[:, None] + 1e-5 * norms).astype("f4")

    def slack(seen: int) -> float:
        return 1.0 if seen == size else min(1.0, seen / size * (1 + DOUBT / seen**0.5) ** 2)

    # While many candidates are left, one product of matrices serves all of
    # them; then they are followed one by one.
    far, seen, left = np.zeros_like(limit), 0, limit >= 0
    while seen < size and np.count_nonzero(left) * 20 > left.size:
        block = slice(seen, seen + BLOCK)
        far += squares(q[:, block])[:, None] + squares(x[:, block]) - 2 * q[:, block] @ x[:, block].T
        seen = min(seen + BLOCK, size)
        left = far <= limit * np.float32(slack(seen))
    a, b = np.divmod(np.flatnonzero(left), len(x))
    far, limit = far[a, b], limit[a, b]
    while seen < size and len(a):
        block = slice(seen, seen + BLOCK)
        far = far + squares(q[a, block] - x[b, block])
        seen = min(seen + BLOCK, size)
        kept = far <= limit * np.float32(slack(seen))
        a, b, far, limit = a[kept], b[kept], far[kept], limit[kept]
    return a, b


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, added in order of the columns, so equal rows score equal."""
    total = np.zeros(len(a))
    for i in range(a.shape[1]):
        total += a[:, i] * b[:, i]
    return total


def numbers(count: str) -> Column:
    """A row for each number below the column ``count``."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))


def search_cells(probes: DataFrame, listed: DataFrame, index: Index, k: int) -> DataFrame:
    """The ``k`` best of every cell for each query that probes it, none worse
    than the query's ``least``."""
    centroids = index.centroids.shape[1]

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out: list[list] = [[], [], []]
        if queries.num_rows and vectors.num_rows:
            keys, ids = queries.column("query").to_pylist(), vectors.column("id").to_numpy()
            q, x = matrix(queries.column("query"), centroids), matrix(vectors.column("vector"), centroids)
            least, turn = queries.column("least").to_numpy(), index.rotation()
            step = max(1, 2_000_000 // len(x))
            for start in range(0, len(q), step):
                some = q[start : start + step]
                a, b = scan(some, x, turn, least[start : start + step])
                score = inner_products(some[a], x[b])
                order = np.lexsort((ids[b], -score, a))
                a, b, score = a[order], b[order], score[order]
                first = np.searchsorted(a, a)
                best = np.arange(len(a)) - first < k
                out[0] += [keys[start + i] for i in a[best].tolist()]
                out[1] += ids[b[best]].tolist()
                out[2] += score[best].tolist()
        kinds = (pa.binary(), pa.int64(), pa.float64())
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(out, kinds)], ["query", "id", "score"])

    cell = ["list", "part", "block"]
    return probes.groupBy(cell).cogroup(listed.groupBy(cell)).applyInArrow(search, FOUND)


def best(found: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` highest scores of each key, equal ones by id."""
    order = Window.partitionBy(key).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(
    table: DataFrame,
    asked: Column,
    k: int = 20,
    recall: float = 0.98,
    lists: int | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """For each row where ``asked`` holds, the ``k`` other rows with the largest
    inner product: ``query_id``, ``rank`` (from 1), ``id`` and ``score``.

    Equal scores are ranked by id. The search is approximate: it aims at finding
    the share ``recall`` of the true neighbours, and always returns ``k`` rows if
    there are as many. Rows take no part if their id or vector is null, if the
    vector is zero, holds a null or a non-finite number, or has another length
    than most. Repeated rows count once. Ids should be unique: rows with equal ids
    are one another's own row, never neighbours.
    An empty table gives no rows. Other columns are not read.

    The driver fits the centroids of ``lists`` lists (by default the square root
    of the number of vectors, 8192 at most) on up to 32 MB of sampled vectors."""
    spark = table.sparkSession
    rows = written(vectors_of(table, id_column, vector_column), "vectors")
    lengths = rows.groupBy(F.length("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = lengths["n"] // 8 if lengths else 1
    rows = rows.where(F.length("vector") == 8 * size)
    queries = vectors_of(table.where(asked), id_column, vector_column).where(F.length("vector") == 8 * size)
    total = lengths["count"] if lengths else 0

    lists = lists or min(MOST_LISTS, max(1, int(total**0.5)))
    share = min(1.0, SAMPLE_BYTES / (8 * size) / max(1, total), 64 * lists / max(1, total))
    chosen = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)) + 1
    sample = matrix(rows.where(chosen).select("vector").toArrow().column(0), size)
    if not len(sample):
        sample = matrix(rows.select("vector").limit(1).toArrow().column(0), size)
    if not len(sample):
        return spark.createDataFrame([], "query_id bigint, rank int, id bigint, score double")
    index = Index.fit(sample.copy(), lists, k, recall)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(a, 4096) for a in range(0, batch.num_rows, 4096)):
                near = nearest_centroids(matrix(part.column(1), size), index.centroids)[:, 0]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(near, pa.int32())], ["id", "vector", "list"])

    smallest = Window.partitionBy("vector").orderBy("id")
    few = rows.withColumn("nth", F.dense_rank().over(smallest)).where(F.col("nth") <= k + 1).select("id", "vector")
    listed = written(few.dropDuplicates(["vector", "id"]).mapInArrow(deal, "id bigint, vector binary, list int"), "lists")
    sizes = np.zeros(len(index.centroids), np.int64)
    for number, n in listed.groupBy("list").count().collect():  # a row per list
        sizes[number] = n

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(a, 4096) for a in range(0, batch.num_rows, 4096)):
                near = nearest_centroids(matrix(part.column(0), size), index.centroids)
                # More lists where those hold too few vectors together.
                enough = (np.cumsum(sizes[near], axis=1) <= k).sum(1) + 1
                probes = [n[: max(index.probes, e)] for n, e in zip(near, enough.tolist())]
                kind = pa.list_(pa.int32())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(probes, kind)], ["query", "lists"])

    different = queries.select(F.col("vector").alias("query")).distinct()
    probes = written(different.mapInArrow(probe, "query binary, lists array<int>"), "probes")
    per_cell = max(k + 1, CELL_BYTES // (8 * size))
    loads = listed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / per_cell).alias("parts"))
    asks = probes.select(F.explode("lists").alias("list")).groupBy("list").agg(
        F.ceil(F.count(F.lit(1)) / per_cell).alias("blocks")
    )
    cells = F.broadcast(loads.join(asks, "list"))  # a row per list
    spots = listed.join(cells, "list").select(
        "list", F.pmod(F.xxhash64("id"), "parts").alias("part"), numbers("blocks").alias("block"), "id", "vector"
    )

    def to_cells(some: DataFrame) -> DataFrame:
        return some.join(cells, "list").select(
            "list", numbers("parts").alias("part"), F.pmod(F.xxhash64("query"), "blocks").alias("block"), "query", "least"
        )

    home = probes.select("query", F.col("lists")[0].alias("list"), F.lit(float("-inf")).alias("least"))
    at_home = written(best(search_cells(to_cells(home), spots, index, k + 1), "query", k + 1), "first-probe")
    bounds = at_home.where(F.col("rank") == k + 1).select(F.col("query").alias("bounded"), F.col("score").alias("least"))
    others = probes.select("query", F.explode(F.slice("lists", 2, 1 << 30)).alias("list"))
    others = others.join(bounds, others.query == bounds.bounded, "left").select(
        "query", "list", F.coalesce("least", F.lit(float("-inf"))).alias("least")
    )
    found = at_home.select("query", "id", "score").unionByName(search_cells(to_cells(others), spots, index, k + 1))
    answers = best(found, "query", k + 1).select("query", "id", "score")
    own = queries.select(F.col("id").alias("query_id"), "vector").distinct()
    pairs = own.join(answers, own.vector == answers.query).where("id != query_id").select("query_id", "id", "score")
    return best(pairs, "query_id", k).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all."""
    found = nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
