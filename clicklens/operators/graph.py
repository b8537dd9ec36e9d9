"""Friend lists: adjacency edges, inverted lists and common friends."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A friend's owners are split into buckets of about so many.
PAIR_CELL_OWNERS = 1000
# Common friends: least number of blocks of owners, owners in a block at most
# on average, and meetings of two owners that a worker holds at once.
PAIR_BLOCKS = 16
PAIR_BLOCK_OWNERS = 200_000
PAIRS_AT_ONCE = 500_000


def friend_edges(lines: DataFrame) -> DataFrame:
    """Distinct (owner, friend) edges of ``owner:f1,f2,...`` lines. Handles
    are trimmed, empty tokens and self-listings drop, and an owner's lines
    merge."""
    owner = F.trim(F.substring_index(F.col("line"), ":", 1))
    rest = F.when(F.instr(F.col("line"), ":") > 0, F.expr("substring(line, instr(line, ':') + 1)"))
    edges = lines.select(owner.alias("owner"), F.explode(F.split(rest, ",", -1)).alias("friend"))
    edges = edges.select("owner", F.trim(F.col("friend")).alias("friend"))
    return edges.where((F.col("friend") != "") & (F.col("owner") != "") & (F.col("owner") != F.col("friend"))).distinct()


def invert_adjacency(edges: DataFrame) -> DataFrame:
    """Per friend, the sorted distinct owners that list it."""
    return edges.groupBy("friend").agg(F.array_sort(F.collect_set("owner")).alias("users"))


def common_friends(edges: DataFrame, cell_owners: int = PAIR_BLOCK_OWNERS) -> DataFrame:
    """For every pair of owners a < b that list a common friend, the sorted
    common friends.

    Pairs grow with the square of a friend's owners, so they are never
    shuffled. Owners are hashed into blocks of about ``cell_owners``, and at
    least ``PAIR_BLOCKS`` of them. Each two blocks form a cell, which gets the
    lists of both, finds all their pairs and returns them a part at a time. A
    list travels once per block, and every pair meets in one cell only."""
    blocks = F.greatest(F.lit(PAIR_BLOCKS), F.ceil(F.count_distinct("owner") / F.lit(cell_owners))).cast("int")
    lists = edges.groupBy("owner").agg(F.collect_list("friend").alias("friends"))
    lists = lists.crossJoin(F.broadcast(edges.agg(blocks.alias("blocks"))))
    lists = lists.withColumn("block", F.pmod(F.xxhash64("owner"), "blocks").cast("int"))
    met = lists.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "owner", "friends")
    cells = met.repartition(PAIR_BLOCKS * (PAIR_BLOCKS + 1) // 2, "low", "high").groupBy("low", "high")
    return cells.applyInArrow(_pairs_of_cell, "user_a string, user_b string, friends array<string>")


def _pairs_of_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of owners from a cell's two blocks, or from its only one, with
    the friends that both list."""
    lists = pa.Table.from_batches(batches).sort_by("owner").combine_chunks()
    owners, friends = lists["owner"].combine_chunks(), lists["friends"].combine_chunks()
    coded = friends.flatten().dictionary_encode()
    order = pc.sort_indices(coded.dictionary)
    names, place = coded.dictionary.take(order), np.empty(len(order), np.int64)
    place[order.to_numpy()] = np.arange(len(order))
    friend = place[coded.indices.to_numpy()]
    owner = np.repeat(np.arange(len(owners)), friends.value_lengths().to_numpy())

    # Edges of the lower block, by owner, meet those of the higher one, by friend.
    single = lists["low"][0] == lists["high"][0]
    lower = pc.equal(lists["block"], lists["low"]).to_numpy()[owner]
    left, right = (slice(None), slice(None)) if single else (lower, ~lower)
    by_owner = np.lexsort((friend[left], owner[left]))
    x, shared = owner[left][by_owner], friend[left][by_owner]
    by_friend = np.lexsort((owner[right], friend[right]))
    listing = owner[right][by_friend]
    ends = np.cumsum(np.bincount(friend[right], minlength=len(names)))
    counts = np.diff(ends, prepend=0)[shared]
    starts, done = ends[shared] - counts, np.cumsum(counts)

    # Parts of about PAIRS_AT_ONCE meetings, each with all edges of its owners.
    last = np.flatnonzero(np.append(x[1:] != x[:-1], True)) + 1 if len(x) else np.empty(0, np.int64)
    part = done[last - 1] // PAIRS_AT_ONCE
    cuts = last[np.append(part[1:] != part[:-1], True)] if len(last) else last
    for a, b in zip([0, *cuts.tolist()], cuts.tolist()):
        n = counts[a:b]
        y = listing[np.arange(n.sum()) + np.repeat(starts[a:b] - np.cumsum(n) + n, n)]
        pair, common = np.repeat(x[a:b], n) * len(owners) + y, np.repeat(shared[a:b], n)
        if single:
            kept = np.repeat(x[a:b], n) < y
            pair, common = pair[kept], common[kept]
        order = np.argsort(pair, kind="stable")
        pair, common = pair[order], common[order]
        first = np.flatnonzero(np.diff(pair, prepend=-1))
        one, two = np.divmod(pair[first], len(owners))
        offsets = pa.array(np.append(first, len(pair)), pa.int32())
        columns = [owners.take(pa.array(np.minimum(one, two))), owners.take(pa.array(np.maximum(one, two)))]
        yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(offsets, names.take(pa.array(common)))], ["user_a", "user_b", "friends"])


def friend_suggestions(edges: DataFrame, top: int = 10, cell_owners: int = PAIR_CELL_OWNERS) -> DataFrame:
    """For each user, the ``top`` others listed by the most of their friends
    and not by themselves; ties in order of the name.

    A friend listed by many owners has them dealt into buckets of about
    ``cell_owners``, each joined to that friend's own list, so that no task
    meets all owners of a widely listed friend."""
    degree = edges.groupBy("friend").agg(F.ceil(F.count(F.lit(1)) / F.lit(cell_owners)).cast("int").alias("buckets"))
    owners = edges.join(degree, "friend").select(
        F.col("owner").alias("user"), "friend", F.pmod(F.xxhash64("owner"), "buckets").cast("int").alias("bucket")
    )
    lists = edges.select(F.col("owner").alias("friend"), F.col("friend").alias("suggested")).join(degree, "friend")
    lists = lists.select("friend", "suggested", F.explode(F.sequence(F.lit(0), F.col("buckets") - 1)).alias("bucket"))
    via = (
        owners.join(lists, ["friend", "bucket"])
        .where(F.col("user") != F.col("suggested"))
        .groupBy("user", "suggested")
        .agg(F.count(F.lit(1)).alias("via"))
    )
    listed = edges.select(F.col("owner").alias("user"), F.col("friend").alias("suggested"))
    rank = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("via"), "suggested"))
    unlisted = via.join(listed, ["user", "suggested"], "left_anti").withColumn("rank", rank)
    return unlisted.where(F.col("rank") <= top).select("user", "rank", "suggested", "via")
