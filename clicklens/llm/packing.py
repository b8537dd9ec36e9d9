"""Pack documents into fixed-length training sequences.

How documents share sequences depends only on their lengths, and there are no
more different lengths than the sequence has tokens. The plan is therefore made
from the histogram of lengths, whatever the size of the corpus: it lists
combinations of lengths and how often each is used. A document then finds its
place by its rank among the documents of its length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.llm.tables import written
from clicklens.llm.tokens import batches_by_size, token_ids, tokenizer_file
from clicklens.sources.tables import read_table


class LengthSums:
    """Index of the sums that one, two or three available lengths make.

    ``pairs[s]`` is the number of available pairs with sum ``s``; a triple is
    found from one length and the pairs for the rest. Lengths only run out, so
    the index shrinks and is never rebuilt."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.astype(np.int64)
        self.size = len(counts) - 1
        self.there = self.left > 0
        self.pairs = np.zeros(2 * self.size + 1, np.int64)
        present = np.zeros(self.size + 1, bool)
        for a in np.flatnonzero(self.there):
            present[a] = True
            self.pairs[a : a + self.size + 1] += present

    def take(self, lengths: Counter, times: int) -> None:
        for a, k in lengths.items():
            self.left[a] -= k * times
            if not self.left[a]:
                self.pairs[a : a + self.size + 1] -= self.there
                self.there[a] = False

    def times(self, lengths: Counter) -> int:
        """How many sequences with exactly these lengths can be filled."""
        return min(int(self.left[a]) // k for a, k in lengths.items())

    def exact(self, held: Counter, gap: int) -> Counter | None:
        """``held`` with one, two or three lengths added that fill ``gap``."""

        def fits(*more: int) -> Counter | None:
            whole = held + Counter(more)
            return whole if self.times(whole) else None

        if self.there[gap] and (found := fits(gap)):
            return found
        if self.pairs[gap]:
            a = np.arange((gap + 1) // 2, gap)
            for x in a[self.there[a] & self.there[gap - a]][::-1].tolist():
                if found := fits(x, gap - x):
                    return found
        a = np.arange(1, gap - 1)
        for x in a[self.there[a] & (self.pairs[gap - a] > 0)][::-1].tolist():
            b = np.arange((gap - x + 1) // 2, gap - x)
            for y in b[self.there[b] & self.there[gap - x - b]][::-1].tolist():
                if found := fits(x, y, gap - x - y):
                    return found
        return None

    def largest(self, held: Counter, gap: int) -> int:
        """The longest available length of at most ``gap``, or 0."""
        for a in np.flatnonzero(self.there[: gap + 1])[::-1].tolist():
            if self.left[a] > held[a]:
                return a
        return 0


def plan_sequences(counts: np.ndarray) -> list[tuple[int, Counter]]:
    """Combinations of lengths and how many sequences each fills.

    ``counts[n]`` is the number of pieces of ``n`` tokens; the last index is
    the capacity. From the longest length on, the gap it leaves is filled
    exactly by one, two or three lengths where some are available; else the
    longest fitting length goes in and the smaller gap is tried again."""
    sums = LengthSums(counts)
    plan = []
    for base in range(sums.size, 0, -1):
        while sums.left[base]:
            held, gap = Counter([base]), sums.size - base
            while gap:
                if found := sums.exact(held, gap):
                    held = found
                    break
                best = sums.largest(held, gap)
                if not best:
                    break
                held[best] += 1
                gap -= best
            n = sums.times(held)
            sums.take(held, n)
            plan.append((n, held))
    return plan


def plan_rows(counts: np.ndarray) -> list[tuple[int, int, int, int, int, int]]:
    """The plan as ranges of ranks: pieces of ``length`` with a rank from
    ``low`` to below ``high`` go, ``each`` to a sequence, to the sequences from
    ``sequence`` on, the first at ``offset``."""
    used: Counter = Counter()
    rows, sequence = [], 0
    for n, lengths in plan_sequences(counts):
        offset = 0
        for length, each in sorted(lengths.items(), reverse=True):
            rows.append((length, used[length], used[length] + n * each, each, sequence, offset))
            used[length] += n * each
            offset += length * each
        sequence += n
    return rows


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_column: str, text_column: str
) -> DataFrame:
    """Every document as pieces of at most ``capacity`` tokens, each numbered
    among the pieces of its length in its partition."""
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()
    names = [id_column, "piece", "start", "length", "tokens", "part", "part_rank"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(tokenizer).encode
        part = TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            at = 0
            for group in batches_by_size(pc.fill_null(batch.column(1), "").to_pylist()):
                source, out = [], []
                for ids in encode(group):
                    ids += end
                    n = len(ids) // 4
                    cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        source.append(at)
                        out.append((piece, a, b - a, ids[4 * a : 4 * b], part, seen[b - a]))
                        seen[b - a] += 1
                    at += 1
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(source)), *(pa.array(c, k) for c, k in zip(zip(*out), kinds))], names
                )

    return rows.mapInArrow(
        run, f"`{id_column}` {kind}, piece int, start bigint, length bigint, tokens binary, part int, part_rank bigint"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack whole documents, each followed by ``end_id``, into sequences of at
    most ``capacity`` tokens.

    Returns a row per piece: the document's id, ``piece`` (from 0), ``start``
    (tokens of the document before it), ``length``, ``tokens`` (little-endian
    unsigned 32-bit ids), ``sequence_id`` and ``offset`` in the sequence. Only
    documents longer than a sequence are cut, and then all pieces but the first
    fill a sequence. A null text counts as empty and packs as the end id alone;
    repeated rows are packed each; an empty table gives no rows; other columns
    are not read.

    The pieces are written once and numbered as they are written. The driver
    gets one count per length, at most ``capacity`` rows."""
    spark = docs.sparkSession
    pieces = written(token_pieces(docs, tokenizer, capacity, end_id, id_column, text_column), "packing")
    sizes = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    plan = spark.createDataFrame(
        plan_rows(counts), "planned_length bigint, low bigint, high bigint, each bigint, sequence bigint, first bigint"
    )
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    places = before.join(
        F.broadcast(plan),  # a few rows for each length up to the capacity
        (F.col("length") == F.col("planned_length"))
        & (F.col("before") < F.col("high"))
        & (F.col("before") + F.col("n") > F.col("low")),
    ).select(
        F.col("part").alias("at_part"), "planned_length", "each", "sequence", "first",
        (F.col("low") - F.col("before")).alias("from_rank"), (F.col("high") - F.col("before")).alias("to_rank"),
    )
    nth = F.col("part_rank") - F.col("from_rank")
    return pieces.join(
        places,
        (F.col("part") == F.col("at_part"))
        & (F.col("length") == F.col("planned_length"))
        & (F.col("part_rank") >= F.col("from_rank"))
        & (F.col("part_rank") < F.col("to_rank")),
    ).select(
        id_column, "piece", "start", "length", "tokens",
        (F.col("sequence") + F.floor(nth / F.col("each"))).cast("bigint").alias("sequence_id"),
        (F.col("first") + nth % F.col("each") * F.col("length")).cast("bigint").alias("offset"),
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of
    each piece's ids in place of the ids."""
    return pack_table(read_table(spark, root, "documents"))


def pack_table(docs: DataFrame) -> DataFrame:
    """``packed_documents`` for a table at hand."""
    packed = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset"
    )
