"""Near-duplicate documents by the bit distance of their fingerprints.

A 64-bit fingerprint is the majority vote of the hashes of a text's shingles.
Fingerprints within ``d`` bits are found without comparing all pairs: cut into
``d // 2 + 1`` segments, two of them differ by at most one bit in at least one
segment. Each fingerprint is indexed under every segment with one bit blanked,
an equality join brings such pairs together, and their whole distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clicklens.llm.tables import written
from clicklens.llm.workers import held
from clicklens.sources.tables import read_table

SEED = 42
HASHES_AT_ONCE = 65_536


def fingerprint(text: str | None, shingle: int) -> int:
    """Fingerprint of a text: a bit is set if it is set in more than half of
    the hashes of its shingles. Words are split at ASCII white space, A-Z
    lower-cased. A text of fewer words is one shingle; none gives zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle, len(words)))))
    hashes = np.array([xxh64_intdigest(b" ".join(run), SEED) for run in runs], ">u8")
    ones = np.zeros(64, np.int64)
    for a in range(0, len(hashes), HASHES_AT_ONCE):
        bits = np.unpackbits(hashes[a : a + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and the fingerprint, as a signed 64-bit integer, of every row."""
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = held("fingerprints", lambda: fingerprint)
        for batch in batches:
            bits = [own(text.as_py(), shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["id", "bits"])

    return rows.mapInArrow(run, f"id {kind}, bits bigint")


def near_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """All pairs ``low < high`` of the distinct values ``bits`` that differ in
    at most ``distance`` bits, each pair once."""
    count = distance // 2 + 1
    cuts = [64 * i // count for i in range(count + 1)]
    segments = [(a, b - a) for a, b in zip(cuts, cuts[1:])]

    def segment(bits: Column, a: int, width: int) -> Column:
        return F.shiftrightunsigned(bits, a).bitwiseAND(F.lit((1 << width) - 1))

    keys = F.array(
        *[
            F.struct(
                F.lit(a + i).alias("blank"), segment(F.col("bits"), a, w).bitwiseAND(F.lit(~(1 << i))).alias("rest")
            )
            for a, w in segments
            for i in range(w)
        ]
    )
    index = prints.select("bits", F.inline(keys))
    left, right = index.toDF("low", "blank", "rest"), index.toDF("high", "blank", "rest")
    differ = F.col("low").bitwiseXOR(F.col("high"))
    # A pair meets under several keys; it counts under the first: in the first
    # segment with at most one different bit, blank that bit, or the lowest.
    first = F.lit(None)
    for a, w in reversed(segments):
        part = segment(differ, a, w)
        first = (
            F.when(part == 0, F.lit(a))
            .when(F.bit_count(part) == 1, F.lit(a) + F.bit_count(part - 1))
            .otherwise(first)
        )
    # Spark judges a side by its size before it was spread over the keys.
    met = left.hint("merge").join(right, ["blank", "rest"])
    return met.where(
        (F.col("low") < F.col("high")) & (F.bit_count(differ) <= distance) & (F.col("blank") == first)
    ).select("low", "high")


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable ``root`` of every ``node`` in a graph of pairs
    ``low < high``.

    Large-star and small-star steps in turn hang a node's neighbours on their
    minimum until every node hangs on its root. Each round is written, so no
    round is repeated when an executor is lost."""

    def stars(edges: DataFrame, small: bool) -> DataFrame:
        turned = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
        if not small:
            turned = turned.unionByName(edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = turned.groupBy(F.col("node").alias("hub")).agg(F.least("hub", F.min("other")).alias("root"))
        met = turned.join(least, turned.node == least.hub)
        if small:
            out = met.select("root", F.explode(F.array("node", "other")).alias("node"))
        else:
            out = met.where(F.col("other") > F.col("node")).select("root", F.col("other").alias("node"))
        return out.where("root < node").distinct().select(F.col("root").alias("low"), F.col("node").alias("high"))

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("low", "high"))).first())

    edges, before = links, None
    while before != (now := state(edges)):
        edges, before = written(stars(stars(edges, small=False), small=True), "components"), now
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def near_duplicates(
    docs: DataFrame, shingle: int = 4, distance: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per input row: its id, ``bits`` (its fingerprint) and
    ``component_id``, the smallest id that it reaches over fingerprints with at
    most ``distance`` different bits.

    Texts without words, null texts among them, share the fingerprint zero and
    are linked like any other. Equal fingerprints are compared once, whatever
    their number of documents. Rows with a null id take part, but a group of
    null ids alone has a null component. Other columns are not read."""
    prints = written(fingerprints(docs, shingle, id_column, text_column), "fingerprints")
    firsts = prints.groupBy("bits").agg(F.min("id").alias("first_id"))
    links = written(near_pairs(firsts, distance), "links")
    roots = components(links)
    groups = firsts.join(roots, firsts.bits == roots.node, "left").select(
        F.col("bits").alias("own_bits"), "first_id", F.coalesce("root", "bits").alias("root")
    )
    least = groups.groupBy(F.col("root").alias("group_root")).agg(F.min("first_id").alias("component_id"))
    placed = groups.join(least, groups.root == least.group_root).select("own_bits", "component_id")
    return prints.join(placed, prints.bits == placed.own_bits).select(F.col("id").alias(id_column), "bits", "component_id")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents, one row of each near-duplicate group: that with the
    smallest id. Repeated and null ids don't matter, as rows are told apart by a
    key that is written with them; a null id counts as the largest."""
    rows = written(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_key")), "keyed")
    key = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id", "row_key")
    found = near_duplicates(rows.select(key.alias("key"), "row.text"), id_column="key")
    others = found.where("key.row_key != component_id.row_key").select("key.row_key")
    return rows.join(others, "row_key", "left_anti").select("row.*")
