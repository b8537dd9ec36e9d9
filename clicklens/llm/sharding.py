"""Balanced shards of a corpus.

Equal texts stay together as a group, so that a shard can be deduplicated or
left out alone. Groups are dealt by hash into a bounded number of parcels; the
driver places parcels, not groups, by vector bin packing: the largest first,
each where its bytes, tokens and rows point most along the shard's room left.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.llm.tables import written
from clicklens.llm.token_counts import token_count
from clicklens.llm.tokens import tokenizer_file
from clicklens.sources.tables import read_table

PARCELS = 16_384
MEASURES = ("size", "tokens", "rows")


def place(parcels: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each parcel, a row of measures. A parcel goes where its dot
    product with the residual capacity is highest, among the shards that have
    room for its size, or among all if none has."""
    total = parcels.sum(0)
    share = parcels / np.maximum(total, 1) * shards
    room = np.ones((shards, parcels.shape[1]))
    where = np.zeros(len(parcels), np.int64)
    for i in np.argsort(-share.max(1), kind="stable"):
        fits = room[:, 0] >= share[i, 0]
        score = room @ share[i]
        best = int(np.where(fits, score, -np.inf).argmax()) if fits.any() else int(room[:, 0].argmax())
        room[best] -= share[i]
        where[i] = best
    return where


def shard_documents(
    docs: DataFrame,
    shards: int,
    tokens: Column | None = None,
    row_bytes: int = 16,
    lane_rows: int = 100_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per input row: its id, ``size`` (UTF-8 bytes and ``row_bytes``),
    ``text_crc32``, ``shard`` (from 0) and ``slot``, its gapless place there.

    Shards get nearly equal sizes; tokens (by default: those of the 32k piece
    tokenizer) and rows are balanced with them. Rows with equal texts share a shard;
    only a group larger than a shard is split. A null text counts as
    empty. Repeated rows each get a slot. Other columns are not read."""
    text = F.coalesce(docs[text_column].cast("string"), F.lit(""))
    if tokens is None:
        tokens = token_count(text, tokenizer_file("piece_bpe_32k.model"))
    rows = written(
        docs.select(
            docs[id_column].alias("id"),
            (F.octet_length(text) + row_bytes).cast("bigint").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
            tokens.cast("bigint").alias("tokens"),
        ),
        "sharding",
    )
    sums = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")]
    groups = rows.groupBy("text_hash", "text_crc32").agg(*sums)
    total = rows.agg(*sums).first()
    shard_size = max(1, (total["size"] or 0) // shards)
    # At most 24 groups a shard can pass an eighth in one of three measures.
    alone = [F.col(m) * 8 * shards > (total[m] or 0) for m in MEASURES]
    large = groups.where(alone[0] | alone[1] | alone[2])
    large = F.broadcast(large.select("text_hash", "text_crc32", F.ceil(F.col("size") / shard_size).alias("cuts")))
    parcel = F.when(F.col("cuts").isNull(), F.pmod("text_hash", F.lit(PARCELS))).otherwise(
        F.xxhash64("text_hash", F.pmod(F.xxhash64("id", F.lit("cut")), "cuts")).bitwiseOR(F.lit(-(2**63)))
    )
    rows = rows.join(large, ["text_hash", "text_crc32"], "left").withColumn("parcel", parcel)
    parcels = rows.groupBy("parcel").agg(*sums).orderBy("parcel").toPandas()
    where = place(parcels[list(MEASURES)].to_numpy(float), shards).tolist()
    placed = docs.sparkSession.createDataFrame(
        list(zip(parcels["parcel"].tolist(), where)), "parcel bigint, shard int"
    )
    lanes = -(-(total["rows"] or 1) // (shards * lane_rows)) * 8
    rows = rows.join(F.broadcast(placed), "parcel").withColumn("lane", F.pmod(F.xxhash64("id"), F.lit(lanes)))
    earlier = Window.partitionBy("shard").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    lane_starts = (
        rows.groupBy("shard", "lane")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "lane", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    nth = F.row_number().over(Window.partitionBy("shard", "lane").orderBy("id", "text_hash")) - 1
    return (
        rows.withColumn("nth", nth)
        .join(lane_starts, ["shard", "lane"])
        .select(
            F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("before") + F.col("nth")).alias("slot")
        )
    )


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of nearly equal size."""
    found = shard_documents(read_table(spark, root, "documents"), 40)
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
