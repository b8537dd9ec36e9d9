"""Key/value snapshots: differences and change logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bucket_checksums(snapshot: DataFrame, key: str, value: str, buckets: int) -> DataFrame:
    """Per bucket of keys, the number of entries and the sums of the four halves
    of two 64-bit hashes of each entry. Equal sums mean equal entries, in any
    order, but for a chance of about one in 2^128. A sum of halves can't overflow
    below two billion entries a bucket."""
    entry = [F.col(key), F.col(value).isNull(), F.col(value)]
    hashes = {"a": F.xxhash64(*entry), "b": F.xxhash64(F.lit("second"), *entry)}
    hashed = snapshot.select(_bucket(key, buckets).alias("bucket"), *[h.alias(n) for n, h in hashes.items()])
    low = F.lit(0xFFFFFFFF)
    return hashed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("entries"),
        *[F.sum(F.col(n).bitwiseAND(low)).alias(f"{n}_low") for n in hashes],
        *[F.sum(F.shiftrightunsigned(n, 32)).alias(f"{n}_high") for n in hashes],
    )


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets))


def differing_buckets(old: DataFrame, new: DataFrame, key: str, value: str, buckets: int) -> DataFrame:
    """The buckets whose entries are not the same in both snapshots."""
    both = bucket_checksums(old, key, value, buckets).unionByName(bucket_checksums(new, key, value, buckets))
    sums = [c for c in both.columns if c != "bucket"]
    same = (F.count(F.lit(1)) == 2) & (F.count_distinct(F.struct(*sums)) == 1)
    return both.groupBy("bucket").agg(same.alias("same")).where("NOT same").select("bucket")


def snapshot_diff(
    old: DataFrame, new: DataFrame, key: str = "key", value: str = "value", buckets: int = 1 << 16
) -> DataFrame:
    """Every added, removed and changed key (values compared exactly); absent
    sides are NULL and unchanged keys give no row. A key stands
    once in a snapshot, and NULL is a key like any other.

    Checksums of ``buckets`` groups of keys are compared first, and only the
    entries of groups that differ are shuffled and joined. The list of these groups
    is broadcast: it has at most ``buckets`` rows. Take more buckets for snapshots
    of billions of keys with few changes."""
    differing = F.broadcast(differing_buckets(old, new, key, value, buckets))

    def side(snapshot: DataFrame, name: str) -> DataFrame:
        rows = snapshot.join(differing, _bucket(key, buckets) == F.col("bucket"), "left_semi")
        return rows.select(
            F.col(key).alias(f"_{name}_key"), F.col(value).alias(f"{name}_value"), F.lit(True).alias(f"_in_{name}")
        )

    j = side(old, "old").join(side(new, "new"), F.col("_old_key").eqNullSafe(F.col("_new_key")), "full_outer")
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .when(~F.col("old_value").eqNullSafe(F.col("new_value")), F.lit("changed"))
    )
    keys = F.coalesce("_old_key", "_new_key").alias(key)
    return j.select(keys, change.alias("change"), "old_value", "new_value").where(F.col("change").isNotNull())


def snapshot_apply_changes(snapshot: DataFrame, changes: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Apply ``changes`` (key, op 'set' or 'delete', value, seq): per key the
    highest seq wins, a set beats a delete at equal seq, then the greatest
    value. A winning set upserts, a winning delete removes the key."""
    winners = changes.groupBy(key).agg(
        F.max(F.struct("seq", (F.col("op") == "set").alias("is_set"), F.col(value).alias("v"))).alias("w")
    )
    untouched = snapshot.select(key, value).join(winners.select(key), key, "left_anti")
    upserts = winners.where(F.col("w.is_set")).select(key, F.col("w.v").alias(value))
    return untouched.unionByName(upserts)
