"""Idempotent micro-batch sinks and helpers to run and read streams."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicklens.sources.jdbc import store_batch
from clicklens.streaming.sources import children, path_exists


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder, replacing a replayed copy."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def write_batch_by(df: DataFrame, path: str, batch_id: int, key: str) -> None:
    """Write one micro-batch partitioned by ``key`` then batch id, so later
    reads of a few ``key`` values prune every other folder. Dynamic partition
    overwrite replaces only this batch's folders, so a replay is harmless."""
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .hint("rebalance", F.col(key))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(key, "batch_id")
        .parquet(path)
    )


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = {
    STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A batch uploads its changes to the checkpoint, not the whole state.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB on the executors' disks,
    so counts of keys that never expire may outgrow the heap. A session that names
    a state store of its own keeps it, and so does a stream with a checkpoint."""
    if spark.conf.get(STATE_PROVIDER, None):
        yield
        return
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    for name, value in STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def start_batches(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "update",
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream through ``on_batch``. With ``every`` (such as ``"5
    seconds"``) it runs a batch at that pace until it is stopped, else it stops
    when it has processed everything available now. A later start with the same
    checkpoint goes on after the last committed batch."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    with state_on_disk(stream.sparkSession):
        return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def run_available(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "update",
) -> StreamingQuery:
    """``start_batches`` for everything available now; returns when done."""
    q = start_batches(stream, checkpoint, on_batch, output_mode)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All batches written under ``path``, with their ``batch_id``. With a
    ``schema``, a folder that no batch has been written to is an empty table;
    files that can't be read always raise."""
    if schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], schema + ", batch_id int")
    return spark.read.option("basePath", path).parquet(f"{path}/batch_id=*")


def read_batch_before(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """The newest batch under ``path`` older than ``batch_id``, so that a replayed
    batch starts from what it started from before; empty if there is none."""
    stored = [int(name.partition("=")[2]) for name in children(spark, path) if name.startswith("batch_id=")]
    older = [b for b in stored if b < batch_id]
    if not older:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/batch_id={max(older)}")


def read_latest(spark: SparkSession, path: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """The newest row per key across an update log of batches: the current
    value of every key a stream has ever updated."""
    rows = read_batches(spark, path, schema)
    if not keys:
        last = rows.agg(F.max("batch_id").alias("batch_id"))
        return rows.join(F.broadcast(last), "batch_id").drop("batch_id")
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    # The newest version per key as one partial aggregate over a struct led by
    # the batch id: each task ships one row per key.
    newest = rows.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def jdbc_appender(url: str, table: str, run: str, write_time_col: str = "write_time") -> Callable[[DataFrame, int], None]:
    """A batch function appending rows with a write time and the batch id, once
    for each batch of the stream ``run``, however often it is replayed."""

    def append(df: DataFrame, batch_id: int) -> None:
        stamped = df.withColumn("batch_id", F.lit(batch_id)).withColumn(write_time_col, F.current_timestamp())
        store_batch(stamped, url, table, run, batch_id)

    return append
