"""Streams: multi-batch results equal batch results; restarts and replays."""

import datetime as dt
import os

import pytest
from clicklens.streaming.filelines import run_file_lines
from clicklens.streaming.sinks import read_batches, run_available, write_batch

LINE_SCHEMA = "line string, arrived_at timestamp"
T0 = dt.datetime(2026, 11, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def drop(spark, src, n, rows, schema=LINE_SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(src, f"drop={n}"))


def stream(spark, src, schema=LINE_SCHEMA):
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)


def test_replayed_batch_replaces_its_output(spark, scratch):
    out = os.path.join(scratch, "out")
    df = spark.createDataFrame([("a", 1)], "word string, count long")
    write_batch(df, out, 0)
    write_batch(df, out, 0)
    assert read_batches(spark, out).count() == 1


def test_file_lines_read_once_across_restarts(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ckpt"))
    os.makedirs(src)

    def add(name, text):
        with open(os.path.join(src, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)

    add("f1.txt", "first\n\nthird 凬\r\n")
    run_file_lines(spark, src, out, ckpt)
    add("f2.txt", "x")
    add("f3.txt", "")
    long = [f"line {i}" for i in range(5000)]
    add("f4.txt", "\n".join(long))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # the long file takes several splits
    try:
        run_file_lines(spark, src, out, ckpt)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    rows = run_file_lines(spark, src, out, ckpt).collect()
    got = sorted((r.file_name, r.line_no, r.line) for r in rows)
    want = [("f1.txt", 1, "first"), ("f1.txt", 2, ""), ("f1.txt", 3, "third 凬\r"), ("f2.txt", 1, "x")]
    assert got == want + [("f4.txt", i, line) for i, line in enumerate(long, 1)]
    assert spark.read.parquet(out).where("file_name = 'f4.txt'").select("split").distinct().count() > 3


MSG_SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, arrival_ts timestamp, value string"


def _messages(first_offset, n, user=7, ad=3):
    ts_ms = int(T0.timestamp() * 1000)
    return [("t", 0, first_offset + i, T0, f"{ts_ms + i},1,10,{user},{ad}") for i in range(n)]
