"""One odd row neither stops a job nor loses text. All rows are made up."""

import os

import pytest
from clicklens.operators import traffic
from clicklens.streaming.sinks import read_batches


def test_long_traffic_line_is_counted(spark):
    line = "1\t138\t" + "f\t" * 20_000 + "5\t6\t200\t\t"
    assert [tuple(r) for r in traffic.flow_records(spark.createDataFrame([(line,)], "line string")).collect()] == [("138", 5, 6)]


def test_unreadable_batch_raises_and_missing_folder_is_empty(spark, scratch):
    assert read_batches(spark, os.path.join(scratch, "none"), "word string").count() == 0
    os.makedirs(os.path.join(scratch, "batch_id=0"))
    with open(os.path.join(scratch, "batch_id=0", "part-0.parquet"), "wb") as f:
        f.write(b"not a parquet file")
    with pytest.raises(Exception):
        read_batches(spark, scratch, "word string").count()
