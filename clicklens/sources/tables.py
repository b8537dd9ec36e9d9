"""The folder of input tables and the shared work folder.

Input tables live in one folder as ``<name>.parquet`` (a file or a folder of
part files, possibly partitioned). Jobs that must write intermediate or final
data (streams, sinks, lineage cuts) write under the cluster's shared
checkpoint folder, read from the session's ``spark.checkpoint.dir`` setting.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's
    checkpoint folder). Raises when neither is set: a machine-local fallback
    would break on a cluster."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "clicklens writes stream state and job outputs there"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/clicklens/{job}/{uuid.uuid4().hex}"
