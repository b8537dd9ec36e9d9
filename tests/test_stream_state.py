"""State that streams keep: on disk, and as a stored ranking. All clicks and
lines are made up."""

import os
import random
import uuid
from clicklens.streaming.sinks import STATE_PROVIDER, state_on_disk

MESSAGES = "topic string, kafka_partition int, kafka_offset bigint, arrival_ts timestamp, value string"
NOON = 1_793_620_800  # 2026-11-02 12:00 UTC


def files_under(path):
    return [name for _, _, names in os.walk(path) for name in names]


def test_a_state_store_named_by_the_session_is_kept(spark):
    own = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(STATE_PROVIDER, own)
    try:
        with state_on_disk(spark):
            assert spark.conf.get(STATE_PROVIDER) == own
        assert spark.conf.get(STATE_PROVIDER) == own
    finally:
        spark.conf.unset(STATE_PROVIDER)
