"""Streaming jobs over the table folder.

Each job reads its table as a stream of files, runs until everything
available is processed, and returns its final result read back from the
idempotent batch folders it wrote under the shared work area. Database sinks
go to an embedded in-memory database that only this process sees; production
runs pass their own JDBC URL to ``clicklens.streaming``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import ads as ad_ops
from clicklens.sources import derby_memory_url, read_table, scan_jdbc, sink_jdbc, work_dir
from clicklens.streaming import ads as ad_stream
from clicklens.streaming import trends
from clicklens.streaming import wordcount as wc
from clicklens.streaming.sinks import read_batches, run_available, write_batch
from clicklens.streaming.sources import table_stream

STOP_TOKENS = ["?", "!", "*"]


def _dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    base = work_dir(spark, job)
    return f"{base}/out", f"{base}/checkpoint"


def _private_db() -> str:
    return derby_memory_url(f"clicklens_{uuid.uuid4().hex}")


def _lines(spark, root):
    return table_stream(spark, root, "text_lines")


def stream_running_word_count(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_running_word_count")
    counts = wc.running_word_count(_lines(spark, root))
    return wc.run_update_log(spark, counts, out, ckpt, ["word"], "word string, count bigint")


def stream_batch_word_count(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_batch_word_count")
    counts = wc.interval_word_count(_lines(spark, root), "arrived_at", 3)
    return wc.run_update_log(
        spark, counts, out, ckpt, ["batch_start", "word"], "batch_start timestamp, word string, count bigint"
    )


def stream_filtered_word_count(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_filtered_word_count")
    counts = wc.interval_word_count(_lines(spark, root), "arrived_at", 3, stop_tokens=STOP_TOKENS)
    return wc.run_update_log(
        spark, counts, out, ckpt, ["batch_start", "word"], "batch_start timestamp, word string, count bigint"
    )


def stream_sliding_word_count(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_sliding_word_count")
    counts = wc.sliding_word_count(_lines(spark, root), "arrived_at", 6, 3)
    return wc.run_update_log(
        spark,
        counts,
        out,
        ckpt,
        ["window_start", "window_end", "word"],
        "window_start timestamp, window_end timestamp, word string, count bigint",
    )


def file_stream_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Running counts of single-space-separated tokens."""
    out, ckpt = _dirs(spark, "file_stream_word_count")
    counts = wc.running_word_count(_lines(spark, root), "line", " ")
    return wc.run_update_log(spark, counts, out, ckpt, ["word"], "word string, count bigint")


def stream_row_count(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_row_count")
    counts = wc.record_count(_lines(spark, root))
    return wc.run_update_log(spark, counts, out, ckpt, [], "records bigint")


def stream_sink_jdbc(spark: SparkSession, root: str) -> DataFrame:
    """Whole running word-count state appended after every batch to a
    database table with a write time; returns the stored history."""
    _, ckpt = _dirs(spark, "stream_sink_jdbc")
    url = _private_db()
    wc.run_history_sink(wc.running_word_count(_lines(spark, root)), ckpt, url, "wordcount")
    return scan_jdbc(spark, url, "wordcount").select(
        F.col("batch_id").cast("bigint").alias("batch_id"), "word", F.col("count").cast("bigint").alias("count")
    )


def _messages(spark, root):
    return table_stream(spark, root, "ad_click_log")


def _blocklist(spark, root):
    return read_table(spark, root, "ad_blocklist")


def stream_kafka_values(spark: SparkSession, root: str) -> DataFrame:
    """Message values (topic, value) of the click log read as a stream."""
    out, ckpt = _dirs(spark, "stream_kafka_values")
    values = _messages(spark, root).select("topic", "value")
    run_available(values, ckpt, lambda df, b: write_batch(df, out, b), "append")
    return read_batches(spark, out, "topic string, value string").drop("batch_id")


def stream_ad_click_parse(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_ad_click_parse")
    return ad_stream.run_parse(spark, _messages(spark, root), out, ckpt)


def stream_ad_blocklist_filter(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_ad_blocklist_filter")
    return ad_stream.run_filtered(spark, _messages(spark, root), _blocklist(spark, root), out, ckpt)


def stream_ad_dynamic_blocklist(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_ad_dynamic_blocklist")
    return ad_stream.run_dynamic_blocklist(
        spark, _messages(spark, root), _blocklist(spark, root), out, ckpt, _private_db(), 100
    )


def stream_ad_city_counts(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_ad_city_counts")
    return ad_stream.run_city_counts(spark, _messages(spark, root), _blocklist(spark, root), out, ckpt, _private_db())


def stream_ad_province_top_n(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_ad_province_top_n")
    return ad_stream.run_province_top_n(
        spark, _messages(spark, root), _blocklist(spark, root), out, ckpt, _private_db(), 10
    )


def ad_click_realtime_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole live ad job with blocklist feedback; returns the final city
    counts."""
    out, ckpt = _dirs(spark, "ad_click_realtime_job")
    return ad_stream.run_realtime_job(
        spark, _messages(spark, root), _blocklist(spark, root), out, ckpt, _private_db(), 100, 10
    )


def ad_click_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Each ad's clicks per minute and over the hour up to it, kept in a
    database by a live stream. The stream runs in five-second batches; this job
    stops it when it has caught up with the click log."""
    _, ckpt = _dirs(spark, "ad_click_trend_job")
    url = _private_db()
    query = trends.start_trends(_messages(spark, root), _blocklist(spark, root), ckpt, url)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return trends.read_trends(spark, url)


def sink_jdbc_job(spark: SparkSession, root: str) -> DataFrame:
    """Heavy clickers appended with a write time to a new database table,
    read back without the write time."""
    flagged = ad_ops.dynamic_blocklist(
        ad_ops.clean_clicks(read_table(spark, root, "ad_click_log"), _blocklist(spark, root)), 100
    )
    url = _private_db()
    sink_jdbc(flagged, url, "black_list")
    stored = scan_jdbc(spark, url, "black_list")
    return stored.select(
        F.col("click_date").cast("date").alias("click_date"),
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("ad_id").cast("bigint").alias("ad_id"),
        F.col("clicks").cast("bigint").alias("clicks"),
    )


_COMMA_TOKENS = """
CASE WHEN line = '' THEN ['']
     WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
     ELSE string_split(regexp_replace(line, ',+$', ''), ',') END"""

_SPACE_TOKENS = """
CASE WHEN line = '' THEN ['']
     WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
     ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END"""

STREAM_RUNNING_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM text_lines, unnest({_COMMA_TOKENS}) AS t(word) GROUP BY word
"""

FILE_STREAM_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM text_lines, unnest({_SPACE_TOKENS}) AS t(word) GROUP BY word
"""

# 3-second intervals aligned to the epoch, by arrival time.
_INTERVAL_START = "make_timestamp((epoch_us(arrived_at) // 3000000) * 3000000)"

STREAM_BATCH_WORD_COUNT_SQL = f"""
SELECT {_INTERVAL_START} AS batch_start, word, count(*) AS count
FROM text_lines, unnest({_COMMA_TOKENS}) AS t(word) GROUP BY ALL
"""

STREAM_FILTERED_WORD_COUNT_SQL = f"""
SELECT {_INTERVAL_START} AS batch_start, word, count(*) AS count
FROM text_lines, unnest({_COMMA_TOKENS}) AS t(word) WHERE word NOT IN ('?', '!', '*') GROUP BY ALL
"""

STREAM_SLIDING_WORD_COUNT_SQL = f"""
WITH w AS (
    SELECT word, {_INTERVAL_START} AS s FROM text_lines, unnest({_COMMA_TOKENS}) AS t(word)
),
both_windows AS (
    SELECT s AS window_start, word FROM w
    UNION ALL SELECT s - INTERVAL 3 SECOND, word FROM w
)
SELECT window_start, window_start + INTERVAL 6 SECOND AS window_end, word, count(*) AS count
FROM both_windows GROUP BY ALL
"""

STREAM_ROW_COUNT_SQL = "SELECT count(line) AS records FROM text_lines"

STREAM_KAFKA_VALUES_SQL = "SELECT topic, value FROM ad_click_log"


def stream_sink_console(spark: SparkSession, root: str) -> DataFrame:
    """Print the first ten rows of each batch of text lines; returns the
    printed rows with their batch id."""
    out, ckpt = _dirs(spark, "stream_sink_console")
    lines = table_stream(spark, root, "text_lines").select("file_path", "line_no", "line")
    wc.run_console_preview(lines, out, ckpt, 10)
    return read_batches(spark, out, "file_path string, line_no bigint, line string")
