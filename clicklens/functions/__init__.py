"""Column-expression helpers shared by the jobs. All stay JVM-side."""
from clicklens.functions.times import (
    ACTION_TIME_FORMAT,
    parse_strict_utc,
    parse_action_time,
    epoch_ms_to_ts,
    epoch_ms_to_date,
    utc_date_of_text,
)

__all__ = [
    "ACTION_TIME_FORMAT",
    "parse_strict_utc",
    "parse_action_time",
    "epoch_ms_to_ts",
    "epoch_ms_to_date",
    "utc_date_of_text",
]
