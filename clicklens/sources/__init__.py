"""Readers and writers at the edges of the jobs."""

from clicklens.sources.tables import read_table, work_dir
from clicklens.sources.text import (
    read_lines,
    scan_text,
    scan_delimited,
    scan_json,
    scan_date_range,
)
from clicklens.sources.sinks import (
    sink_delimited,
    sink_partitioned,
    table_load_delimited,
)
from clicklens.sources.files import file_inventory

__all__ = [
    "read_table",
    "work_dir",
    "read_lines",
    "scan_text",
    "scan_delimited",
    "scan_json",
    "scan_date_range",
    "sink_delimited",
    "sink_partitioned",
    "table_load_delimited",
    "file_inventory",
]
