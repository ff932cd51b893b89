"""Sources and sinks: landed text files, Parquet tables, text exports and SQL views."""

from tablestats.sources.parquet import read_parquet, write_parquet
from tablestats.sources.paths import scratch_path
from tablestats.sources.text import (
    format_typed_lines,
    number_lines,
    read_landed_lines,
    read_lines,
    write_lines,
)
from tablestats.sources.views import register_view, run_sql

__all__ = [
    "format_typed_lines", "number_lines", "read_landed_lines", "read_lines",
    "read_parquet", "register_view", "run_sql", "scratch_path", "write_lines",
    "write_parquet",
]
