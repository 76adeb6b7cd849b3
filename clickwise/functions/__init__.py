"""Column expressions shared by the jobs: text cleaning, strict numbers, event time."""

from clickwise.functions.text import strict_int, strict_long, strip_control
from clickwise.functions.time import (
    day_of,
    floor_to,
    format_epoch_ms,
    parse_log_time,
    sliding_window_ends,
)

__all__ = [
    "day_of",
    "floor_to",
    "format_epoch_ms",
    "parse_log_time",
    "sliding_window_ends",
    "strict_int",
    "strict_long",
    "strip_control",
]
