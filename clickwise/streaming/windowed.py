"""Continuous windowed counts and rankings with event-time watermarks.

A row's windows are expanded to their end times first; the watermark is then
declared on the window end with delay ``size + disorder``. The watermark is
thus the newest event time minus the disorder (to within one slide), a window
closes once it passes the window's end, and each closed window is emitted once
in ``append`` mode. Rows behind the watermark are dropped from closed windows
only, and Spark reports them as ``numRowsDroppedByWatermark``.

Expanding before the stateful aggregate keeps the plan to one stateful
operator per count; for very high fan-out (a 1 hour window sliding by 5
seconds puts a row in 720 windows) the state store sees that many updates per
row, which is the cost of per-window results that are final when emitted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.functions.time import floor_to, sliding_window_ends


def _end_ts(col: Column) -> Column:
    return F.timestamp_seconds(col)


def with_window_ends(stream: DataFrame, time_col: str, size: int, slide: int, disorder: int = 0) -> DataFrame:
    """Explode each row into its sliding windows and declare the watermark on the window end.

    Adds ``window_end`` (epoch seconds) and ``window_end_ts`` (timestamp, watermarked).
    """
    ends = sliding_window_ends(F.col(time_col), size, slide) if size != slide else F.array(floor_to(F.col(time_col), size) + F.lit(size))
    exploded = stream.where(F.col(time_col).isNotNull()).withColumn("window_end", F.explode(ends))
    return exploded.withColumn("window_end_ts", _end_ts(F.col("window_end"))).withWatermark(
        "window_end_ts", f"{size + disorder} seconds"
    )


def windowed_counts(
    stream: DataFrame,
    time_col: str,
    keys: Sequence[str],
    size: int,
    slide: int,
    count_name: str = "count",
    disorder: int = 0,
    counted: Column | None = None,
) -> DataFrame:
    """Final count per window and key, emitted once the window closes.

    ``counted`` (a boolean column) selects the rows to count without filtering
    them out before the watermark, so rows that do not count still advance
    event time. Windows with a zero count are not emitted.
    """
    keyed = with_window_ends(stream, time_col, size, slide, disorder)
    agg = F.count(F.lit(1)) if counted is None else F.count_if(counted)
    out = keyed.groupBy("window_end_ts", "window_end", *keys).agg(agg.alias(count_name))
    return out.where(F.col(count_name) > 0).select(
        (F.col("window_end") - F.lit(size)).alias("window_start"), "window_end", *keys, count_name
    )


def windowed_distinct_counts(
    stream: DataFrame, time_col: str, distinct_col: str, size: int, slide: int, count_name: str, disorder: int = 0
) -> DataFrame:
    """Exact distinct ``distinct_col`` per closed window: one aggregate per (window, value), then one per window."""
    keyed = with_window_ends(stream.where(F.col(distinct_col).isNotNull()), time_col, size, slide, disorder)
    per_value = keyed.groupBy("window_end_ts", "window_end", distinct_col).agg(F.count(F.lit(1)).alias("_n"))
    out = per_value.groupBy("window_end_ts", "window_end").agg(F.count(F.lit(1)).alias(count_name))
    return out.select((F.col("window_end") - F.lit(size)).alias("window_start"), "window_end", count_name)
