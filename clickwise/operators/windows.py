"""Windowed counts over epoch-number event times.

Windows are epoch-aligned and half-open: a sliding window of ``size`` that
slides by ``slide`` is ``[end - size, end)`` with ``end`` a multiple of
``slide``, and a row at time ``t`` belongs to every window whose end lies in
``(t, t + size]``. Empty windows give no row.

A 1 hour window sliding by 5 seconds puts each row into 720 windows. Expanding
rows into windows before the shuffle (what ``window(ts, size, slide)`` does)
multiplies the shuffled data by that fan-out. Instead, per key, a count over
sliding windows is a step function of the window end that only changes where a
row enters (``pane + slide``) or leaves (``pane + size + slide``) the windows.
``count_intervals`` computes that step function from two signed change points
per key and pane: one small aggregation and a per-key running sum. The work then grows
with the rows and the number of distinct change points per key, which the time
range bounds, so a hot key costs at most one change point per pane.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.time import floor_to, sliding_window_ends


def _keys(keys: Sequence[str] | str | None) -> list[str]:
    if keys is None:
        return []
    return [keys] if isinstance(keys, str) else list(keys)


def count_intervals(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str] | str,
    size: int,
    slide: int,
    weight: Column | None = None,
) -> DataFrame:
    """Per key, the runs of window ends over which the sliding count is constant.

    Returns ``keys..., count, end_from, end_to``: every window whose end ``e``
    satisfies ``end_from <= e < end_to`` (in steps of ``slide``) holds exactly
    ``count`` rows of the key. Only runs with a positive count are returned.
    ``weight`` counts a row that many times (default 1), which lets callers
    pre-aggregate copies.
    """
    key_cols = _keys(keys)
    if not key_cols:
        raise ValueError("count_intervals needs at least one key; use sliding_counts for a global count")
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    enter = F.col("pane") + F.lit(slide)
    changes = F.array(
        F.struct(enter.alias("end"), F.col("count").alias("delta")),
        F.struct((enter + F.lit(size)).alias("end"), (-F.col("count")).alias("delta")),
    )
    # Rows are summed by pane first, so that one row per key and pane is dealt by key. Its two change points, their sums
    # and the running sum then need no further shuffle.
    deltas = (
        pane_counts(df, time_col, key_cols, slide, weight)
        .repartition(*key_cols)
        .select(*key_cols, F.explode(changes).alias("c"))
        .groupBy(*key_cols, F.col("c.end").alias("end_from"))
        .agg(F.sum("c.delta").alias("delta"))
        .where(F.col("delta") != 0)
    )
    by_key = Window.partitionBy(*key_cols).orderBy("end_from")
    return (
        deltas.select(
            *key_cols,
            F.sum("delta").over(by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("count"),
            "end_from",
            F.lead("end_from").over(by_key).alias("end_to"),
        )
        .where(F.col("count") > 0)
    )


def expand_intervals(intervals: DataFrame, keys: Sequence[str] | str, size: int, slide: int, count_name: str = "count") -> DataFrame:
    """One row per (window, key) from ``count_intervals`` output: ``window_start, window_end, keys..., count``."""
    key_cols = _keys(keys)
    ends = F.explode(F.sequence(F.col("end_from"), F.col("end_to") - F.lit(slide), F.lit(slide)))
    return intervals.select(*key_cols, F.col("count").alias(count_name), ends.alias("window_end")).select(
        (F.col("window_end") - F.lit(size)).alias("window_start"),
        "window_end",
        *key_cols,
        count_name,
    )


def pane_counts(df: DataFrame, time_col: str, keys: Sequence[str] | str | None, slide: int, weight: Column | None = None) -> DataFrame:
    """Rows per key and ``slide``-long pane: ``keys..., pane, count``."""
    key_cols = _keys(keys)
    agg = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return (
        df.where(F.col(time_col).isNotNull())
        .groupBy(*key_cols, floor_to(F.col(time_col), slide).alias("pane"))
        .agg(agg.cast("bigint").alias("count"))
    )


def sliding_counts(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str] | str | None,
    size: int,
    slide: int,
    count_name: str = "count",
    weight: Column | None = None,
) -> DataFrame:
    """Rows per key in every sliding window that holds any: ``window_start, window_end, keys..., count``.

    With keys, the count runs come from ``count_intervals`` and are expanded to
    windows only at the end, with no shuffle after the expansion. Without keys,
    rows are first summed per pane (one partial aggregate), then each pane is
    spread over its ``size / slide`` windows and summed per window; that work
    is bounded by the number of panes, not by the rows.
    """
    key_cols = _keys(keys)
    if key_cols:
        runs = count_intervals(df, time_col, key_cols, size, slide, weight)
        return expand_intervals(runs, key_cols, size, slide, count_name)
    panes = pane_counts(df, time_col, None, slide, weight)
    ends = sliding_window_ends(F.col("pane"), size, slide)
    return (
        panes.select(F.explode(ends).alias("window_end"), "count")
        .groupBy("window_end")
        .agg(F.sum("count").alias(count_name))
        .select((F.col("window_end") - F.lit(size)).alias("window_start"), "window_end", count_name)
    )


def tumbling_window(time_col: str, size: int) -> list[Column]:
    """``window_start`` and ``window_end`` columns of the ``size``-long tumbling window of a row."""
    start = floor_to(F.col(time_col), size)
    return [start.alias("window_start"), (start + F.lit(size)).alias("window_end")]


def tumbling_agg(df: DataFrame, time_col: str, size: int, keys: Sequence[str] | str | None, *aggs: Column) -> DataFrame:
    """Aliased aggregates per tumbling window and key: ``window_start, window_end, keys..., aggs...``."""
    key_cols = _keys(keys)
    start = floor_to(F.col(time_col), size)
    out = df.where(F.col(time_col).isNotNull()).groupBy(start.alias("window_start"), *key_cols).agg(*aggs)
    agg_names = out.columns[1 + len(key_cols):]
    return out.select("window_start", (F.col("window_start") + F.lit(size)).alias("window_end"), *key_cols, *agg_names)


def sliding_distinct_counts(
    df: DataFrame,
    time_col: str,
    distinct_col: str,
    size: int,
    slide: int,
    count_name: str = "distinct_count",
) -> DataFrame:
    """Exact distinct ``distinct_col`` values in every sliding window: ``window_start, window_end, count``.

    A visit counts in the windows that hold it but not the same value's visit
    before it, which is one run of window ends. The runs' first and last ends are
    summed over all values; no visit is expanded to its windows.
    """
    per_pane = df.where(F.col(time_col).isNotNull() & F.col(distinct_col).isNotNull()).select(
        floor_to(F.col(time_col), slide).alias("pane"), F.col(distinct_col).alias("value")
    ).distinct()
    before = F.lag("pane").over(Window.partitionBy("value").orderBy("pane"))
    first, after_last = F.greatest(F.col("pane"), before + size) + slide, F.col("pane") + (size + slide)
    changes = F.array(F.struct(first.alias("end"), F.lit(1).alias("delta")), F.struct(after_last.alias("end"), F.lit(-1).alias("delta")))
    deltas = per_pane.select(changes.alias("changes")).select(F.explode("changes").alias("c"))
    deltas = deltas.groupBy(F.col("c.end").alias("end_from")).agg(F.sum("c.delta").alias("delta")).where(F.col("delta") != 0)
    in_order = Window.orderBy("end_from")  # one row for each window end at most
    runs = deltas.select(
        F.sum("delta").over(in_order).alias("count"), "end_from", F.lead("end_from").over(in_order).alias("end_to")
    ).where(F.col("count") > 0)
    return expand_intervals(runs, None, size, slide, count_name)
