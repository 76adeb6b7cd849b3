"""Per-key event caps: number events within a group in time order and keep the first ``cap``.

The click-spam filter numbers each user's clicks on one ad within a day in
``(epoch_s, seq)`` order, keeps the first ``cap``, warns once on click
``cap + 1`` and drops the rest. A plain ``row_number`` over the group would put
a spamming user's whole day in one task. Instead:

1. Exact copies (same ``seq``) collapse into one row with a ``copies`` weight,
   so a replayed stretch never piles up in one place.
2. Per (group, second), the clicks in earlier seconds give an offset; that
   window holds at most one row per second of the group's period (86,400 for a
   day), whatever the click volume.
3. Within (group, second), the clicks with a smaller ``seq`` give the rest of
   the offset.

``first_number`` is then the number of the first copy of each distinct click;
the copies hold ``first_number .. first_number + copies - 1``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEPT = "kept"
WARNED = "warned"
DROPPED = "dropped"


def number_events(events: DataFrame, group_cols: Sequence[str], time_col: str = "epoch_s", seq_col: str = "seq") -> DataFrame:
    """Distinct events with ``copies``, ``first_number`` (1-based) and ``group_total``.

    Rows with the same ``seq`` must be identical; they count as separate events
    that share one position in the order.
    """
    group_cols = list(group_cols)
    collapsed = events.groupBy(*events.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_second = collapsed.groupBy(*group_cols, time_col).agg(F.sum("copies").alias("_in_second"))
    before = Window.partitionBy(*group_cols).orderBy(time_col).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    second_offsets = per_second.select(
        *group_cols,
        time_col,
        F.coalesce(F.sum("_in_second").over(before), F.lit(0)).alias("_second_offset"),
        F.sum("_in_second").over(whole).alias("group_total"),
    )
    within = Window.partitionBy(*group_cols, time_col).orderBy(seq_col).rowsBetween(Window.unboundedPreceding, -1)
    numbered = collapsed.withColumn("_seq_offset", F.coalesce(F.sum("copies").over(within), F.lit(0)))
    return numbered.join(second_offsets, [*group_cols, time_col]).select(
        *events.columns,
        "copies",
        (F.col("_second_offset") + F.col("_seq_offset") + F.lit(1)).cast("bigint").alias("first_number"),
        F.col("group_total").cast("bigint").alias("group_total"),
    )


def status_of(number: F.Column, cap: int) -> F.Column:
    """``kept`` up to ``cap``, ``warned`` at ``cap + 1``, ``dropped`` above."""
    return F.when(number <= cap, F.lit(KEPT)).when(number == cap + 1, F.lit(WARNED)).otherwise(F.lit(DROPPED))


def tag_events(numbered: DataFrame, cap: int) -> DataFrame:
    """One row per original event with ``click_number`` and ``status``; copies get consecutive numbers."""
    numbers = F.explode(F.sequence(F.col("first_number"), F.col("first_number") + F.col("copies") - F.lit(1)))
    base = [c for c in numbered.columns if c not in ("copies", "first_number", "group_total")]
    return numbered.select(*base, numbers.alias("click_number")).withColumn("status", status_of(F.col("click_number"), cap))


def first_over_cap(numbered: DataFrame, group_cols: Sequence[str], cap: int, time_col: str = "epoch_s") -> DataFrame:
    """One row per group with more than ``cap`` events: ``group..., warned_at, clicks`` (warned_at = time of event cap + 1)."""
    last = F.col("first_number") + F.col("copies") - F.lit(1)
    hit = (F.col("first_number") <= cap + 1) & (last >= cap + 1)
    return numbered.where(hit).select(*group_cols, F.col(time_col).alias("warned_at"), F.col("group_total").alias("clicks"))
