"""Bounded-memory estimates: distinct counts and heavy hitters, from Spark's built-in sketches.

The sketches are mergeable, so those of each task combine without moving the values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hll_estimate(col: str | Column, lg_k: int = 14) -> Column:
    """Estimated distinct count of ``col`` from an HLL sketch with ``2^lg_k`` slots.

    ``lg_k = 14`` gives a relative standard error of about 0.8%.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def heavy_hitters(
    df: DataFrame, group_cols: Sequence[str], item: str, share: float, counters: int = 10_000, total: str = "group_total"
) -> DataFrame:
    """Items estimated to hold at least ``share`` of their group's rows: ``group..., item, count_est, <total>``.

    At most ``1 / share`` items can hold that much; a few more are asked for
    because estimates may run high.
    """
    most = math.ceil(1.1 / share) + 2
    top = F.expr(f"approx_top_k(`{item}`, {most}, {counters})")
    grouped = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias(total), top.alias("_top"))
    return (
        grouped.select(*group_cols, total, F.explode("_top").alias("_one"))
        .select(*group_cols, F.col("_one.item").alias(item), F.col("_one.count").alias("count_est"), total)
        .where(F.col("count_est") >= F.lit(share) * F.col(total))
    )
