"""Top-N per window.

``top_n_per_group`` ranks rows within groups with ``row_number``; Spark plans a
``WindowGroupLimit`` before and after the shuffle, so at most N rows per group
and map task cross the network.

``sliding_top_n`` ranks keys in every window of a sliding count without
materialising the count of every (window, key) pair, which is ``size / slide``
times the rows. It starts from the constant-count runs of
``windows.count_intervals`` and numbers windows by ``end / slide``. Each run
``[a, b)`` of window numbers is split into its canonical aligned blocks
``[node * 2^l, (node + 1) * 2^l)`` (at most two per level, as in a segment tree).
Every window lies in exactly one block per level, and the runs covering a
window are exactly the runs assigned to the blocks that contain it, each key at
most once. Top-N is decomposable (the top N of a union is the top N of the
parts' top N), so keeping N entries per block and then N per window over the
window's blocks gives the exact ranking. The work grows with
runs x log(run length) and windows x levels x N, never with rows x fan-out.

Most keys are too rare to be ranked in any window. ``contenders`` finds the others
from counts per half window, and only their rows near windows where they can be
ranked are split into runs and blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.time import floor_to
from clickwise.operators.windows import _keys, count_intervals
from clickwise.session import stored


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (a total order gives distinct ranks)."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def _canonical_blocks(runs: DataFrame, key: str) -> DataFrame:
    """The canonical blocks ``key, count, lvl, node`` of runs ``key, count, a, b`` of window numbers ``[a, b)``.

    On each level, ``first`` to ``last`` are the blocks that lie whole in the run.
    The first is taken if it is its parent's right half, the last if it is its
    parent's left half; any other lies in a parent that is whole in the run too.
    """
    levels = F.sequence(F.lit(0), F.floor(F.log2(F.col("b") - F.col("a"))).cast("int") + 1)  # one to spare for rounding in log2
    whole = runs.select(key, "count", "a", "b", F.explode(levels).alias("lvl")).select(
        key,
        "count",
        "lvl",
        F.expr("shiftright(a + shiftleft(1L, lvl) - 1, lvl)").alias("first"),
        (F.expr("shiftright(b, lvl)") - 1).alias("last"),
    )
    ends = F.array(
        F.when(F.col("first").bitwiseAND(F.lit(1)) == 1, F.col("first")),
        F.when(F.col("last").bitwiseAND(F.lit(1)) == 0, F.col("last")),
    )
    taken = whole.where(F.col("first") <= F.col("last")).select(key, "count", "lvl", F.explode(ends).alias("node"))
    return taken.where(F.col("node").isNotNull())


def top_n_over_runs(runs: DataFrame, key: str, slide: int, size: int, n: int, count_name: str = "count") -> DataFrame:
    """Rank keys per window from constant-count runs ``key, count, end_from, end_to``.

    Returns ``window_start, window_end, rank, key, count_name`` for ranks 1..n,
    ordered by count descending then key ascending.
    """
    numbered = runs.select(
        key,
        F.col("count"),
        (F.col("end_from") / F.lit(slide)).cast("bigint").alias("a"),
        (F.col("end_to") / F.lit(slide)).cast("bigint").alias("b"),
    )
    order = [F.col("count").desc(), F.col(key).asc()]
    per_block = top_n_per_group(_canonical_blocks(numbered, key), ["lvl", "node"], order, n, "_r")
    window_no = F.explode(F.expr("sequence(shiftleft(node, lvl), shiftleft(node + 1, lvl) - 1)"))
    per_window = per_block.select(window_no.alias("w"), key, "count")
    ranked = top_n_per_group(per_window, ["w"], order, n, "rank")
    end = F.col("w") * F.lit(slide)
    return ranked.select(
        (end - F.lit(size)).alias("window_start"),
        end.alias("window_end"),
        F.col("rank").cast("int").alias("rank"),
        key,
        F.col("count").alias(count_name),
    )


def contenders(df: DataFrame, time_col: str, key: str, size: int, n: int, weight: Column | None = None) -> DataFrame:
    """The ``key`` values that can be among the top ``n`` of a window of ``size`` seconds, with each ``slot`` such a window touches.

    Time is cut into slots of half a window. A window holds one slot whole and
    parts of the two beside it. So its n-th highest count is at least that of the
    whole slot, and a key that reaches it has a third of it in one of the three.
    Rankings stay right without the rows of all other keys and slots.
    """
    half = size // 2
    rows = df.where(F.col(time_col).isNotNull()).select(
        F.col(key).alias("key"), floor_to(F.col(time_col), half).alias("slot"), (F.lit(1) if weight is None else weight).alias("weight")
    )
    # Nearly every row has a key and slot of its own, so sums made before the shuffle would hold all rows that a task reads.
    dealt = rows.repartition("key", "slot")
    counts = stored(dealt.groupBy("key", "slot").agg(F.sum("weight").alias("count")), "slot-counts")
    # How many keys have each count: a few rows per slot, however many keys there are.
    tally = counts.groupBy("slot", "count").agg(F.count("*").alias("keys"))
    highest_first = Window.partitionBy("slot").orderBy(F.desc("count"))
    reached = F.when(F.col("keys") >= n, F.col("count"))
    slots = stored(tally.withColumn("keys", F.sum("keys").over(highest_first)).groupBy("slot").agg(F.max(reached).alias("nth")), "slots")

    def beside(slot: str) -> Column:
        return F.explode(F.array(*(F.col(slot) + F.lit(step * half) for step in (-1, 0, 1))))

    # A slot without n keys sets no bound for the windows that hold it whole, such as the first and the last ones of all.
    bounds = slots.select(F.col("slot").alias("whole"), "nth")
    able = counts.select("key", "count", beside("slot").alias("whole")).join(F.broadcast(bounds), "whole", "left")
    able = able.where(F.col("nth").isNull() | (3 * F.col("count") >= F.col("nth"))).select("key", "whole").distinct()
    touched = able.select(F.col("key").alias(key), beside("whole").alias("slot")).distinct()
    return touched.join(F.broadcast(slots.select("slot")), "slot", "left_semi").select(key, "slot")


def sliding_top_n(
    df: DataFrame,
    time_col: str,
    key: str,
    size: int,
    slide: int,
    n: int,
    count_name: str = "count",
    weight: Column | None = None,
) -> DataFrame:
    """Top ``n`` keys by row count in every sliding window, ties broken by key ascending."""
    if size > 1:
        able = stored(contenders(df, time_col, key, size, n, weight).toDF("able", "able_slot"), "contenders")
        in_slot = floor_to(F.col(time_col), size // 2) == F.col("able_slot")
        df = df.join(able, F.col(key).eqNullSafe(F.col("able")) & in_slot, "left_semi")
    runs = count_intervals(df, time_col, _keys(key), size, slide, weight)
    return top_n_over_runs(runs, key, slide, size, n, count_name)


def report_blocks(
    ranked: DataFrame,
    window_col: str,
    line_format: str,
    line_args: Sequence[str],
    header: Column,
    rule: str,
) -> DataFrame:
    """One text block per window: a header line, one ``line_format`` line per rank, then ``rule``.

    ``ranked`` holds at most N rows per window (the output of a top-N), so
    gathering a window's lines into one value is bounded by N.
    """
    line = F.format_string(line_format, *[F.col(c) for c in line_args])
    grouped = ranked.groupBy(window_col).agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank"), line.alias("line")))).alias("lines")
    )
    body = F.array_join(F.transform(F.col("lines"), lambda x: x["line"]), "\n")
    return grouped.select(
        window_col,
        F.concat_ws("\n", header, body, F.lit(rule)).alias("report"),
    )
