"""Sliding counts and rankings that are revised as late rows arrive.

Each micro-batch adds its counts per pane to a ledger, and then computes anew the
windows that its rows touch. The result is partitioned by window end in steps of
the window size, so a row touches two partitions at most. These are replaced
whole: a batch that runs again after a failure counts nothing twice, and no window
holds a key twice. Rankings are not replaced but
appended: each batch adds a revision of every open window that it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwise.functions.time import floor_to
from clickwise.operators.topn import top_n_over_runs
from clickwise.operators.windows import count_intervals, expand_intervals, pane_counts
from clickwise.streaming.ledger import Ledger
from clickwise.streaming.ranked import newest_times

HOUR = 3600

#: Partitions that one task writes, about: fewer than the files that it may keep open without sorting its rows.
PARTITIONS_TOGETHER = 4


def _steps(first: Column, last: Column, step: int) -> Column:
    return F.explode(F.sequence(floor_to(first, step), floor_to(last, step), F.lit(step).cast("long")))


def _replace_partitions(df: DataFrame, path: str, *columns: str) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*columns).parquet(path)


class _Panes:
    """The counts per ``key`` and pane of all batches up to this one, by hour."""

    def __init__(self, batch: DataFrame, batch_id: int, time_col: str, key: str, slide: int, path: str):
        self._ledger = Ledger(batch.sparkSession, path, f"`{key}` {batch.schema[key].dataType.simpleString()}, pane long", "hour")
        self._batch_id = batch_id
        counts = pane_counts(batch, time_col, key, slide).withColumn("hour", floor_to("pane", HOUR))
        self._ledger.add(batch_id, counts)
        #: The panes that the batch added to.
        self.added = self._ledger.of_batch(batch_id).select("pane").distinct()

    def around(self, windows: DataFrame, first: Column, last: Column) -> DataFrame:
        """All counts in the hours from ``first`` to ``last`` of each row of ``windows``."""
        hours = [r.hour for r in windows.select(_steps(first, last, HOUR).alias("hour")).distinct().collect()]  # a row an hour
        return self._ledger.before(self._batch_id + 1, F.col("hour").isin(hours))


def partition_counts(known: DataFrame, touched: DataFrame, key: str, size: int, slide: int, count_name: str) -> DataFrame:
    """The windows of the ``touched`` partitions (first_end) from the counts per pane in ``known``.

    Runs of windows are cut at the partitions' bounds and dealt to them. They
    become a row for each window at the end, so that no such row is shuffled.
    """
    runs = count_intervals(known, "pane", key, size, slide, weight=F.col("count"))
    cut = runs.withColumn("first_end", _steps(F.col("end_from"), F.col("end_to") - slide, size))
    cut = cut.join(F.broadcast(touched), "first_end", "left_semi").withColumns(
        {"end_from": F.greatest("end_from", "first_end"), "end_to": F.least("end_to", F.col("first_end") + size)}
    )
    dealt = cut.repartitionByRange(touched.count() // PARTITIONS_TOGETHER + 1, "first_end", key)
    return expand_intervals(dealt, [key, "first_end"], size, slide, count_name)


def start_revised_counts(
    stream: DataFrame,
    time_col: str,
    key: str,
    size: int,
    slide: int,
    count_name: str,
    output: str,
    state_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a query that keeps one row per sliding window and ``key`` in ``output``.

    Its partitions ``first_end`` hold the windows that end within ``size`` seconds from there.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        panes = _Panes(batch, batch_id, time_col, key, slide, state_dir)
        touched = panes.added.select(_steps(F.col("pane") + slide, F.col("pane") + size, size).alias("first_end")).distinct()
        known = panes.around(touched, F.col("first_end") - size, F.col("first_end") + size)
        _replace_partitions(partition_counts(known, touched, key, size, slide, count_name), output, "first_end")

    writer = stream.select(key, time_col).writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_revised_top_n(
    stream: DataFrame,
    time_col: str,
    key: str,
    size: int,
    slide: int,
    n: int,
    count_name: str,
    output: str,
    state_dir: str,
    checkpoint: str,
    lateness: int,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a query that ranks every sliding window anew whenever rows arrive for it.

    Each micro-batch appends the top ``n`` of the windows it touches to ``output``,
    under its number in ``batch_id``; the highest one is a window's latest ranking.
    A window is final once an event ``lateness`` seconds past its end has been seen
    in an earlier batch: later rows no longer change it.
    """
    panes_path, progress_path = f"{state_dir}/panes", f"{state_dir}/progress"

    def process(batch: DataFrame, batch_id: int) -> None:
        before, _ = newest_times(batch, batch_id, time_col, progress_path)
        panes = _Panes(batch, batch_id, time_col, key, slide, panes_path)
        ends = F.explode(F.sequence(F.col("pane") + slide, F.col("pane") + size, F.lit(slide).cast("long")))
        touched = panes.added.select(ends.alias("window_end")).distinct()
        if before is not None:
            touched = touched.where(F.col("window_end") > before - lateness)
        known = panes.around(touched, F.col("window_end") - size, F.col("window_end") - slide)
        runs = count_intervals(known, "pane", [key], size, slide, weight=F.col("count"))
        ranked = top_n_over_runs(runs, key, slide, size, n, count_name).join(touched, "window_end", "left_semi")
        ranked.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = stream.select(key, time_col).writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
