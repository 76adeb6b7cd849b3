"""Continuous sliding-window counts and rankings for high window fan-out.

Keeping a count per (window, key) in the state store costs ``size / slide``
state updates per row (720 for 1 hour sliding by 5 seconds). Instead, each
micro-batch:

1. sums its rows per (key, pane) and adds them to a ledger by hour;
2. records the largest event time so far, so the watermark after the batch is
   ``floor((max time - disorder) / slide) * slide``, and how many of its rows
   were malformed or late;
3. takes the windows that this watermark closed (ends after the previous
   watermark, up to the new one) from the pane counts of their time span, with
   the exact batch operators, and writes them under the batch id.

Rows that arrive after their window closed are not counted in it; every
window is written once, from all rows that arrived before it closed. The work
of a batch is bounded by the panes of the closed windows' span, and hours that
no open window reaches are no longer read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwise.functions.time import floor_to
from clickwise.operators.topn import top_n_over_runs
from clickwise.operators.windows import count_intervals, expand_intervals, pane_counts
from clickwise.session import is_written
from clickwise.streaming.ledger import Ledger

PANE_BUCKET = 3600

PROGRESS = "max_time long, lines long, malformed long, late long, dropped long"


def _watermark(max_time: int | None, disorder: int, slide: int) -> int | None:
    if max_time is None:
        return None
    return (int(max_time) - disorder) // slide * slide


def newest_times(batch: DataFrame, batch_id: int, time_col: str, path: str) -> tuple[int | None, int | None]:
    """The largest event time before and after ``batch``; the latter is stored in ``path`` for the next batch."""
    spark = batch.sparkSession
    before = spark.read.parquet(f"{path}/batch_id={batch_id - 1}").first()[0] if batch_id else None
    now = max((t for t in (before, batch.agg(F.max(time_col)).first()[0]) if t is not None), default=None)
    spark.createDataFrame([(now,)], "max_time bigint").write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return before, now


def _line_counts(rows: DataFrame, time_col: str, low: int | None, size: int, slide: int) -> tuple:
    """The ``PROGRESS`` of one batch, given the watermark ``low`` before it."""
    well_formed, time = F.col("well_formed"), F.col(time_col)
    late = F.lit(False) if low is None else well_formed & (time < low)
    dropped = late & (floor_to(time, slide) + size <= F.lit(low))
    counts = (F.count_if(part) for part in (~well_formed, late, dropped))
    return tuple(rows.agg(F.max(F.when(well_formed, time)), F.count("*"), *counts).first())


def start_closed_windows(
    stream: DataFrame,
    time_col: str,
    keys: Sequence[str],
    size: int,
    slide: int,
    result: Callable[[DataFrame], DataFrame],
    output: str,
    state_dir: str,
    checkpoint: str,
    disorder: int = 0,
    counted: Column | None = None,
    tag: Callable[[DataFrame], DataFrame] | None = None,
    quarantine: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a query that appends the windows of size ``size`` sliding by ``slide`` to ``output`` once they close.

    ``result`` turns runs of window ends with a constant count per key
    (``operators.windows.count_intervals``) into the rows to write. Rows that
    ``counted`` leaves out still move event time on. ``tag`` parses raw lines: it
    adds the columns used here and ``well_formed``. The other lines go to
    ``quarantine`` as they came; rows without an event time are treated alike.
    ``line_report`` tells what became of all rows.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark: SparkSession = batch.sparkSession
        rows = (tag(batch) if tag else batch.withColumn("well_formed", F.col(time_col).isNotNull())).persist()
        progress = spark.read.schema(PROGRESS)
        before = progress.parquet(f"{state_dir}/progress/batch_id={batch_id - 1}").first().max_time if batch_id else None
        low = _watermark(before, disorder, slide)
        newest, *lines = _line_counts(rows, time_col, low, size, slide)
        now = max((t for t in (before, newest) if t is not None), default=None)
        spark.createDataFrame([(now, *lines)], PROGRESS).write.mode("overwrite").parquet(f"{state_dir}/progress/batch_id={batch_id}")
        if quarantine:
            malformed = rows.where(~F.col("well_formed")).select(batch.columns)
            malformed.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")

        key_schema = ", ".join(f"`{key}` {rows.schema[key].dataType.simpleString()}" for key in keys)
        ledger = Ledger(spark, f"{state_dir}/panes", f"{key_schema}{', ' if keys else ''}pane long", "hour")
        used = rows.where("well_formed") if counted is None else rows.where("well_formed").where(counted)
        panes = pane_counts(used, time_col, keys, slide).withColumn("hour", floor_to("pane", PANE_BUCKET))
        needed = F.lit(True) if low is None else F.col("hour") >= (low + slide - size) // PANE_BUCKET * PANE_BUCKET
        ledger.add(batch_id, panes, still_needed=needed)
        rows.unpersist()

        high = _watermark(now, disorder, slide)
        if high is None or (low is not None and high <= low) or is_written(spark, f"{output}/batch_id={batch_id}"):
            return
        known = ledger.before(batch_id + 1, needed & (F.col("hour") < high)).where(F.col("pane") < high)
        runs = count_intervals(known.withColumn("all", F.lit(0)), "pane", [*keys, "all"], size, slide, weight=F.col("count")).drop("all")
        closed = {"end_to": F.least("end_to", F.lit(high + slide))}
        if low is not None:
            closed["end_from"] = F.greatest("end_from", F.lit(low + slide))
        result(runs.withColumns(closed).where("end_from < end_to")).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def line_report(spark: SparkSession, state_dir: str) -> DataFrame:
    """What became of the lines of each micro-batch: ``batch_id, lines, malformed, counted, late, dropped``.

    ``late`` lines came after a window that holds them had closed; those
    ``dropped`` found no open window at all. All others are ``counted`` everywhere.
    """
    progress = spark.read.schema(f"{PROGRESS}, batch_id long").parquet(f"{state_dir}/progress")
    counted = F.col("lines") - F.col("malformed") - F.col("late")
    return progress.select("batch_id", "lines", "malformed", counted.alias("counted"), "late", "dropped")


def start_sliding_counts(
    stream: DataFrame, time_col: str, keys: Sequence[str], size: int, slide: int, count_name: str, output: str, state_dir: str, checkpoint: str, **options
) -> StreamingQuery:
    """Start a query that appends the count of every key in every closed sliding window to ``output``.

    ``options`` are those of ``start_closed_windows``.
    """

    def counts(runs: DataFrame) -> DataFrame:
        return expand_intervals(runs, keys, size, slide, count_name)

    return start_closed_windows(stream, time_col, keys, size, slide, counts, output, state_dir, checkpoint, **options)


def start_sliding_top_n(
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
    **options,
) -> StreamingQuery:
    """Start a query that appends the top ``n`` keys of every closed sliding window to ``output``.

    ``options`` are those of ``start_closed_windows``.
    """

    def ranked(runs: DataFrame) -> DataFrame:
        return top_n_over_runs(runs, key, slide, size, n, count_name)

    return start_closed_windows(stream, time_col, [key], size, slide, ranked, output, state_dir, checkpoint, **options)
