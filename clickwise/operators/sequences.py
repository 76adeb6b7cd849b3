"""Order-dependent operators over per-key event sequences.

``previous_rows`` gives each row the ``n`` rows before it in its key's order.
A single ``lag`` window partitioned by key sends an attacked account's whole
history to one task, so the order is cut into buckets (any column that rises
with the order, such as the hour of the event or a block of arrival numbers):

1. ``lag`` inside each (key, bucket) covers every row but the first ``n`` of a bucket;
2. the last ``n`` rows of each bucket form a small tail;
3. a window over the tails of one key (one row per non-empty bucket) hands
   each bucket the last ``n`` rows before it;
4. a join on (key, bucket) fills in the first rows.

``running_max_before`` uses the same cut for "largest value among earlier rows".
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    bucket: Column,
    carry: Sequence[str],
    n: int = 1,
) -> DataFrame:
    """Add struct columns ``prev1 .. prevN`` holding ``carry`` of the rows 1..n before, in ``order_cols`` order.

    The order must be total within a key. ``bucket`` must not decrease along
    the order. Missing predecessors are null.
    """
    key_cols, order_cols, carry = list(key_cols), list(order_cols), list(carry)
    fields = list(dict.fromkeys(order_cols + carry))
    d = df.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(*key_cols, "_bucket").orderBy(*order_cols)
    payload = F.struct(*[F.col(c) for c in fields])
    d = d.withColumn("_pos", F.row_number().over(in_bucket))
    for j in range(1, n + 1):
        d = d.withColumn(f"_lag{j}", F.lag(payload, j).over(in_bucket))
    last_first = Window.partitionBy(*key_cols, "_bucket").orderBy(*[F.col(c).desc() for c in order_cols])
    tails = (
        df.withColumn("_bucket", bucket)
        .withColumn("_rr", F.row_number().over(last_first))
        .where(F.col("_rr") <= n)
        .groupBy(*key_cols, "_bucket")
        .agg(F.array_sort(F.collect_list(payload)).alias("_tail"))
    )
    earlier = Window.partitionBy(*key_cols).orderBy("_bucket").rowsBetween(-n, -1)
    gathered = F.array_sort(F.flatten(F.collect_list("_tail").over(earlier)))
    before = tails.select(*key_cols, "_bucket", gathered.alias("_before"))
    before = before.select(
        *key_cols,
        "_bucket",
        F.slice("_before", F.greatest(F.size("_before") - F.lit(n) + F.lit(1), F.lit(1)), n).alias("_before"),
    )
    joined = d.join(before, [*key_cols, "_bucket"], "left")
    out = joined
    for j in range(1, n + 1):
        from_tail = F.try_element_at(F.col("_before"), -(F.lit(j) - F.col("_pos") + F.lit(1)))
        out = out.withColumn(f"prev{j}", F.when(F.col("_pos") > j, F.col(f"_lag{j}")).otherwise(from_tail))
    drop = ["_bucket", "_pos", "_before"] + [f"_lag{j}" for j in range(1, n + 1)]
    return out.drop(*drop)


def running_max_before(
    df: DataFrame,
    key_cols: Sequence[str],
    order_col: str,
    value_col: str,
    bucket: Column,
    out_col: str = "max_before",
) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among rows of the same key with a smaller ``order_col``.

    ``order_col`` must be unique within a key (collapse copies first). The
    bucket summaries hold one row per (key, bucket); AQE broadcasts them back
    when they are small.
    """
    key_cols = list(key_cols)
    d = df.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(*key_cols, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_in_max", F.max(value_col).over(in_bucket))
    per_bucket = d.groupBy(*key_cols, "_bucket").agg(F.max(value_col).alias("_bucket_max"))
    earlier = Window.partitionBy(*key_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(*key_cols, "_bucket", F.max("_bucket_max").over(earlier).alias("_prefix_max"))
    joined = d.join(prefix, [*key_cols, "_bucket"], "left")
    best = F.greatest(F.col("_in_max"), F.col("_prefix_max"))
    return joined.withColumn(out_col, best).drop("_bucket", "_in_max", "_prefix_max")


def _scan_bursts(span: int, min_fails: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Walk the seconds of one key after another, holding one open burst at a time."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        user, first_seq, opened, last, count = None, None, None, None, 0
        for batch in batches:
            found = []
            for key, t, success, n, seq in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if count and (key != user or t >= opened + span):
                    if count >= min_fails:
                        found.append((user, first_seq, opened, last, count))
                    count = 0
                if success:
                    count = 0
                if n:
                    if not count:
                        user, first_seq, opened = key, seq, t
                    last, count = t, count + n
            yield _bursts(found)
        yield _bursts([(user, first_seq, opened, last, count)] if count >= min_fails else [])

    return scan


def _bursts(found: list[tuple]) -> pa.RecordBatch:
    names = ["user_id", "first_seq", "first_fail_time", "last_fail_time", "fail_count"]
    return pa.record_batch([pa.array([row[i] for row in found], pa.int64()) for i in range(len(names))], names=names)


def failure_bursts(
    events: DataFrame,
    is_failure: Column,
    span: int = 2,
    min_fails: int = 2,
    key_col: str = "user_id",
    time_col: str = "epoch_s",
    seq_col: str = "seq",
) -> DataFrame:
    """Bursts of at least ``min_fails`` failures within ``span`` seconds of the first, with no success inside.

    Rows are taken per key in ``(time, seq)`` order. A success cancels the burst
    that it falls into; a burst still open at the end of a key's data closes there.

    A second is first reduced to whether it holds a success and to its failures
    after the last one, however many there are. Successes far from any failure
    are left out. The seconds of a key are then read in order by one task, which
    holds one burst in memory, so an attack may go on for any length of time.
    """
    rows = events.select(
        F.col(key_col).cast("long").alias("user_id"),
        F.col(seq_col).alias("seq"),
        F.col(time_col).cast("long").alias("t"),
        F.coalesce(is_failure, F.lit(False)).alias("fail"),
    )
    failures, second = rows.where("fail").drop("fail"), ["user_id", "t"]
    near = failures.select(*second).distinct().select("user_id", F.explode(F.sequence(F.col("t"), F.col("t") + (span - 1))).alias("t"))
    successes = rows.where("not fail").join(near.distinct(), second, "left_semi")
    successes = successes.groupBy(F.struct(*second).alias("at")).agg(F.max("seq").alias("last_success")).select("at.*", "last_success")
    # The struct lets Spark split a second with very many failures before they are counted.
    after = failures.join(successes, second, "left").where("last_success is null or seq > last_success")
    after = after.groupBy(F.struct(*second).alias("at")).agg(F.count("*").alias("n"), F.min("seq").alias("first_seq"))
    seconds = successes.join(after.select("at.*", "n", "first_seq"), second, "full")
    in_order = seconds.select(*second, F.col("last_success").isNotNull().alias("success"), "n", "first_seq")
    in_order = in_order.repartition("user_id").sortWithinPartitions(*second)
    columns = "user_id long, first_seq long, first_fail_time long, last_fail_time long, fail_count long"
    return in_order.mapInArrow(_scan_bursts(span, min_fails), columns)
