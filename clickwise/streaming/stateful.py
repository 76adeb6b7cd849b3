"""Stateful per-key stream operators built on ``applyInPandasWithState``.

Rows of one key may arrive in several chunks per micro-batch and in any order
inside them; each function concatenates a key's chunks and sorts them before
applying its state, so results do not depend on how a batch was split.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# These functions run on executors; ship their code with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _concat(chunks: Iterator[pd.DataFrame]) -> pd.DataFrame:
    parts = [c for c in chunks if len(c)]
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame()


PAIR_OUTPUT = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("first_fail_time", T.LongType()),
        T.StructField("last_fail_time", T.LongType()),
        T.StructField("first_seq", T.LongType()),
        T.StructField("last_seq", T.LongType()),
        T.StructField("message", T.StringType()),
    ]
)
LAST_ROW_STATE = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("epoch_s", T.LongType()), T.StructField("fail", T.BooleanType())]
)


def arrival_pairs_stream(logins: DataFrame, within: int = 2, message: str = "login fail in 2 seconds.") -> DataFrame:
    """Warn when a failure directly follows a failure of the same user in ``seq`` order and ``cur < prev + within``.

    The user's last row is kept in state across micro-batches and restarts;
    no row is dropped for lateness.
    """
    flagged = logins.select(
        "user_id", "seq", "epoch_s", F.coalesce(F.col("event_type") == F.lit("fail"), F.lit(False)).alias("fail")
    )

    def step(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = _concat(chunks)
        if rows.empty:
            return
        rows = rows.sort_values("seq", kind="stable").reset_index(drop=True)
        if state.exists:
            prev_seq, prev_t, prev_fail = state.get
            head = pd.DataFrame({"seq": [prev_seq], "epoch_s": [prev_t], "fail": [prev_fail]})
            rows = pd.concat([head, rows[["seq", "epoch_s", "fail"]]], ignore_index=True)
        seq = rows["seq"].to_numpy()
        t = rows["epoch_s"].to_numpy()
        fail = rows["fail"].to_numpy().astype(bool)
        hit = fail[1:] & fail[:-1] & (t[1:] < t[:-1] + within)
        last = rows.iloc[-1]
        state.update((int(last["seq"]), int(last["epoch_s"]), bool(last["fail"])))
        if hit.any():
            yield pd.DataFrame(
                {
                    "user_id": [int(key[0])] * int(hit.sum()),
                    "first_fail_time": t[:-1][hit].astype("int64"),
                    "last_fail_time": t[1:][hit].astype("int64"),
                    "first_seq": seq[:-1][hit].astype("int64"),
                    "last_seq": seq[1:][hit].astype("int64"),
                    "message": message,
                }
            )

    return flagged.groupBy("user_id").applyInPandasWithState(
        step, PAIR_OUTPUT, LAST_ROW_STATE, "append", GroupStateTimeout.NoTimeout
    )


BUFFER_STATE = T.StructType(
    [
        T.StructField("buf_t", T.ArrayType(T.LongType())),
        T.StructField("buf_seq", T.ArrayType(T.LongType())),
        T.StructField("buf_fail", T.ArrayType(T.BooleanType())),
        T.StructField("last_t", T.LongType()),
        T.StructField("last_seq", T.LongType()),
        T.StructField("last_fail", T.BooleanType()),
    ]
)


def event_order_pairs_stream(
    logins: DataFrame, within: int = 3, disorder: int = 5, message: str = "login fail!"
) -> DataFrame:
    """Two adjacent failures of a user in ``(epoch_s, seq)`` order less than ``within`` seconds apart, continuously.

    Rows up to ``disorder`` seconds behind the newest time are used. Rows wait in
    per-user state until the watermark passes them; only then is their order final, and they are
    released in order together with the last released row. An event-time
    timeout at the newest buffered time flushes users that go quiet. A user's
    state goes once the watermark is ``within`` seconds past the last row. Rows
    behind the watermark are dropped by Spark before they reach the state.
    """
    flagged = logins.select(
        "user_id",
        "seq",
        "epoch_s",
        F.coalesce(F.col("event_type") == F.lit("fail"), F.lit(False)).alias("fail"),
        F.timestamp_seconds("epoch_s").alias("event_ts"),
    ).withWatermark("event_ts", f"{disorder * 1000 + 1} milliseconds")  # Spark drops rows that equal the watermark

    def step(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = _concat(chunks)
        if state.exists:
            buf_t, buf_seq, buf_fail, last_t, last_seq, last_fail = state.get
        else:
            buf_t, buf_seq, buf_fail, last_t, last_seq, last_fail = [], [], [], None, None, None
        rows = pd.DataFrame({"epoch_s": list(buf_t or []), "seq": list(buf_seq or []), "fail": list(buf_fail or [])})
        if not new.empty:
            rows = pd.concat([rows, new[["epoch_s", "seq", "fail"]]], ignore_index=True)
        rows = rows.sort_values(["epoch_s", "seq"], kind="stable").reset_index(drop=True)
        watermark_s = state.getCurrentWatermarkMs() // 1000
        ready = rows if state.hasTimedOut else rows[rows["epoch_s"] <= watermark_s]
        held = rows.iloc[0:0] if state.hasTimedOut else rows[rows["epoch_s"] > watermark_s]
        out = None
        if len(ready):
            chain = ready
            if last_t is not None:
                head = pd.DataFrame({"epoch_s": [last_t], "seq": [last_seq], "fail": [last_fail]})
                chain = pd.concat([head, ready], ignore_index=True)
            t = chain["epoch_s"].to_numpy().astype("int64")
            seq = chain["seq"].to_numpy().astype("int64")
            fail = chain["fail"].to_numpy().astype(bool)
            hit = fail[1:] & fail[:-1] & (t[1:] - t[:-1] < within)
            if hit.any():
                out = pd.DataFrame(
                    {
                        "user_id": [int(key[0])] * int(hit.sum()),
                        "first_fail_time": t[:-1][hit],
                        "last_fail_time": t[1:][hit],
                        "first_seq": seq[:-1][hit],
                        "last_seq": seq[1:][hit],
                        "message": message,
                    }
                )
            last_t, last_seq, last_fail = int(t[-1]), int(seq[-1]), bool(fail[-1])
        if len(held) or last_t is not None and last_t + within > watermark_s:
            state.update(
                (
                    [int(v) for v in held["epoch_s"]],
                    [int(v) for v in held["seq"]],
                    [bool(v) for v in held["fail"]],
                    last_t,
                    last_seq,
                    last_fail,
                )
            )
            state.setTimeoutTimestamp((int(held["epoch_s"].max()) + 1 if len(held) else last_t + within) * 1000)
        elif state.exists:
            state.remove()
        if out is not None:
            yield out

    return flagged.groupBy("user_id").applyInPandasWithState(
        step, PAIR_OUTPUT, BUFFER_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


BURST_OUTPUT = "user_id long, first_seq long, first_fail_time long, last_fail_time long, fail_count long"
BURST_STATE = (
    "waiting array<struct<epoch_s: long, seq: long, fail: boolean>>, "
    "open struct<first_seq: long, first_fail_time: long, last_fail_time: long, fail_count: long>"
)


def failure_bursts_stream(logins: DataFrame, span: int = 2, min_fails: int = 2, disorder: int = 5) -> DataFrame:
    """Bursts of at least ``min_fails`` failures within ``span`` seconds of the first, with no success inside, continuously.

    Rows up to ``disorder`` seconds behind the newest time are used. A user's
    state holds the rows that the watermark has not passed and the open burst. It
    goes once the watermark is ``span`` seconds past the last of them.
    """
    flagged = logins.select(
        "user_id",
        "seq",
        "epoch_s",
        F.coalesce(F.col("event_type") == F.lit("fail"), F.lit(False)).alias("fail"),
        F.timestamp_seconds("epoch_s").alias("event_ts"),
    ).withWatermark("event_ts", f"{disorder * 1000 + 1} milliseconds")  # Spark drops rows that equal the watermark

    def step(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        waiting, burst = state.get if state.exists else ([], None)
        rows = [tuple(r) for r in waiting]
        for chunk in chunks:
            rows += zip(chunk["epoch_s"].tolist(), chunk["seq"].tolist(), chunk["fail"].tolist())
        rows.sort()
        passed = state.getCurrentWatermarkMs() // 1000
        closed = []
        for t, seq, fail in (r for r in rows if r[0] <= passed):
            if burst and t >= burst[1] + span:
                closed.append(burst)
                burst = None
            if not fail:
                burst = None
            elif burst:
                burst = (burst[0], burst[1], t, burst[3] + 1)
            else:
                burst = (seq, t, t, 1)
        if burst and passed + 1 >= burst[1] + span:
            closed.append(burst)
            burst = None
        rows = [r for r in rows if r[0] > passed]
        if rows or burst:
            state.update((rows, burst))
            state.setTimeoutTimestamp((max([r[0] for r in rows] + [burst[1] if burst else 0]) + span) * 1000)
        elif state.exists:
            state.remove()
        found = [(key[0], *b) for b in closed if b[3] >= min_fails]
        if found:
            yield pd.DataFrame(found, columns=["user_id", "first_seq", "first_fail_time", "last_fail_time", "fail_count"])

    return flagged.groupBy("user_id").applyInPandasWithState(
        step, BURST_OUTPUT, BURST_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


REMINDER_OUTPUT = "user_id long, item_id long, cart_time long"
REMINDER_STATE = "users array<long>, items array<long>, times array<long>, purchases array<boolean>"

#: Pairs of user and item are dealt to so many groups that share a state.
REMINDER_GROUPS = 1024


def undecided_carts(
    users: np.ndarray, items: np.ndarray, times: np.ndarray, purchases: np.ndarray, wait: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct rows in order, and which are carts that no purchase and no other cart of the pair follows within ``wait`` seconds."""
    order = np.lexsort((purchases, times, items, users))
    rows = [column[order] for column in (users, items, times, purchases)]
    new_pair = np.ones(len(order), bool)
    new_pair[1:] = (rows[0][1:] != rows[0][:-1]) | (rows[1][1:] != rows[1][:-1])
    distinct = new_pair.copy()
    distinct[1:] |= (rows[2][1:] != rows[2][:-1]) | (rows[3][1:] != rows[3][:-1])
    pair = np.cumsum(new_pair)[distinct]
    rows = [column[distinct] for column in rows]
    carts = np.flatnonzero(~rows[3])
    open_carts = ~rows[3]
    for others in (carts, np.flatnonzero(rows[3])):
        after = np.searchsorted(others, carts, side="right")
        cart, other = carts[after < len(others)], others[after[after < len(others)]]
        follows = (pair[cart] == pair[other]) & (rows[2][other] < rows[2][cart] + wait)
        open_carts[cart[follows]] = False
    return rows, open_carts


def cart_reminders_stream(behavior: DataFrame, wait: int = 86400, disorder: int = 10800) -> DataFrame:
    """One reminder for each item that a user put into the cart and neither bought nor put there again within ``wait`` seconds.

    A reminder is issued ``disorder`` seconds after the wait, by the time of the
    newest row of any behaviour, so rows may be that late. State holds the carts that
    wait, and what late rows may still need; each goes once it is decided. Pairs
    of user and item share ``REMINDER_GROUPS`` states, so that Python is called
    once for many pairs. Repeated rows change nothing.
    """
    time = F.timestamp_seconds("epoch_s").alias("event_ts")
    rows = behavior.select("user_id", "item_id", "behavior", "epoch_s", time)
    rows = rows.withWatermark("event_ts", f"{disorder * 1000 + 1} milliseconds")  # Spark drops rows that equal the watermark
    # The condition names the event time, or Spark would filter first and rows of other behaviours wouldn't advance the watermark.
    rows = rows.where(F.when(F.col("behavior").isin("cart", "buy"), F.col("event_ts")).isNotNull())

    def step(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        kinds = (np.int64, np.int64, np.int64, bool)
        parts = [[np.array(column, kind) for column, kind in zip(state.get, kinds, strict=True)]] if state.exists else []
        for chunk in chunks:
            parts.append([chunk["user_id"].to_numpy(), chunk["item_id"].to_numpy(), chunk["epoch_s"].to_numpy(), (chunk["behavior"] == "buy").to_numpy(bool)])
        passed = state.getCurrentWatermarkMs() // 1000
        rows, waiting = undecided_carts(*map(np.concatenate, zip(*parts, strict=True)), wait)
        times = rows[2]
        due = waiting & (times + wait <= passed + 1)
        waiting &= ~due
        kept = waiting | (times > passed)
        if kept.any():
            state.update(tuple(column[kept].tolist() for column in rows))
            next_change = int(times[waiting].min()) + wait if waiting.any() else int(times[kept].max()) + 1
            state.setTimeoutTimestamp(next_change * 1000 - 2)  # the watermark ends in 999 ms and must be past it
        elif state.exists:
            state.remove()
        if due.any():
            yield pd.DataFrame({"user_id": rows[0][due], "item_id": rows[1][due], "cart_time": times[due]})

    grouped = rows.withColumn("group", F.pmod(F.xxhash64("user_id", "item_id"), F.lit(REMINDER_GROUPS))).groupBy("group")
    return grouped.applyInPandasWithState(
        step, REMINDER_OUTPUT, REMINDER_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
