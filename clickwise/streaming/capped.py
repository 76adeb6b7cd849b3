"""The daily click cap as a continuous job, with a table of tagged clicks and a table of warnings.

A click's number is its place within the micro-batch plus the clicks that
earlier batches held of the same user, ad and day. Those counts lie in a ledger
by day: a batch reads the days of its own clicks only. Days gone by take no
memory, and a click that comes days late still gets its right number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwise.functions.time import UTC, day_of
from clickwise.operators.caps import WARNED, number_events, tag_events
from clickwise.plans.ads import DAILY_CAP, WARNING_MESSAGE
from clickwise.session import is_written
from clickwise.streaming.ledger import Ledger

#: Arrival numbers that are counted together, so that a spamming user's clicks don't meet in one task.
STRETCH = 1 << 12

GROUP = ["user_id", "ad_id", "day"]
TAGGED = ["seq", "user_id", "ad_id", "province", "epoch_s", "click_number", "status"]


def start_click_cap(
    clicks: DataFrame,
    tagged: str,
    warnings: str,
    state_dir: str,
    checkpoint: str,
    cap: int = DAILY_CAP,
    zone: str = UTC,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a query that appends every click to ``tagged`` and the first click over the cap to ``warnings``.

    Clicks are numbered per user, ad and day of ``zone`` in the order of ``seq``
    within a micro-batch, and across batches as they arrive. ``status`` is
    ``kept`` up to ``cap``, ``warned`` for the next one and ``dropped`` beyond. A
    batch that runs again leaves tables that it had finished as they are, so that
    jobs that read them as streams see each click once.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        ledger = Ledger(batch.sparkSession, state_dir, "user_id long, ad_id long", "day")
        day = F.unix_date(day_of("epoch_s", zone)).cast("long")
        rows = batch.select("seq", "user_id", "ad_id", "province", "epoch_s", day.alias("day"))
        days = [r.day for r in rows.select("day").distinct().collect()]  # one row for each day of the batch's clicks
        if not is_written(batch.sparkSession, f"{tagged}/batch_id={batch_id}"):
            known = ledger.before(batch_id, F.col("day").isin(days)).groupBy(*GROUP).agg(F.sum("count").alias("earlier"))
            stretch = (F.col("seq") / STRETCH).cast("long")
            numbered = number_events(rows.withColumn("stretch", stretch), [*GROUP], time_col="stretch").join(known, GROUP, "left")
            number = F.col("first_number") + F.coalesce("earlier", F.lit(0))
            found = tag_events(numbered.withColumn("first_number", number), cap).select(TAGGED)
            found.write.mode("overwrite").parquet(f"{tagged}/batch_id={batch_id}")
        if not is_written(batch.sparkSession, f"{warnings}/batch_id={batch_id}"):
            written = batch.sparkSession.read.parquet(f"{tagged}/batch_id={batch_id}").where(F.col("status") == WARNED)
            warned = written.select("user_id", "ad_id", day_of("epoch_s", zone).alias("click_day"), F.col("epoch_s").alias("warned_at"))
            warned.withColumn("message", F.lit(WARNING_MESSAGE)).write.mode("overwrite").parquet(f"{warnings}/batch_id={batch_id}")
        ledger.add(batch_id, rows.groupBy(*GROUP).agg(F.count("*").alias("count")))

    writer = clicks.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
