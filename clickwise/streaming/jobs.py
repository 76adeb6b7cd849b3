"""Continuous versions of the clickstream jobs.

Each ``*_stream`` function turns a streaming DataFrame of typed records (from
``sources.tables.read_table_stream``, a parsed topic, or any other source with
the same schema) into the job's result stream. ``start`` writes a result
stream to a Parquet table with a checkpoint, so a stopped query resumes where
it left off without losing or repeating output.

Jobs over sliding windows are started by ``start_*`` functions of their own, which
also take a folder for their state (see ``ranked``). The click cap is started by
``capped.start_click_cap``, loads of raw lines by ``loads.start_load``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwise.functions.time import UTC
from clickwise.operators.windows import expand_intervals
from clickwise.plans.marketing import TOTAL_BEHAVIOR, TOTAL_CHANNEL, UNINSTALL
from clickwise.sources.access_log import tag_access_log
from clickwise.streaming.ranked import start_closed_windows, start_sliding_counts, start_sliding_top_n
from clickwise.streaming.stateful import arrival_pairs_stream, event_order_pairs_stream, failure_bursts_stream
from clickwise.streaming.windowed import windowed_counts, windowed_distinct_counts

HOUR = 3600


def start(
    result: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append ``result`` to the Parquet table at ``output``, checkpointed at ``checkpoint``."""
    writer = result.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    if name:
        writer = writer.queryName(name)
    return writer.start(output)


def read_ranked(spark, output: str) -> DataFrame:
    """A table that a job wrote under its batch ids: closed windows, or tagged clicks and warnings."""
    return spark.read.parquet(output).drop("batch_id")


def page_views_stream(behavior: DataFrame, size: int = HOUR) -> DataFrame:
    """Final page views per closed hour: ``window_start, window_end, page_views``."""
    out = windowed_counts(behavior, "epoch_s", [], size, size, "page_views", counted=F.col("behavior") == F.lit("pv"))
    return out


def unique_visitors_stream(behavior: DataFrame, size: int = HOUR) -> DataFrame:
    """Exact distinct page-view users per closed hour: ``window_start, window_end, unique_visitors``."""
    views = behavior.where(F.col("behavior") == F.lit("pv"))
    return windowed_distinct_counts(views, "epoch_s", "user_id", size, size, "unique_visitors")


def _marketing(events: DataFrame) -> DataFrame:
    second = ((F.col("epoch_ms") - F.pmod(F.col("epoch_ms"), F.lit(1000))) / F.lit(1000)).cast("bigint")
    return events.withColumn("t", second)


def _counted_event() -> Column:
    return ~F.col("behavior").eqNullSafe(F.lit(UNINSTALL))


def start_marketing_by_channel(
    events: DataFrame, output: str, state_dir: str, checkpoint: str, size: int = HOUR, slide: int = 10, **options
) -> StreamingQuery:
    """Append the counted marketing events per (channel, behavior) of every closed sliding window to ``output``."""
    keys = ["channel", "behavior"]
    return start_sliding_counts(
        _marketing(events), "t", keys, size, slide, "event_count", output, state_dir, checkpoint, counted=_counted_event(), **options
    )


def start_marketing_total(
    events: DataFrame, output: str, state_dir: str, checkpoint: str, size: int = HOUR, slide: int = 10, **options
) -> StreamingQuery:
    """Append the counted marketing events of every closed sliding window, labelled ``app marketing`` / ``total``, to ``output``."""

    def totals(runs: DataFrame) -> DataFrame:
        labels = [F.lit(TOTAL_CHANNEL).alias("channel"), F.lit(TOTAL_BEHAVIOR).alias("behavior")]
        return expand_intervals(runs, [], size, slide, "event_count").select("window_start", "window_end", *labels, "event_count")

    return start_closed_windows(
        _marketing(events), "t", [], size, slide, totals, output, state_dir, checkpoint, counted=_counted_event(), **options
    )


def start_clicks_by_province(
    tagged: DataFrame, output: str, state_dir: str, checkpoint: str, size: int = HOUR, slide: int = 5, **options
) -> StreamingQuery:
    """Append the kept clicks per province of every closed sliding window to ``output``, from the stream of tagged clicks."""
    kept = F.col("status") == F.lit("kept")
    return start_sliding_counts(
        tagged, "epoch_s", ["province"], size, slide, "click_count", output, state_dir, checkpoint, counted=kept, **options
    )


def start_hot_urls(
    lines: DataFrame,
    output: str,
    quarantine: str,
    state_dir: str,
    checkpoint: str,
    size: int = 600,
    slide: int = 5,
    top: int = 5,
    disorder: int = 1,
    lateness: int = 60,
    zone: str = UTC,
    **options,
) -> StreamingQuery:
    """Append the ``top`` URLs of every closed sliding window to ``output``, from a stream of raw access log lines.

    A window closes once a line ``disorder + lateness`` seconds past its end has been seen, so each is
    ranked once, from its complete count. Malformed lines go to ``quarantine``.
    ``ranked.line_report`` counts the lines that came too late.
    """

    def tag(batch: DataFrame) -> DataFrame:
        return tag_access_log(batch, zone=zone)

    return start_sliding_top_n(
        lines, "event_time", "url", size, slide, top, "view_count", output, state_dir, checkpoint,
        disorder=disorder + lateness, tag=tag, quarantine=quarantine, **options,
    )


def login_fail_arrival_stream(logins: DataFrame, within: int = 2) -> DataFrame:
    """Consecutive failures under ``within`` seconds apart in arrival order, continuously."""
    return arrival_pairs_stream(logins, within)


def login_fail_event_order_stream(logins: DataFrame, within: int = 3, disorder: int = 5) -> DataFrame:
    """Adjacent failures under ``within`` seconds apart in event order, with a bound of ``disorder`` seconds on lateness, continuously."""
    return event_order_pairs_stream(logins, within, disorder)


def login_failure_bursts_stream(logins: DataFrame, disorder: int = 5) -> DataFrame:
    """Bursts of failures within 2 seconds, with a bound of ``disorder`` seconds on lateness, continuously."""
    return failure_bursts_stream(logins, disorder=disorder)
