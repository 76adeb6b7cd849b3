"""Which channel works: app marketing events over sliding windows.

Events other than exactly ``UNINSTALL`` count (unknown and variant spellings
are kept). Event time is in milliseconds; a row belongs to the window
``[start, end)`` (seconds) when ``start * 1000 <= epoch_ms < end * 1000``,
which is the same as its whole second lying in ``[start, end)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.time import floor_to, format_epoch_ms
from clickwise.operators.windows import sliding_counts

UNINSTALL = "UNINSTALL"
# The steps from an advert to a lost user, in order.
FUNNEL = ["CLICK", "DOWNLOAD", "INSTALL", UNINSTALL]
# Labels of the grand-total row.
TOTAL_CHANNEL = "app marketing"
TOTAL_BEHAVIOR = "total"


def counted_events(events: DataFrame) -> DataFrame:
    """Events that count, with their whole second ``t``."""
    keep = ~F.col("behavior").eqNullSafe(F.lit(UNINSTALL))
    second = (floor_to(F.col("epoch_ms"), 1000) / F.lit(1000)).cast("bigint")
    return events.where(keep).select("channel", "behavior", second.alias("t"))


def marketing_by_channel(events: DataFrame, size: int = 3600, slide: int = 10) -> DataFrame:
    """Counted events per (channel, behavior) per sliding window; nulls form their own groups."""
    return sliding_counts(counted_events(events), "t", ["channel", "behavior"], size, slide, "event_count")


def marketing_total(events: DataFrame, size: int = 3600, slide: int = 10) -> DataFrame:
    """Counted events per sliding window, labelled ``app marketing`` / ``total``."""
    counts = sliding_counts(counted_events(events), "t", None, size, slide, "event_count")
    return counts.select(
        "window_start", "window_end", F.lit(TOTAL_CHANNEL).alias("channel"), F.lit(TOTAL_BEHAVIOR).alias("behavior"), "event_count"
    )


def with_text_bounds(windowed: DataFrame) -> DataFrame:
    """Render ``window_start`` and ``window_end`` (epoch seconds) as UTC text ``yyyy-MM-dd HH:mm:ss.S``."""
    others = [c for c in windowed.columns if c not in ("window_start", "window_end")]
    return windowed.select(
        format_epoch_ms(F.col("window_start") * F.lit(1000), 1).alias("window_start"),
        format_epoch_ms(F.col("window_end") * F.lit(1000), 1).alias("window_end"),
        *others,
    )


def channel_install_funnel(events: DataFrame) -> DataFrame:
    """Per channel and day of a user's first click: users who click, then download, then install, then uninstall.

    Each step is the first event of its kind strictly later than the step before, on the same channel.
    """
    # A struct as key also joins a null channel with itself.
    path = F.struct("user_id", "channel").alias("path")
    events = events.select(path, "behavior", "epoch_ms")
    reached = events.where(F.col("behavior") == FUNNEL[0]).groupBy("path").agg(F.min("epoch_ms").alias("at"))
    users = reached.select("path", F.col("at").alias(FUNNEL[0]))
    for step in FUNNEL[1:]:
        later = events.where(F.col("behavior") == step).join(reached, "path").where(F.col("epoch_ms") > F.col("at"))
        reached = later.groupBy("path").agg(F.min("epoch_ms").alias("at"))
        users = users.join(reached.select("path", F.col("at").alias(step)), "path", "left")
    day = F.date_from_unix_date(F.floor(F.col(FUNNEL[0]) / 86_400_000).cast("int"))
    counts = [F.count(step).alias(name) for step, name in zip(FUNNEL, ["clicked", "downloaded", "installed", "uninstalled"])]
    return users.groupBy(F.col("path.channel").alias("channel"), day.alias("click_day")).agg(*counts)


CHANNEL_INSTALL_FUNNEL_SQL = """
WITH c AS (SELECT user_id, channel, min(epoch_ms) AS t FROM marketing_events WHERE behavior = 'CLICK' GROUP BY ALL),
d AS (SELECT c.*, (SELECT min(epoch_ms) FROM marketing_events e WHERE behavior = 'DOWNLOAD' AND e.user_id = c.user_id
                   AND e.channel IS NOT DISTINCT FROM c.channel AND e.epoch_ms > c.t) AS dt FROM c),
i AS (SELECT d.*, (SELECT min(epoch_ms) FROM marketing_events e WHERE behavior = 'INSTALL' AND e.user_id = d.user_id
                   AND e.channel IS NOT DISTINCT FROM d.channel AND e.epoch_ms > d.dt) AS it FROM d),
u AS (SELECT i.*, (SELECT min(epoch_ms) FROM marketing_events e WHERE behavior = 'UNINSTALL' AND e.user_id = i.user_id
                   AND e.channel IS NOT DISTINCT FROM i.channel AND e.epoch_ms > i.it) AS ut FROM i)
SELECT channel, DATE '1970-01-01' + (t // 86400000)::INTEGER AS click_day, count(*) AS clicked, count(dt) AS downloaded,
       count(it) AS installed, count(ut) AS uninstalled
FROM u GROUP BY ALL
"""

# Reference SQL (DuckDB) for the tests: every counted event expanded into its 360 windows.
_COUNTED_WINDOWS = """
WITH w AS (SELECT channel, behavior, (epoch_ms // 1000 // 10 + i) * 10 AS window_end
           FROM marketing_events, range(1, 361) r(i) WHERE behavior IS DISTINCT FROM 'UNINSTALL')
"""

MARKETING_BY_CHANNEL_SQL = _COUNTED_WINDOWS + """
SELECT window_end - 3600 AS window_start, window_end, channel, behavior, count(*) AS event_count FROM w GROUP BY ALL
"""

MARKETING_TOTAL_SQL = _COUNTED_WINDOWS + """
SELECT window_end - 3600 AS window_start, window_end, 'app marketing' AS channel, 'total' AS behavior,
       count(*) AS event_count FROM w GROUP BY window_end
"""

WINDOW_BOUNDS_AS_TEXT_SQL = """
SELECT strftime(make_timestamp(window_start * 1000000), '%Y-%m-%d %H:%M:%S') || '.0' AS window_start,
       strftime(make_timestamp(window_end * 1000000), '%Y-%m-%d %H:%M:%S') || '.0' AS window_end,
       channel, behavior, event_count
FROM (__BY_CHANNEL__)
""".replace("__BY_CHANNEL__", MARKETING_BY_CHANNEL_SQL)
