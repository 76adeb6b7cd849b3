"""Who is click-spamming: a daily per-user click cap on each ad, then clicks by region.

Clicks of one user on one ad are numbered per day in ``(epoch_s, seq)``
order; days are those of a named zone, UTC by default. The first ``cap`` (100) are kept, click ``cap + 1`` raises one
blacklist warning and the rest are dropped. A flagged user's first 100 clicks
still count: this is a cap, not an anti-join. Kept clicks then feed the
regional and ad rankings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.time import UTC, day_of
from clickwise.operators.caps import first_over_cap, number_events, tag_events
from clickwise.operators.topn import sliding_top_n
from clickwise.operators.windows import sliding_counts, tumbling_agg

DAILY_CAP = 100
# Text of the blacklist warning.
WARNING_MESSAGE = "Click over 100 times today."
DAILY_GROUP = ["user_id", "ad_id", "click_day"]


def _with_day(clicks: DataFrame, zone: str = UTC) -> DataFrame:
    return clicks.withColumn("click_day", day_of("epoch_s", zone))


def numbered_clicks(clicks: DataFrame, daily: bool = True, zone: str = UTC) -> DataFrame:
    """Distinct clicks with ``copies``, ``first_number`` and ``group_total`` per (user, ad[, day])."""
    if daily:
        return number_events(_with_day(clicks, zone), DAILY_GROUP)
    return number_events(clicks, ["user_id", "ad_id"])


def ad_click_status(clicks: DataFrame, cap: int = DAILY_CAP, zone: str = UTC) -> DataFrame:
    """Every click tagged ``kept`` / ``warned`` / ``dropped``: ``seq, user_id, ad_id, click_day, epoch_s, click_number, status``."""
    tagged = tag_events(numbered_clicks(clicks.select("seq", "user_id", "ad_id", "epoch_s"), zone=zone), cap)
    return tagged.select("seq", "user_id", "ad_id", "click_day", "epoch_s", "click_number", "status")


def first_clicks(clicks: DataFrame, n: int, zone: str = UTC) -> DataFrame:
    """The first ``n`` clicks of each (user, ad, day), with their ``click_day`` and ``click_number``.

    Spark cuts each (user, ad, day) to its first ``n`` rows before it shuffles
    them, so a spamming user's day never meets in one task.
    """
    order = Window.partitionBy(*DAILY_GROUP).orderBy("epoch_s", "seq")
    numbered = _with_day(clicks, zone).withColumn("click_number", F.row_number().over(order))
    return numbered.where(F.col("click_number") <= n)


def kept_clicks(clicks: DataFrame, cap: int = DAILY_CAP, zone: str = UTC) -> DataFrame:
    """The clicks under the daily cap, with their ``click_day``."""
    return first_clicks(clicks, cap, zone).drop("click_number")


def ad_click_warnings(
    clicks: DataFrame, cap: int = DAILY_CAP, message: str = WARNING_MESSAGE, zone: str = UTC
) -> DataFrame:
    """One warning per (user, ad, day) over the cap: ``user_id, ad_id, click_day, warned_at, clicks, message``."""
    numbered = numbered_clicks(clicks.select("seq", "user_id", "ad_id", "epoch_s"), zone=zone)
    hits = first_over_cap(numbered, DAILY_GROUP, cap)
    return hits.select(*DAILY_GROUP, "warned_at", "clicks", F.lit(message).alias("message"))


def ad_click_cap_no_reset(clicks: DataFrame, cap: int = DAILY_CAP, message: str = WARNING_MESSAGE) -> DataFrame:
    """Warnings when the cap never resets (a replay sharing one allowance): ``user_id, ad_id, warned_at, clicks, kept, message``."""
    numbered = numbered_clicks(clicks.select("seq", "user_id", "ad_id", "epoch_s"), daily=False)
    hits = first_over_cap(numbered, ["user_id", "ad_id"], cap)
    return hits.select(
        "user_id", "ad_id", "warned_at", "clicks", F.lit(cap).cast("bigint").alias("kept"), F.lit(message).alias("message")
    )


def ad_clicks_by_province(clicks: DataFrame, cap: int = DAILY_CAP, size: int = 3600, slide: int = 5) -> DataFrame:
    """Kept clicks per province (exact text) per sliding window: ``window_start, window_end, province, click_count``."""
    return kept_by_province(kept_clicks(clicks.select("seq", "user_id", "ad_id", "province", "epoch_s"), cap), size, slide)


def kept_by_province(kept: DataFrame, size: int = 3600, slide: int = 5) -> DataFrame:
    """``ad_clicks_by_province`` from clicks that are already under the cap."""
    return sliding_counts(kept, "epoch_s", ["province"], size, slide, "click_count")


def hot_ads(clicks: DataFrame, cap: int = DAILY_CAP, size: int = 3600, slide: int = 5, top: int = 3) -> DataFrame:
    """Top ads by kept clicks per sliding window: ``window_start, window_end, rank, ad_id, click_count``."""
    kept = kept_clicks(clicks.select("seq", "user_id", "ad_id", "epoch_s"), cap)
    return sliding_top_n(kept, "epoch_s", "ad_id", size, slide, top, "click_count")


def ad_clicks_by_city_hourly(clicks: DataFrame, cap: int = DAILY_CAP, size: int = 3600) -> DataFrame:
    """Kept clicks and distinct clicking users per (hour, province, city)."""
    kept = kept_clicks(clicks.select("seq", "user_id", "ad_id", "province", "city", "epoch_s"), cap)
    return tumbling_agg(
        kept,
        "epoch_s",
        size,
        ["province", "city"],
        F.count(F.lit(1)).alias("click_count"),
        F.count_distinct("user_id").alias("clicking_users"),
    )


# Reference SQL (DuckDB) for the tests: a plain row_number over each (user, ad, day).
_NUMBERED_SQL = """
SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, click_day ORDER BY epoch_s, seq) AS click_number,
       count(*) OVER (PARTITION BY user_id, ad_id, click_day) AS clicks
FROM (SELECT *, DATE '1970-01-01' + CAST(epoch_s // 86400 AS INTEGER) AS click_day FROM ad_click_log)
"""

AD_CLICK_STATUS_SQL = f"""
SELECT seq, user_id, ad_id, click_day, epoch_s, click_number,
       CASE WHEN click_number <= 100 THEN 'kept' WHEN click_number = 101 THEN 'warned' ELSE 'dropped' END AS status
FROM ({_NUMBERED_SQL})
"""

AD_CLICK_WARNINGS_SQL = f"""
SELECT user_id, ad_id, click_day, epoch_s AS warned_at, clicks, 'Click over 100 times today.' AS message
FROM ({_NUMBERED_SQL}) WHERE click_number = 101
"""

AD_CLICK_CAP_NO_RESET_SQL = """
SELECT user_id, ad_id, epoch_s AS warned_at, clicks, CAST(100 AS BIGINT) AS kept, 'Click over 100 times today.' AS message
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id ORDER BY epoch_s, seq) AS n,
             count(*) OVER (PARTITION BY user_id, ad_id) AS clicks FROM ad_click_log)
WHERE n = 101
"""

_KEPT_SQL = f"SELECT * FROM ({_NUMBERED_SQL}) WHERE click_number <= 100"

AD_CLICKS_BY_PROVINCE_SQL = f"""
WITH w AS (SELECT province, (epoch_s // 5 + i) * 5 AS window_end FROM ({_KEPT_SQL}), range(1, 721) r(i))
SELECT window_end - 3600 AS window_start, window_end, province, count(*) AS click_count FROM w GROUP BY ALL
"""

HOT_ADS_SQL = f"""
WITH w AS (SELECT ad_id, (epoch_s // 5 + i) * 5 AS window_end FROM ({_KEPT_SQL}), range(1, 721) r(i)),
c AS (SELECT window_end, ad_id, count(*) AS click_count FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY click_count DESC, ad_id) AS rank FROM c)
SELECT window_end - 3600 AS window_start, window_end, CAST(rank AS INTEGER) AS rank, ad_id, click_count FROM r WHERE rank <= 3
"""

AD_CLICKS_BY_CITY_HOURLY_SQL = f"""
SELECT epoch_s // 3600 * 3600 AS window_start, epoch_s // 3600 * 3600 + 3600 AS window_end, province, city,
       count(*) AS click_count, count(DISTINCT user_id) AS clicking_users
FROM ({_KEPT_SQL}) GROUP BY ALL
"""
