"""Estimated traffic figures for very large windows, in bounded memory.

Hourly visitors and IPs come from ``approx_count_distinct`` (1% standard error),
whose result depends on the values alone, not on their order; viewers of an item
from HLL sketches, which stay small for the many items with few viewers. Heavy
items per day come from Spark's frequent-items sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.time import day_of
from clickwise.operators.sketches import heavy_hitters, hll_estimate
from clickwise.operators.windows import tumbling_agg
from clickwise.plans.trending import PARSED_REQUESTS_SQL, page_views

HOUR = 3600


def approx_hourly_unique_visitors(behavior: DataFrame, size: int = HOUR, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct page-view users per hour: ``window_start, window_end, unique_visitors_est``."""
    return tumbling_agg(page_views(behavior), "epoch_s", size, None, F.approx_count_distinct("user_id", rsd).alias("unique_visitors_est"))


def approx_hourly_unique_ips(requests: DataFrame, size: int = HOUR, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct client IPs per hour of parsed requests: ``window_start, window_end, unique_ips_est``."""
    return tumbling_agg(requests, "event_time", size, None, F.approx_count_distinct("ip", rsd).alias("unique_ips_est"))


def approx_daily_item_reach(behavior: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact page views and estimated distinct viewers per (UTC day, item); the estimate never exceeds the views."""
    grouped = page_views(behavior).groupBy(day_of("epoch_s").alias("view_day"), "item_id")
    out = grouped.agg(F.count(F.lit(1)).alias("page_views"), hll_estimate("user_id", lg_k).alias("_est"))
    return out.select("view_day", "item_id", "page_views", F.least("_est", "page_views").alias("viewers_est"))


def approx_heavy_items_daily(behavior: DataFrame, share: float = 0.01, counters: int = 10_000) -> DataFrame:
    """Items with at least ``share`` of a UTC day's page views: ``view_day, item_id, count_est, day_total``."""
    views = page_views(behavior).select(day_of("epoch_s").alias("view_day"), "item_id")
    return heavy_hitters(views, ["view_day"], "item_id", share, counters, "day_total")


# Reference SQL (DuckDB) for the tests: the exact figures the estimates approximate.
APPROX_HOURLY_UNIQUE_VISITORS_SQL = """
SELECT epoch_s // 3600 * 3600 AS window_start, epoch_s // 3600 * 3600 + 3600 AS window_end,
       count(DISTINCT user_id) AS unique_visitors_est
FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
"""

APPROX_DAILY_ITEM_REACH_SQL = """
SELECT DATE '1970-01-01' + CAST(epoch_s // 86400 AS INTEGER) AS view_day, item_id, count(*) AS page_views,
       count(DISTINCT user_id) AS viewers_est
FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
"""

APPROX_HOURLY_UNIQUE_IPS_SQL = """
SELECT event_time // 3600 * 3600 AS window_start, event_time // 3600 * 3600 + 3600 AS window_end,
       count(DISTINCT ip) AS unique_ips_est
FROM (__REQUESTS__) GROUP BY ALL
""".replace("__REQUESTS__", PARSED_REQUESTS_SQL)
