"""How much traffic: page views, visitors and requests per hour or day.

Exact distinct counts are planned by Spark as two aggregations (first per
(window, value), then per window), so no window's values meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.time import day_of
from clickwise.operators.windows import sliding_distinct_counts, tumbling_agg
from clickwise.plans.trending import PARSED_REQUESTS_SQL, page_views

HOUR = 3600


def hourly_page_views(behavior: DataFrame, size: int = HOUR) -> DataFrame:
    """Page-view rows per tumbling window: ``window_start, window_end, page_views``."""
    return tumbling_agg(page_views(behavior), "epoch_s", size, None, F.count(F.lit(1)).alias("page_views"))


def hourly_unique_visitors(behavior: DataFrame, size: int = HOUR) -> DataFrame:
    """Exact distinct users with a page view per tumbling window: ``window_start, window_end, unique_visitors``."""
    return tumbling_agg(page_views(behavior), "epoch_s", size, None, F.count_distinct("user_id").alias("unique_visitors"))


def daily_unique_visitors(behavior: DataFrame) -> DataFrame:
    """Page views and exact distinct visitors per UTC day: ``visit_day, page_views, unique_visitors``."""
    return (
        page_views(behavior)
        .groupBy(day_of("epoch_s").alias("visit_day"))
        .agg(F.count(F.lit(1)).alias("page_views"), F.count_distinct("user_id").alias("unique_visitors"))
    )


def sliding_unique_visitors(behavior: DataFrame, size: int = HOUR, slide: int = 300) -> DataFrame:
    """Exact distinct page-view users per sliding window: ``window_start, window_end, unique_visitors``."""
    return sliding_distinct_counts(page_views(behavior), "epoch_s", "user_id", size, slide, "unique_visitors")


def hourly_behavior_counts(behavior: DataFrame, size: int = HOUR) -> DataFrame:
    """Rows and distinct users per behaviour value (exact text, null its own group) per hour."""
    return tumbling_agg(
        behavior,
        "epoch_s",
        size,
        ["behavior"],
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("user_id").alias("unique_users"),
    )


def hourly_unique_ips(requests: DataFrame, size: int = HOUR) -> DataFrame:
    """Parsed requests and distinct client IPs per hour: ``window_start, window_end, requests, unique_ips``."""
    return tumbling_agg(
        requests, "event_time", size, None, F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("unique_ips")
    )


def hourly_mean_event_time(behavior: DataFrame, size: int = HOUR) -> DataFrame:
    """Mean event time per hour, truncated to whole seconds (integer division) and exact.

    The sum is taken as ``decimal(38, 0)``, so it cannot overflow.
    """
    total = F.sum(F.col("epoch_s").cast("decimal(38,0)"))
    out = tumbling_agg(behavior, "epoch_s", size, None, F.count(F.lit(1)).alias("row_count"), total.alias("_sum"))
    return out.select(
        "window_start",
        "window_end",
        "row_count",
        F.expr("_sum div row_count").cast("double").alias("mean_truncated"),
        # Whole part plus remainder / count keeps full double precision.
        (F.expr("_sum div row_count").cast("double") + F.expr("_sum % row_count").cast("double") / F.col("row_count")).alias(
            "mean_exact"
        ),
    )


# Reference SQL (DuckDB) for the tests.
HOURLY_PAGE_VIEWS_SQL = """
SELECT epoch_s // 3600 * 3600 AS window_start, epoch_s // 3600 * 3600 + 3600 AS window_end, count(*) AS page_views
FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
"""

HOURLY_UNIQUE_VISITORS_SQL = """
SELECT epoch_s // 3600 * 3600 AS window_start, epoch_s // 3600 * 3600 + 3600 AS window_end,
       count(DISTINCT user_id) AS unique_visitors
FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
"""

DAILY_UNIQUE_VISITORS_SQL = """
SELECT DATE '1970-01-01' + CAST(epoch_s // 86400 AS INTEGER) AS visit_day, count(*) AS page_views,
       count(DISTINCT user_id) AS unique_visitors
FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
"""

SLIDING_UNIQUE_VISITORS_SQL = """
WITH w AS (SELECT user_id, (epoch_s // 300 + i) * 300 AS window_end
           FROM user_behavior, range(1, 13) r(i) WHERE behavior = 'pv')
SELECT window_end - 3600 AS window_start, window_end, count(DISTINCT user_id) AS unique_visitors FROM w GROUP BY ALL
"""

HOURLY_BEHAVIOR_COUNTS_SQL = """
SELECT epoch_s // 3600 * 3600 AS window_start, epoch_s // 3600 * 3600 + 3600 AS window_end, behavior,
       count(*) AS event_count, count(DISTINCT user_id) AS unique_users
FROM user_behavior GROUP BY ALL
"""

HOURLY_UNIQUE_IPS_SQL = """
SELECT event_time // 3600 * 3600 AS window_start, event_time // 3600 * 3600 + 3600 AS window_end,
       count(*) AS requests, count(DISTINCT ip) AS unique_ips
FROM (__REQUESTS__) GROUP BY ALL
""".replace("__REQUESTS__", PARSED_REQUESTS_SQL)

HOURLY_MEAN_EVENT_TIME_SQL = """
SELECT epoch_s // 3600 * 3600 AS window_start, epoch_s // 3600 * 3600 + 3600 AS window_end, count(*) AS row_count,
       CAST(sum(CAST(epoch_s AS HUGEINT)) // count(*) AS DOUBLE) AS mean_truncated,
       CAST(sum(CAST(epoch_s AS HUGEINT)) AS DOUBLE) / count(*) AS mean_exact
FROM user_behavior GROUP BY ALL
"""
