"""How did each hour go? Key figures of all logs side by side, in the shop's own time zone.

Staff, adverts and maintenance are planned by the clock on the wall. Each log is
reduced to one row per local hour before the figures meet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.functions.time import UTC, floor_to, local_time
from clickwise.plans.ads import DAILY_CAP, first_clicks
from clickwise.plans.marketing import UNINSTALL
from clickwise.plans.trending import PARSED_REQUESTS_SQL
from clickwise.sources.access_log import parse_access_log

FIGURES = [
    "page_views",
    "visitors",
    "purchases",
    "requests",
    "app_events",
    "ad_clicks",
    "warnings",
    "failed_logins",
]


def _per_hour(rows: DataFrame, epoch_s: Column, zone: str, **figures: Column) -> DataFrame:
    at = local_time(epoch_s, zone)
    hours = rows.groupBy(at.cast("date").alias("local_day"), F.hour(at).alias("local_hour"))
    return hours.agg(*(figure.alias(name) for name, figure in figures.items()))


def local_hour_report(
    behavior: DataFrame,
    access_lines: DataFrame,
    app_events: DataFrame,
    clicks: DataFrame,
    logins: DataFrame,
    zone: str = UTC,
    log_zone: str = UTC,
    cap: int = DAILY_CAP,
) -> DataFrame:
    """``local_day, local_hour`` and the ``FIGURES`` of every hour in ``zone`` that has any.

    ``log_zone`` is the zone of the clock times in the access log. The click cap
    counts days in ``zone`` too. Where the clocks go back, both hours of the same
    name share a row; an hour that they skip has none.
    """
    viewed = F.col("behavior") == "pv"
    number = F.col("click_number")
    logs = [
        _per_hour(
            behavior.where(F.col("behavior").isin("pv", "buy")),
            F.col("epoch_s"),
            zone,
            page_views=F.count_if(viewed),
            visitors=F.count_distinct(F.when(viewed, F.col("user_id"))),
            purchases=F.count_if(F.col("behavior") == "buy"),
        ),
        _per_hour(parse_access_log(access_lines, log_zone), F.col("event_time"), zone, requests=F.count("*")),
        _per_hour(
            app_events.where(~F.col("behavior").eqNullSafe(F.lit(UNINSTALL))),
            (floor_to("epoch_ms", 1000) / 1000).cast("long"),
            zone,
            app_events=F.count("*"),
        ),
        _per_hour(
            first_clicks(clicks.select("seq", "user_id", "ad_id", "epoch_s"), cap + 1, zone),
            F.col("epoch_s"),
            zone,
            ad_clicks=F.count_if(number <= cap),
            warnings=F.count_if(number > cap),
        ),
        _per_hour(logins.where("event_type = 'fail'"), F.col("epoch_s"), zone, failed_logins=F.count("*")),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), logs)
    totals = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in FIGURES)
    return together.groupBy("local_day", "local_hour").agg(*totals)


# Reference SQL (DuckDB) for the tests: every row's own local hour, without partial sums. The zone is New York.
# In the week of the tables its clocks are 5 hours behind UTC until 2024-03-10 07:00 UTC, then 4.
_CLICK_SQL = """
SELECT epoch_s, row_number() OVER (PARTITION BY user_id, ad_id, ((epoch_s - CASE WHEN epoch_s < 1710054000 THEN 18000 ELSE 14400 END) // 86400)
                                   ORDER BY epoch_s, seq) AS n FROM ad_click_log
"""

LOCAL_HOUR_REPORT_SQL = f"""
WITH figures AS (
  SELECT epoch_s AS t, 'page_views' AS figure, user_id FROM user_behavior WHERE behavior = 'pv'
  UNION ALL SELECT epoch_s, 'purchases', NULL FROM user_behavior WHERE behavior = 'buy'
  UNION ALL SELECT event_time, 'requests', NULL FROM ({PARSED_REQUESTS_SQL})
  UNION ALL SELECT epoch_ms // 1000, 'app_events', NULL FROM marketing_events WHERE behavior IS DISTINCT FROM 'UNINSTALL'
  UNION ALL SELECT epoch_s, CASE WHEN n <= 100 THEN 'ad_clicks' ELSE 'warnings' END, NULL FROM ({_CLICK_SQL}) WHERE n <= 101
  UNION ALL SELECT epoch_s, 'failed_logins', NULL FROM login_log WHERE event_type = 'fail'
), local AS (SELECT *, t - CASE WHEN t < 1710054000 THEN 18000 ELSE 14400 END AS l FROM figures)
SELECT DATE '1970-01-01' + CAST(l // 86400 AS INTEGER) AS local_day, CAST(l // 3600 % 24 AS INTEGER) AS local_hour,
       count(*) FILTER (figure = 'page_views') AS page_views, count(DISTINCT user_id) AS visitors,
       count(*) FILTER (figure = 'purchases') AS purchases, count(*) FILTER (figure = 'requests') AS requests,
       count(*) FILTER (figure = 'app_events') AS app_events, count(*) FILTER (figure = 'ad_clicks') AS ad_clicks,
       count(*) FILTER (figure = 'warnings') AS warnings, count(*) FILTER (figure = 'failed_logins') AS failed_logins
FROM local GROUP BY ALL
"""
