"""One profile per user from all logs, for support, segmentation and targeting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _seen() -> list[Column]:
    return [F.min("epoch_s").alias("first_seen"), F.max("epoch_s").alias("last_seen")]


def user_profiles(behavior: DataFrame, clicks: DataFrame, logins: DataFrame) -> DataFrame:
    """What is known of every user that occurs in any of the logs; repeated rows count once.

    Each log is brought down to a row per user before the logs meet, so that no
    task holds the events of a busy user.
    """
    events = behavior.select("seq", "user_id", "category_id", "behavior", "epoch_s").distinct()
    categories = events.groupBy("user_id", "category_id").agg(
        *_seen(), F.count_if(F.col("behavior") == "pv").alias("views"), F.count_if(F.col("behavior") == "buy").alias("buys")
    )
    named = F.col("category_id").isNotNull() & (F.col("views") > 0)
    # The greatest struct is that of the most views and, among equals, of the smallest category.
    top = F.max(F.when(named, F.struct("views", (-F.col("category_id").cast("long")).alias("minus_category"))))
    shopping = categories.groupBy("user_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("views").alias("page_views"),
        F.sum("buys").alias("purchases"),
        top.alias("top"),
    )
    last_click = F.max(F.struct("epoch_s", "seq", "province")).alias("last_click")
    clicking = clicks.select("seq", "user_id", "province", "epoch_s").distinct().groupBy("user_id")
    clicking = clicking.agg(*_seen(), F.count("*").alias("ad_clicks"), last_click)
    outcome = F.col("event_type")
    account = logins.select("seq", "user_id", "event_type", "epoch_s").distinct().groupBy("user_id")
    account = account.agg(
        *_seen(),
        F.count_if(outcome == "fail").alias("failed_logins"),
        F.max(F.when(outcome == "success", F.col("epoch_s"))).alias("last_login"),
    )
    logs = shopping.unionByName(clicking, allowMissingColumns=True).unionByName(account, allowMissingColumns=True)

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).alias(name)

    return logs.groupBy("user_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        total("page_views"),
        total("purchases"),
        (-F.max("top")["minus_category"]).cast("int").alias("top_category"),
        total("ad_clicks"),
        F.max("last_click")["province"].alias("province"),
        total("failed_logins"),
        F.max("last_login").alias("last_login"),
    )


# Reference SQL (DuckDB) for the tests.
USER_PROFILES_SQL = """
WITH b AS (SELECT DISTINCT * FROM user_behavior), c AS (SELECT DISTINCT * FROM ad_click_log),
l AS (SELECT DISTINCT * FROM login_log),
s AS (SELECT user_id, min(epoch_s) AS first_seen, max(epoch_s) AS last_seen
      FROM (SELECT user_id, epoch_s FROM b UNION ALL SELECT user_id, epoch_s FROM c UNION ALL SELECT user_id, epoch_s FROM l)
      GROUP BY user_id),
t AS (SELECT user_id, category_id FROM b WHERE behavior = 'pv' AND category_id IS NOT NULL GROUP BY user_id, category_id
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category_id) = 1),
p AS (SELECT user_id, province FROM c QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY epoch_s DESC, seq DESC) = 1),
nb AS (SELECT user_id, count(*) FILTER (WHERE behavior = 'pv') AS page_views,
              count(*) FILTER (WHERE behavior = 'buy') AS purchases FROM b GROUP BY user_id),
nc AS (SELECT user_id, count(*) AS ad_clicks FROM c GROUP BY user_id),
nl AS (SELECT user_id, count(*) FILTER (WHERE event_type = 'fail') AS failed_logins,
              max(epoch_s) FILTER (WHERE event_type = 'success') AS last_login FROM l GROUP BY user_id)
SELECT user_id, first_seen, last_seen, coalesce(page_views, 0) AS page_views, coalesce(purchases, 0) AS purchases,
       category_id AS top_category, coalesce(ad_clicks, 0) AS ad_clicks, province,
       coalesce(failed_logins, 0) AS failed_logins, last_login
FROM s LEFT JOIN nb USING (user_id) LEFT JOIN nc USING (user_id) LEFT JOIN nl USING (user_id)
       LEFT JOIN t USING (user_id) LEFT JOIN p USING (user_id)
"""
