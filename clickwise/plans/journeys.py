"""What one user does over time: sessions, next views, returns, purchases after a view or an ad click.

Views are rows whose behaviour is exactly ``pv``, purchases those with exactly
``buy``. A crawler's long history never lands in one task: neighbours and latest
earlier rows are found hour by hour (see ``operators.sequences``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.time import floor_to
from clickwise.operators.sequences import previous_rows, running_max_before
from clickwise.plans.ads import kept_clicks

HOUR = 3600
SESSION_GAP = 1800
#: An ad click earns the purchases of the next 24 hours.
CREDIT_SECONDS = 86400


def _behaved(behavior: DataFrame, value: str) -> DataFrame:
    return behavior.where(F.col("behavior") == F.lit(value))


def _hour() -> Column:
    return F.floor(F.col("epoch_s") / F.lit(HOUR))


def session_paths(behavior: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Each user's views split where ``gap`` seconds or more lie between neighbours; repeated rows count as views."""
    views = _behaved(behavior, "pv").groupBy("user_id", "epoch_s", "item_id").agg(F.count("*").alias("views"))
    seconds = views.select("user_id", "epoch_s").distinct()
    before = previous_rows(seconds, ["user_id"], ["epoch_s"], _hour(), ["epoch_s"])
    opens = F.col("prev1").isNull() | (F.col("epoch_s") - F.col("prev1.epoch_s") >= gap)
    before = before.select("user_id", "epoch_s", F.when(opens, F.col("epoch_s")).alias("opened"))
    placed = running_max_before(before, ["user_id"], "epoch_s", "opened", _hour(), "earlier")
    placed = placed.select("user_id", "epoch_s", F.coalesce("opened", "earlier").alias("session_start"))
    sessions = views.join(placed, ["user_id", "epoch_s"]).groupBy("user_id", "session_start")
    return sessions.agg(
        F.max("epoch_s").alias("session_end"),
        (F.max("epoch_s") - F.col("session_start")).alias("duration_s"),
        F.sum("views").alias("page_views"),
        F.count_distinct("item_id").alias("items"),
    )


def next_item_views(behavior: DataFrame, n: int = 3, gap: int = SESSION_GAP) -> DataFrame:
    """The ``n`` items most often viewed directly after each item, by the same user and within ``gap`` seconds."""
    views = _behaved(behavior, "pv").select("user_id", "seq", "epoch_s", "item_id").distinct()
    steps = previous_rows(views, ["user_id"], ["epoch_s", "seq"], _hour(), ["epoch_s", "item_id"])
    steps = steps.where((F.col("prev1.item_id") != F.col("item_id")) & (F.col("epoch_s") - F.col("prev1.epoch_s") < gap))
    counts = steps.groupBy(F.col("prev1.item_id").alias("item_id"), F.col("item_id").alias("next_item_id")).agg(
        F.count("*").alias("steps")
    )
    best_first = Window.partitionBy("item_id").orderBy(F.desc("steps"), "next_item_id")
    ranked = counts.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= n)
    return ranked.select("item_id", "rank", "next_item_id", "steps")


def visitor_retention(behavior: DataFrame) -> DataFrame:
    """Of the users first seen on a day, how many have a view on each later day."""
    days = _behaved(behavior, "pv").select("user_id", F.floor(F.col("epoch_s") / 86400).cast("int").alias("day")).distinct()
    days = days.withColumn("first", F.min("day").over(Window.partitionBy("user_id")))
    visits = days.groupBy("first", (F.col("day") - F.col("first")).alias("day_offset")).agg(F.count("*").alias("visitors"))
    cohort = F.max("visitors").over(Window.partitionBy("first"))  # everyone is there on the first day
    return visits.withColumn("cohort_size", cohort).select(
        F.date_from_unix_date("first").alias("first_day"),
        "day_offset",
        "cohort_size",
        "visitors",
        (F.col("visitors") / F.col("cohort_size")).alias("retention"),
    )


def hourly_item_conversion(behavior: DataFrame) -> DataFrame:
    """Per clock hour and item, the viewers and the share of them who buy the item after their first view in the hour."""
    hour = floor_to(F.col("epoch_s"), HOUR).alias("window_start")
    viewers = _behaved(behavior, "pv").groupBy(hour, "item_id", "user_id").agg(F.min("epoch_s").alias("viewed"))
    bought = _behaved(behavior, "buy").groupBy("item_id", "user_id").agg(F.max("epoch_s").alias("bought"))
    items = viewers.join(bought, ["item_id", "user_id"], "left").groupBy("window_start", "item_id")
    counts = items.agg(F.count("*").alias("viewers"), F.count_if(F.col("bought") > F.col("viewed")).alias("buyers"))
    return counts.select(
        "window_start",
        (F.col("window_start") + HOUR).alias("window_end"),
        "item_id",
        "viewers",
        "buyers",
        (F.col("buyers") / F.col("viewers")).alias("conversion"),
    )


def purchase_ad_attribution(behavior: DataFrame, clicks: DataFrame, within: int = CREDIT_SECONDS) -> DataFrame:
    """Every purchase with the buyer's last ad click under the daily cap in the ``within`` seconds before it, if any."""
    purchases = _behaved(behavior, "buy").select("seq", "user_id", "item_id", "epoch_s").distinct()
    kept = kept_clicks(clicks.select("seq", "user_id", "ad_id", "epoch_s")).select("seq", "user_id", "ad_id", "epoch_s").distinct()
    click = F.struct("epoch_s", "seq", "ad_id").alias("click")
    # In one second, clicks (0) come before purchases (1).
    rows = kept.select("user_id", "epoch_s", F.struct("epoch_s", F.lit(0).alias("kind"), "seq").alias("place"), click)
    rows = rows.withColumn("item_id", F.lit(None).cast("long")).unionByName(
        purchases.select("user_id", "epoch_s", F.struct("epoch_s", F.lit(1).alias("kind"), "seq").alias("place"), "item_id"),
        allowMissingColumns=True,
    )
    found = running_max_before(rows, ["user_id"], "place", "click", _hour(), "last").where("place.kind = 1")
    credited = F.col("epoch_s") - F.col("last.epoch_s") < within
    return found.select(
        F.col("place.seq").alias("seq"),
        "user_id",
        "item_id",
        F.col("epoch_s").alias("purchase_time"),
        F.when(credited, F.col("last.ad_id")).alias("ad_id"),
        F.when(credited, F.col("last.epoch_s")).alias("click_time"),
    )


# Reference SQL (DuckDB) for the tests.
SESSION_PATHS_SQL = """
WITH v AS (SELECT user_id, epoch_s, item_id, lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s) AS before
           FROM user_behavior WHERE behavior = 'pv'),
s AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR epoch_s - before >= 1800)
                OVER (PARTITION BY user_id ORDER BY epoch_s RANGE UNBOUNDED PRECEDING) AS session FROM v)
SELECT user_id, min(epoch_s) AS session_start, max(epoch_s) AS session_end, max(epoch_s) - min(epoch_s) AS duration_s,
       count(*) AS page_views, count(DISTINCT item_id) AS items
FROM s GROUP BY user_id, session
"""

NEXT_ITEM_VIEWS_SQL = """
WITH v AS (SELECT DISTINCT seq, user_id, epoch_s, item_id FROM user_behavior WHERE behavior = 'pv'),
n AS (SELECT item_id, epoch_s, lead(item_id) OVER w AS next_item_id, lead(epoch_s) OVER w AS next_s
      FROM v WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)),
c AS (SELECT item_id, next_item_id, count(*) AS steps FROM n
      WHERE next_item_id <> item_id AND next_s - epoch_s < 1800 GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY steps DESC, next_item_id) AS rank, next_item_id, steps
FROM c QUALIFY rank <= 3
"""

VISITOR_RETENTION_SQL = """
WITH v AS (SELECT DISTINCT user_id, epoch_s // 86400 AS day FROM user_behavior WHERE behavior = 'pv'),
f AS (SELECT user_id, min(day) AS first FROM v GROUP BY user_id),
c AS (SELECT first, count(*) AS cohort_size FROM f GROUP BY first)
SELECT DATE '1970-01-01' + first::INTEGER AS first_day, day - first AS day_offset, cohort_size, count(*) AS visitors,
       count(*) / cohort_size AS retention
FROM v JOIN f USING (user_id) JOIN c USING (first) GROUP BY first, day, cohort_size
"""

HOURLY_ITEM_CONVERSION_SQL = """
WITH v AS (SELECT epoch_s // 3600 * 3600 AS window_start, item_id, user_id, min(epoch_s) AS viewed
           FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL),
b AS (SELECT *, EXISTS (SELECT 1 FROM user_behavior u WHERE u.behavior = 'buy' AND u.user_id = v.user_id
                        AND u.item_id = v.item_id AND u.epoch_s > v.viewed) AS buys FROM v)
SELECT window_start, window_start + 3600 AS window_end, item_id, count(*) AS viewers,
       count(*) FILTER (WHERE buys) AS buyers, count(*) FILTER (WHERE buys) / count(*) AS conversion
FROM b GROUP BY window_start, item_id
"""

PURCHASE_AD_ATTRIBUTION_SQL = """
WITH k AS (SELECT * FROM ad_click_log
           QUALIFY row_number() OVER (PARTITION BY user_id, ad_id, epoch_s // 86400 ORDER BY epoch_s, seq) <= 100),
p AS (SELECT DISTINCT seq, user_id, item_id, epoch_s FROM user_behavior WHERE behavior = 'buy')
SELECT p.seq, p.user_id, p.item_id, p.epoch_s AS purchase_time, k.ad_id, k.epoch_s AS click_time
FROM p LEFT JOIN k ON k.user_id = p.user_id AND k.epoch_s <= p.epoch_s AND p.epoch_s - k.epoch_s < 86400
QUALIFY row_number() OVER (PARTITION BY p.seq ORDER BY k.epoch_s DESC NULLS LAST, k.seq DESC) = 1
"""
