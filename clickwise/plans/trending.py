"""What is trending: items, categories and URLs ranked over sliding windows.

Inputs are typed behaviour records (``seq, user_id, item_id, category_id,
behavior, epoch_s``) and parsed access-log requests (``line_no, ip,
event_time, method, url``). Every row counts, late and replayed rows included.
Windows default to the shop's live board: 1 hour sliding by 5 seconds for
items, 10 minutes sliding by 5 seconds for URLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.time import format_epoch_ms
from clickwise.operators.topn import report_blocks, sliding_top_n, top_n_per_group
from clickwise.operators.windows import count_intervals, expand_intervals, sliding_counts, tumbling_agg

PAGE_VIEW = "pv"


def page_views(behavior: DataFrame) -> DataFrame:
    """Rows whose behaviour is exactly ``pv`` (case and white space matter; null never matches)."""
    return behavior.where(F.col("behavior") == F.lit(PAGE_VIEW))


def hot_items(behavior: DataFrame, size: int = 3600, slide: int = 5, top: int = 3) -> DataFrame:
    """Top items by page views per sliding window: ``window_start, window_end, rank, item_id, view_count``."""
    views = page_views(behavior).select("item_id", "epoch_s")
    return sliding_top_n(views, "epoch_s", "item_id", size, slide, top, "view_count")


def item_view_runs(behavior: DataFrame, size: int = 3600, slide: int = 5) -> DataFrame:
    """Page views per item as runs of window ends with a constant count: ``item_id, count, end_from, end_to``."""
    return count_intervals(page_views(behavior).select("item_id", "epoch_s"), "epoch_s", ["item_id"], size, slide)


def expand_item_views(runs: DataFrame, size: int = 3600, slide: int = 5) -> DataFrame:
    """``item_view_runs`` as one row per window and item: ``window_start, window_end, item_id, view_count``."""
    return expand_intervals(runs, ["item_id"], size, slide, "view_count")


def item_view_counts(behavior: DataFrame, size: int = 3600, slide: int = 5) -> DataFrame:
    """Page views per item in every sliding window: ``window_start, window_end, item_id, view_count``."""
    return expand_item_views(item_view_runs(behavior, size, slide), size, slide)


def hot_categories(behavior: DataFrame, size: int = 3600, slide: int = 5, top: int = 3) -> DataFrame:
    """Top categories by page views per sliding window; rows without a category are left out."""
    views = page_views(behavior).where(F.col("category_id").isNotNull()).select("category_id", "epoch_s")
    return sliding_top_n(views, "epoch_s", "category_id", size, slide, top, "view_count")


def hot_items_per_category(behavior: DataFrame, size: int = 3600, top: int = 3) -> DataFrame:
    """Top items within each category per tumbling window: ``window_start, window_end, category_id, rank, item_id, view_count``."""
    views = page_views(behavior).where(F.col("category_id").isNotNull())
    counts = tumbling_agg(views, "epoch_s", size, ["category_id", "item_id"], F.count(F.lit(1)).alias("view_count"))
    ranked = top_n_per_group(
        counts, ["window_start", "category_id"], [F.col("view_count").desc(), F.col("item_id").asc()], top
    )
    return ranked.select(
        "window_start", "window_end", "category_id", F.col("rank").cast("int").alias("rank"), "item_id", "view_count"
    )


def hot_urls(requests: DataFrame, size: int = 600, slide: int = 5, top: int = 5) -> DataFrame:
    """Top URLs (exact text) by requests per sliding window: ``window_start, window_end, rank, url, view_count``."""
    return sliding_top_n(requests.select("url", "event_time"), "event_time", "url", size, slide, top, "view_count")


def url_view_counts(requests: DataFrame, size: int = 600, slide: int = 5) -> DataFrame:
    """Requests per URL in every sliding window: ``window_start, window_end, url, view_count``."""
    return sliding_counts(requests.select("url", "event_time"), "event_time", ["url"], size, slide, "view_count")


def _report_header(window_end_s: str) -> F.Column:
    # The board shows the last instant inside the window: its end minus one millisecond.
    return F.concat(F.lit("time: "), format_epoch_ms(F.col(window_end_s) * F.lit(1000) - F.lit(1), 3))


def hot_items_report(ranked_items: DataFrame) -> DataFrame:
    """One text block per window of ``hot_items`` output: ``window_end, report``."""
    return report_blocks(
        ranked_items, "window_end", "No.%d: item_id=%d views=%d", ["rank", "item_id", "view_count"], _report_header("window_end"), "=" * 23
    )


def hot_urls_report(ranked_urls: DataFrame) -> DataFrame:
    """One text block per window of ``hot_urls`` output: ``window_end, report``."""
    return report_blocks(
        ranked_urls, "window_end", "No%d: url=%s views=%d", ["rank", "url", "view_count"], _report_header("window_end"), "=" * 15
    )


# Reference SQL (DuckDB, tables registered as views under their names) used by
# the tests to check the jobs above by brute force: every row is expanded into
# all of its windows and ranked with row_number.
_PV_SLIDING = """
WITH pv AS (SELECT {key}, epoch_s AS t FROM user_behavior WHERE behavior = 'pv' {extra}),
w AS (SELECT {key}, (t // {slide} + i) * {slide} AS window_end FROM pv, range(1, {fanout} + 1) r(i)),
c AS (SELECT window_end, {key}, count(*) AS view_count FROM w GROUP BY ALL)
"""

ITEM_VIEW_COUNTS_SQL = (
    _PV_SLIDING.format(key="item_id", extra="", slide=5, fanout=720)
    + "SELECT window_end - 3600 AS window_start, window_end, item_id, view_count FROM c"
)

HOT_ITEMS_SQL = _PV_SLIDING.format(key="item_id", extra="", slide=5, fanout=720) + """,
r AS (SELECT window_end - 3600 AS window_start, window_end,
             row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, item_id) AS rank,
             item_id, view_count FROM c)
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, item_id, view_count FROM r WHERE rank <= 3
"""

HOT_CATEGORIES_SQL = _PV_SLIDING.format(key="category_id", extra="AND category_id IS NOT NULL", slide=5, fanout=720) + """,
r AS (SELECT window_end - 3600 AS window_start, window_end,
             row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, category_id) AS rank,
             category_id, view_count FROM c)
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, category_id, view_count FROM r WHERE rank <= 3
"""

HOT_ITEMS_PER_CATEGORY_SQL = """
WITH c AS (SELECT epoch_s // 3600 * 3600 AS window_start, category_id, item_id, count(*) AS view_count
           FROM user_behavior WHERE behavior = 'pv' AND category_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start, category_id ORDER BY view_count DESC, item_id) AS rank FROM c)
SELECT window_start, window_start + 3600 AS window_end, category_id, CAST(rank AS INTEGER) AS rank, item_id, view_count
FROM r WHERE rank <= 3
"""

# Access log parsed by single-space split; field 3 must be a real dd/MM/yyyy:HH:mm:ss time.
PARSED_REQUESTS_SQL = """
SELECT line_no, f[1] AS ip,
       CAST(epoch(try_strptime(f[4], '%d/%m/%Y:%H:%M:%S')) AS BIGINT) AS event_time,
       f[6] AS method, f[7] AS url
FROM (SELECT line_no, string_split(value, ' ') AS f FROM access_log)
WHERE len(f) >= 7 AND f[7] <> ''
  AND regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL
"""

_URL_SLIDING = f"""
WITH req AS ({PARSED_REQUESTS_SQL}),
w AS (SELECT url, (event_time // 5 + i) * 5 AS window_end FROM req, range(1, 121) r(i)),
c AS (SELECT window_end, url, count(*) AS view_count FROM w GROUP BY ALL)
"""

URL_VIEW_COUNTS_SQL = _URL_SLIDING + "SELECT window_end - 600 AS window_start, window_end, url, view_count FROM c"

HOT_URLS_SQL = _URL_SLIDING + """,
r AS (SELECT window_end - 600 AS window_start, window_end,
             row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, url COLLATE "binary") AS rank,
             url, view_count FROM c)
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, url, view_count FROM r WHERE rank <= 5
"""

_REPORT = """
SELECT window_end,
       'time: ' || strftime(make_timestamp((window_end * 1000 - 1) * 1000), '%Y-%m-%d %H:%M:%S.%g') || chr(10)
       || string_agg({line}, chr(10) ORDER BY rank) || chr(10) || repeat('=', {rule}) AS report
FROM ({ranked}) GROUP BY window_end
"""

HOT_ITEMS_REPORT_TEXT_SQL = _REPORT.format(
    line="printf('No.%d: item_id=%d views=%d', rank, item_id, view_count)", rule=23, ranked=HOT_ITEMS_SQL
)

HOT_URLS_REPORT_TEXT_SQL = _REPORT.format(
    line="printf('No%d: url=%s views=%d', rank, url, view_count)", rule=15, ranked=HOT_URLS_SQL
)
