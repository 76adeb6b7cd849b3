"""Quality reports: rows that arrive behind event time, and URLs that fail.

Streaming jobs that assume ascending time (or a bounded disorder) drop rows
that arrive too far behind the newest time already seen. These reports list
such rows from the batch tables, with ``max_seen`` computed by a bucketed
running maximum over arrival order, so no step holds the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.time import UTC, day_of
from clickwise.operators.sequences import running_max_before
from clickwise.plans.trending import PARSED_REQUESTS_SQL
from clickwise.sources.access_log import status_of_line, tag_access_log

# Arrival numbers per bucket for the running maximum.
ARRIVAL_BUCKET = 1 << 17


def behavior_late_rows(behavior: DataFrame) -> DataFrame:
    """Rows whose ``epoch_s`` is below the largest one among rows with a smaller ``seq``.

    Copies (same ``seq``) are collapsed for the scan and reported as often as
    they occur: ``seq, user_id, epoch_s, max_seen, lag_s``.
    """
    distinct = behavior.groupBy("seq", "user_id", "epoch_s").agg(F.count(F.lit(1)).alias("copies"))
    scanned = running_max_before(
        distinct.withColumn("_all", F.lit(0)),
        ["_all"],
        "seq",
        "epoch_s",
        F.floor(F.col("seq") / F.lit(ARRIVAL_BUCKET)),
        "max_seen",
    )
    late = scanned.where(F.col("epoch_s") < F.col("max_seen"))
    return late.select(
        "seq",
        "user_id",
        "epoch_s",
        "max_seen",
        (F.col("max_seen") - F.col("epoch_s")).alias("lag_s"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy"),
    ).drop("_copy")


def access_late_lines(requests: DataFrame, allowed: int = 61) -> DataFrame:
    """Parsed lines more than ``allowed`` seconds behind the newest earlier line: ``line_no, event_time, max_seen, url, lag_s``."""
    scanned = running_max_before(
        requests.withColumn("_all", F.lit(0)),
        ["_all"],
        "line_no",
        "event_time",
        F.floor(F.col("line_no") / F.lit(ARRIVAL_BUCKET)),
        "max_seen",
    )
    late = scanned.where(F.col("event_time") < F.col("max_seen") - F.lit(allowed))
    return late.select("line_no", "event_time", "max_seen", "url", (F.col("max_seen") - F.col("event_time")).alias("lag_s"))



def failing_urls(lines: DataFrame, zone: str = UTC) -> DataFrame:
    """URLs with client (4xx) or server (5xx) errors per day, and the share of answered requests that failed.

    ``url, request_day, requests, answered, client_errors, server_errors, error_rate``; requests whose line
    holds no status are not answered. Log times and days are those of ``zone``.
    """
    status = F.col("status")
    requests = tag_access_log(lines, zone=zone).where("well_formed").select(
        "url", day_of("event_time", zone).alias("request_day"), status_of_line(F.col("value")).alias("status")
    )
    counts = requests.groupBy("url", "request_day").agg(
        F.count("*").alias("requests"),
        F.count("status").alias("answered"),
        F.count_if(status.between(400, 499)).alias("client_errors"),
        F.count_if(status.between(500, 599)).alias("server_errors"),
    )
    errors = F.col("client_errors") + F.col("server_errors")
    return counts.where(errors > 0).withColumn("error_rate", errors / F.col("answered"))

# Reference SQL (DuckDB) for the tests: a running maximum over all earlier arrival numbers.
BEHAVIOR_LATE_ROWS_SQL = """
SELECT seq, user_id, epoch_s, max_seen, max_seen - epoch_s AS lag_s
FROM (SELECT *, max(epoch_s) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
      FROM user_behavior)
WHERE epoch_s < max_seen
"""

ACCESS_LATE_LINES_SQL = """
SELECT line_no, event_time, max_seen, url, max_seen - event_time AS lag_s
FROM (SELECT *, max(event_time) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
      FROM (__REQUESTS__))
WHERE event_time < max_seen - 61
""".replace("__REQUESTS__", PARSED_REQUESTS_SQL)

FAILING_URLS_SQL = """
WITH r AS (SELECT url, DATE '1970-01-01' + CAST(event_time // 86400 AS INTEGER) AS request_day, string_split(value, ' ')[9] AS s
           FROM (__REQUESTS__) JOIN access_log USING (line_no)),
c AS (SELECT url, request_day, count(*) AS requests, count(*) FILTER (regexp_full_match(s, '[0-9]{3}')) AS answered,
             count(*) FILTER (regexp_full_match(s, '4[0-9]{2}')) AS client_errors,
             count(*) FILTER (regexp_full_match(s, '5[0-9]{2}')) AS server_errors FROM r GROUP BY ALL)
SELECT *, (client_errors + server_errors) / answered AS error_rate FROM c WHERE client_errors + server_errors > 0
""".replace("__REQUESTS__", PARSED_REQUESTS_SQL)
