"""Who is guessing passwords: consecutive login failures.

A failure is ``event_type`` exactly ``fail``; any other value, including
``FAIL``, `` fail``, empty or null, acts as a success. The failure flag is
evaluated on every row before looking at neighbours, so a success always
breaks a run.

Two orders are supported: arrival order (``seq``), which follows the log as it
arrives and warns on a failure that arrives with an older time; and event
order (``epoch_s, seq``), which is safe against disorder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.operators.components import components
from clickwise.operators.sequences import failure_bursts, previous_rows, running_max_before
from clickwise.operators.windows import tumbling_agg
from clickwise.session import stored

FAIL = "fail"
SUCCESS = "success"
# Warning texts.
ARRIVAL_MESSAGE = "login fail in 2 seconds."
EVENT_ORDER_MESSAGE = "login fail!"
# Arrival numbers per bucket when splitting an account's history by arrival order.
SEQ_BUCKET = 1 << 16
HOUR = 3600


def is_failure(col: str = "event_type") -> Column:
    """True for exactly ``fail``; false for anything else, null included."""
    return F.coalesce(F.col(col) == F.lit(FAIL), F.lit(False))


def _flagged(logins: DataFrame) -> DataFrame:
    return logins.select("user_id", "seq", "epoch_s", is_failure().alias("fail"))


def _runs(logins: DataFrame, n: int, order: list[str], bucket: Column) -> DataFrame:
    """Rows that end a run of ``n`` adjacent failures, with ``prev1 .. prev(n-1)``."""
    with_prev = previous_rows(_flagged(logins), ["user_id"], order, bucket, ["seq", "epoch_s", "fail"], n - 1)
    cond = F.col("fail")
    for j in range(1, n):
        cond = cond & F.coalesce(F.col(f"prev{j}.fail"), F.lit(False))
    return with_prev.where(cond)


def login_fail_arrival_order(logins: DataFrame, within: int = 2, message: str = ARRIVAL_MESSAGE) -> DataFrame:
    """A failure directly after a failure in arrival order with ``cur < prev + within``; pairs overlap."""
    pairs = _runs(logins, 2, ["seq"], F.floor(F.col("seq") / F.lit(SEQ_BUCKET)))
    return pairs.where(F.col("epoch_s") < F.col("prev1.epoch_s") + F.lit(within)).select(
        "user_id",
        F.col("prev1.epoch_s").alias("first_fail_time"),
        F.col("epoch_s").alias("last_fail_time"),
        F.col("prev1.seq").alias("first_seq"),
        F.col("seq").alias("last_seq"),
        F.lit(message).alias("message"),
    )


def consecutive_failures(logins: DataFrame, n: int = 2, within: int = 3) -> DataFrame:
    """Every run of ``n`` adjacent failures in event order whose last time minus first is below ``within``.

    Returns ``user_id, first_fail_time, last_fail_time, first_seq, last_seq``; runs overlap.
    """
    runs = _runs(logins, n, ["epoch_s", "seq"], F.floor(F.col("epoch_s") / F.lit(HOUR)))
    first = f"prev{n - 1}"
    return runs.where(F.col("epoch_s") - F.col(f"{first}.epoch_s") < F.lit(within)).select(
        "user_id",
        F.col(f"{first}.epoch_s").alias("first_fail_time"),
        F.col("epoch_s").alias("last_fail_time"),
        F.col(f"{first}.seq").alias("first_seq"),
        F.col("seq").alias("last_seq"),
    )


def login_fail_event_order(logins: DataFrame, within: int = 3, message: str = EVENT_ORDER_MESSAGE) -> DataFrame:
    """Two adjacent failures in event order less than ``within`` seconds apart; overlapping."""
    return consecutive_failures(logins, 2, within).withColumn("message", F.lit(message))


def login_fail_streaks(logins: DataFrame, n: int = 3, within: int = 5) -> DataFrame:
    """Runs of ``n`` adjacent failures in event order spanning less than ``within`` seconds."""
    return consecutive_failures(logins, n, within)


def login_failure_bursts(logins: DataFrame, span: int = 2, min_fails: int = 2) -> DataFrame:
    """Bursts of at least ``min_fails`` failures within ``span`` seconds with no success inside."""
    return failure_bursts(logins, is_failure(), span, min_fails)


def hourly_login_outcomes(logins: DataFrame, size: int = HOUR, within: int = 3) -> DataFrame:
    """Attempts, failures, failing users and users warned (event order) per hour."""
    counts = tumbling_agg(
        logins,
        "epoch_s",
        size,
        None,
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(is_failure()).alias("failures"),
        F.count_distinct(F.when(is_failure(), F.col("user_id"))).alias("failing_users"),
    )
    warned = tumbling_agg(
        login_fail_event_order(logins, within), "last_fail_time", size, None, F.count_distinct("user_id").alias("warned_users")
    ).drop("window_end")
    return (
        counts.join(warned, "window_start", "left")
        .select(
            "window_start",
            "window_end",
            "attempts",
            "failures",
            "failing_users",
            F.coalesce(F.col("warned_users"), F.lit(0)).cast("bigint").alias("warned_users"),
        )
    )


def login_failures_by_ip(logins: DataFrame, size: int = HOUR) -> DataFrame:
    """Failures and distinct failed accounts per (hour, ip)."""
    return tumbling_agg(
        logins.where(is_failure()),
        "epoch_s",
        size,
        ["ip"],
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("user_id").alias("accounts"),
    )


def guessed_logins(logins: DataFrame, within: int = 3) -> DataFrame:
    """Successful logins directly after failures of the same user from the same IP, two of them under ``within`` seconds apart."""
    rows = logins.select("user_id", "seq", "epoch_s", "ip", "event_type")
    hour = F.floor(F.col("epoch_s") / F.lit(HOUR))
    rows = previous_rows(rows, ["user_id"], ["epoch_s", "seq"], hour, ["seq", "epoch_s", "ip", "event_type"])
    follows = F.coalesce((F.col("prev1.event_type") == FAIL) & (F.col("prev1.ip") == F.col("ip")), F.lit(False))
    place = F.struct("epoch_s", "seq")
    fails = rows.where(is_failure()).select(
        "user_id",
        "epoch_s",
        place.alias("place"),
        F.when(~follows, place).alias("opened"),
        (follows & (F.col("epoch_s") - F.col("prev1.epoch_s") < within)).alias("rapid"),
    )
    fails = running_max_before(fails, ["user_id"], "place", "opened", hour, "earlier")
    runs = fails.groupBy("user_id", F.coalesce("opened", "earlier").alias("first")).agg(
        F.max("place").alias("last"), F.count("*").alias("fail_count"), F.max("rapid").alias("rapid")
    )
    runs = runs.where("rapid").select("user_id", F.col("last.seq").alias("last_seq"), "first", "fail_count")
    guessed = rows.where((F.col("event_type") == SUCCESS) & follows).withColumn("last_seq", F.col("prev1.seq"))
    return guessed.join(runs, ["user_id", "last_seq"]).select(
        "seq", "user_id", "ip", F.col("epoch_s").alias("login_time"), F.col("first.epoch_s").alias("first_fail_time"), "fail_count"
    )


def guessed_login_impact(logins: DataFrame, behavior: DataFrame, within: int = 3) -> DataFrame:
    """What happened on the account after each of the ``guessed_logins``, until its next login.

    ``until_time`` is the next successful login of the same user, null if there is none. ``events`` and
    ``purchases`` count the account's behaviour rows from the guessed login up to then; copies count once.
    """
    hour = F.floor(F.col("epoch_s") / F.lit(HOUR))
    guessed = stored(guessed_logins(logins, within).select("seq", "user_id", "login_time"), "guessed-logins")
    users = guessed.select("user_id").distinct()
    entered = logins.where(F.col("event_type") == SUCCESS).join(users, "user_id", "left_semi").select("user_id", "seq", "epoch_s")
    following = previous_rows(entered, ["user_id"], ["epoch_s", "seq"], hour, ["seq"]).where("prev1 is not null")
    following = following.select(F.col("prev1.seq").alias("seq"), F.col("epoch_s").alias("until_time"))
    # Every event belongs to the latest login at or before it: in one second, logins (0) come before events (1).
    events = behavior.join(users, "user_id", "left_semi").select("user_id", "seq", "epoch_s", "behavior").distinct()
    login = F.struct("epoch_s", "seq").alias("login")
    rows = entered.select("user_id", "epoch_s", F.struct("epoch_s", F.lit(0).alias("kind"), "seq").alias("place"), login)
    rows = rows.unionByName(
        events.select("user_id", "epoch_s", F.struct("epoch_s", F.lit(1).alias("kind"), "seq").alias("place"), "behavior"),
        allowMissingColumns=True,
    )
    found = running_max_before(rows, ["user_id"], "place", "login", hour, "last").where("place.kind = 1 and last is not null")
    activity = found.groupBy(F.col("last.seq").alias("seq")).agg(
        F.count("*").alias("events"), F.count_if(F.col("behavior") == "buy").alias("purchases")
    )
    counts = (F.coalesce(name, F.lit(0)).alias(name) for name in ("events", "purchases"))
    return guessed.join(following, "seq", "left").join(activity, "seq", "left").select(
        "seq", "user_id", "login_time", "until_time", *counts
    )


def login_attack_groups(logins: DataFrame) -> DataFrame:
    """Accounts with failed logins, grouped when they share client IPs directly or through other accounts.

    Every account of an IP is linked to the IP's smallest one, so links grow with the rows and not with their pairs.
    """
    fails = logins.where(is_failure()).groupBy("user_id", "ip").agg(F.count("*").alias("failures"))
    hubs = fails.groupBy(F.struct("ip").alias("key")).agg(F.min("user_id").alias("b")).select(F.col("key.ip").alias("ip"), "b")
    groups = components(fails.join(hubs, "ip").select(F.col("user_id").alias("a"), "b"))
    groups = groups.select(F.col("member").alias("user_id"), "component")
    accounts = fails.groupBy("user_id").agg(F.sum("failures").alias("failures")).join(groups, "user_id", "left")
    accounts = accounts.withColumn("group_id", F.coalesce("component", "user_id"))
    first = accounts.select(F.col("user_id").alias("b"), "group_id")
    ips = hubs.join(first, "b").groupBy("group_id").agg(F.count("*").alias("group_ips"))
    sizes = accounts.groupBy("group_id").agg(F.count("*").alias("group_accounts")).join(ips, "group_id")
    return accounts.join(sizes, "group_id").select("user_id", "group_id", "group_accounts", "group_ips", "failures")


# Reference SQL (DuckDB) for the tests: plain lag windows per user.
LOGIN_FAIL_ARRIVAL_ORDER_SQL = """
WITH l AS (SELECT user_id, seq, epoch_s, coalesce(event_type = 'fail', false) AS fail,
                  lag(seq) OVER w AS pseq, lag(epoch_s) OVER w AS pt, lag(coalesce(event_type = 'fail', false)) OVER w AS pfail
           FROM login_log WINDOW w AS (PARTITION BY user_id ORDER BY seq))
SELECT user_id, pt AS first_fail_time, epoch_s AS last_fail_time, pseq AS first_seq, seq AS last_seq,
       'login fail in 2 seconds.' AS message
FROM l WHERE fail AND pfail AND epoch_s < pt + 2
"""

_EVENT_ORDER_LAGS = """
WITH l AS (SELECT user_id, seq, epoch_s, coalesce(event_type = 'fail', false) AS fail,
                  lag(seq) OVER w AS p1seq, lag(epoch_s) OVER w AS p1t, lag(coalesce(event_type = 'fail', false)) OVER w AS p1fail,
                  lag(seq, 2) OVER w AS p2seq, lag(epoch_s, 2) OVER w AS p2t,
                  lag(coalesce(event_type = 'fail', false), 2) OVER w AS p2fail
           FROM login_log WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq))
"""

LOGIN_FAIL_EVENT_ORDER_SQL = _EVENT_ORDER_LAGS + """
SELECT user_id, p1t AS first_fail_time, epoch_s AS last_fail_time, p1seq AS first_seq, seq AS last_seq,
       'login fail!' AS message
FROM l WHERE fail AND p1fail AND epoch_s - p1t < 3
"""

LOGIN_FAIL_STREAKS_SQL = _EVENT_ORDER_LAGS + """
SELECT user_id, p2t AS first_fail_time, epoch_s AS last_fail_time, p2seq AS first_seq, seq AS last_seq
FROM l WHERE fail AND p1fail AND p2fail AND epoch_s - p2t < 5
"""

HOURLY_LOGIN_OUTCOMES_SQL = """
WITH c AS (SELECT epoch_s // 3600 * 3600 AS window_start, count(*) AS attempts,
                  count(*) FILTER (WHERE event_type = 'fail') AS failures,
                  count(DISTINCT user_id) FILTER (WHERE event_type = 'fail') AS failing_users
           FROM login_log GROUP BY ALL),
w AS (SELECT last_fail_time // 3600 * 3600 AS window_start, count(DISTINCT user_id) AS warned_users
      FROM (__WARNINGS__) GROUP BY ALL)
SELECT c.window_start, c.window_start + 3600 AS window_end, attempts, failures, failing_users,
       coalesce(warned_users, 0) AS warned_users
FROM c LEFT JOIN w USING (window_start)
""".replace("__WARNINGS__", LOGIN_FAIL_EVENT_ORDER_SQL)

LOGIN_FAILURES_BY_IP_SQL = """
SELECT epoch_s // 3600 * 3600 AS window_start, epoch_s // 3600 * 3600 + 3600 AS window_end, ip,
       count(*) AS failures, count(DISTINCT user_id) AS accounts
FROM login_log WHERE event_type = 'fail' GROUP BY ALL
"""

GUESSED_LOGINS_SQL = """
WITH l AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS n FROM login_log),
ends AS (SELECT s.*, (SELECT coalesce(max(n), 0) FROM l o WHERE o.user_id = s.user_id AND o.n < s.n
                      AND NOT (o.event_type IS NOT DISTINCT FROM 'fail' AND o.ip = s.ip)) AS stop
         FROM l s WHERE s.event_type = 'success'),
f AS (SELECT s.seq, s.user_id, s.ip, s.epoch_s AS login_time, f.epoch_s,
             f.epoch_s - lag(f.epoch_s) OVER (PARTITION BY s.seq ORDER BY f.n) AS gap
      FROM ends s JOIN l f ON f.user_id = s.user_id AND f.n > s.stop AND f.n < s.n)
SELECT seq, user_id, ip, login_time, min(epoch_s) AS first_fail_time, count(*) AS fail_count
FROM f GROUP BY ALL HAVING min(gap) < 3
"""

GUESSED_LOGIN_IMPACT_SQL = f"""
WITH g AS ({GUESSED_LOGINS_SQL}),
e AS (SELECT DISTINCT seq, user_id, epoch_s, behavior FROM user_behavior),
u AS (SELECT g.seq, g.user_id, g.login_time,
             (SELECT min(epoch_s) FROM login_log l WHERE l.user_id = g.user_id AND l.event_type = 'success'
              AND (l.epoch_s, l.seq) > (g.login_time, g.seq)) AS until_time FROM g)
SELECT u.seq, u.user_id, u.login_time, u.until_time, count(e.seq) AS events, count(*) FILTER (e.behavior = 'buy') AS purchases
FROM u LEFT JOIN e ON e.user_id = u.user_id AND e.epoch_s >= u.login_time AND e.epoch_s < coalesce(u.until_time, 1e18)
GROUP BY ALL
"""

LOGIN_ATTACK_GROUPS_SQL = """
WITH RECURSIVE f AS (SELECT user_id, ip, count(*) AS n FROM login_log WHERE event_type = 'fail' GROUP BY ALL),
links AS (SELECT DISTINCT x.user_id AS a, y.user_id AS b FROM f x JOIN f y USING (ip)),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
g AS (SELECT a AS user_id, min(b) AS group_id FROM reached GROUP BY a)
SELECT user_id, group_id, (SELECT count(*) FROM g o WHERE o.group_id = g.group_id) AS group_accounts,
       (SELECT count(DISTINCT ip) FROM f JOIN g o USING (user_id) WHERE o.group_id = g.group_id) AS group_ips,
       (SELECT sum(n)::BIGINT FROM f WHERE f.user_id = g.user_id) AS failures
FROM g
"""
