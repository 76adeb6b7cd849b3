"""Small hand-built inputs at the jobs' own thresholds."""

import pytest
from pyspark.sql import functions as F

from clickwise.functions.text import strict_long, strip_control
from clickwise.operators.windows import sliding_counts
from clickwise.plans import ads, logins, marketing, traffic, trending
from clickwise.sources import csv_lines
from clickwise.sources.access_log import parse_access_log
from clickwise.sources.console import print_console

T0 = 1704067200  # 2024-01-01 00:00:00 UTC

LOGIN_SCHEMA = "seq bigint, user_id bigint, ip string, event_type string, epoch_s bigint"
BEHAVIOR_SCHEMA = "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, epoch_s bigint"
CLICK_SCHEMA = "seq bigint, user_id bigint, ad_id bigint, province string, city string, epoch_s bigint"


def _logins(spark, events):
    """events: list of 'f3' / 's1' tokens in arrival order for user 7."""
    rows = [(i, 7, "192.0.2.1", "fail" if e[0] == "f" else "success", T0 + int(e[1:])) for i, e in enumerate(events)]
    return spark.createDataFrame(rows, LOGIN_SCHEMA)


def _pairs(df):
    return sorted((r["first_fail_time"] - T0, r["last_fail_time"] - T0) for r in df.collect())


@pytest.mark.parametrize(
    "events,arrival,event_order",
    [
        (["f0", "f1"], [(0, 1)], [(0, 1)]),
        (["f0", "f2"], [], [(0, 2)]),
        (["f0", "f3"], [], []),
        (["f0", "f1", "f2"], [(0, 1), (1, 2)], [(0, 1), (1, 2)]),
        (["f0", "s1", "f2"], [], []),
        (["f4", "f0"], [(4, 0)], []),
        (["f0", "s3", "f1"], [], [(0, 1)]),
    ],
)
def test_login_pairs(spark, events, arrival, event_order):
    df = _logins(spark, events)
    assert _pairs(logins.login_fail_arrival_order(df)) == arrival
    assert _pairs(logins.login_fail_event_order(df)) == event_order


def test_failure_variants_act_as_success(spark):
    rows = [(0, 7, "ip", "fail", T0), (1, 7, "ip", "FAIL", T0 + 1), (2, 7, "ip", None, T0 + 1), (3, 7, "ip", "fail", T0 + 2)]
    df = spark.createDataFrame(rows, LOGIN_SCHEMA)
    assert _pairs(logins.login_fail_event_order(df)) == []


@pytest.mark.parametrize(
    "events,expected",
    [
        (["f0", "f1", "f2"], [(0, 1, 2)]),
        (["f0", "f1", "s1"], []),
        (["f0", "s1", "f1", "f2"], [(1, 2, 2)]),
        (["f0", "f5"], []),
        (["f0", "f1", "f1", "f3", "f4"], [(0, 1, 3), (3, 4, 2)]),
    ],
)
def test_failure_bursts(spark, events, expected):
    out = logins.login_failure_bursts(_logins(spark, events)).collect()
    got = sorted((r["first_fail_time"] - T0, r["last_fail_time"] - T0, r["fail_count"]) for r in out)
    assert got == expected


def test_an_attack_of_three_days_without_a_pause(spark):
    seconds = 3 * 86400
    attack = spark.range(seconds).selectExpr("id as seq", "7L as user_id", "'ip' as ip", "'fail' as event_type", f"{T0} + id as epoch_s")
    quiet = attack.where("seq % 50000 = 0").selectExpr("seq + 1000000 as seq", "user_id", "ip", "'success' as event_type", "epoch_s")
    found = logins.login_failure_bursts(attack).orderBy("first_seq").collect()
    assert [r.first_seq for r in found] == list(range(0, seconds, 2)) and {r.fail_count for r in found} == {2}
    # A success cancels the burst that it falls into, and the next second opens another.
    found = logins.login_failure_bursts(attack.unionByName(quiet)).orderBy("first_seq").collect()
    want, t = [], 0
    while t < seconds:
        hit = next((s for s in (t, t + 1) if s % 50000 == 0), None)
        if hit is None and t + 1 < seconds:
            want.append(t)
        t = t + 2 if hit is None else hit + 1
    assert [r.first_seq for r in found] == want


def test_streaks_of_three(spark):
    df = _logins(spark, ["f0", "f1", "f2", "f4", "f9"])
    got = sorted((r["first_fail_time"] - T0, r["last_fail_time"] - T0) for r in logins.login_fail_streaks(df).collect())
    assert got == [(0, 2), (1, 4)]


def _views(spark, times, item=1, behavior="pv", user=1):
    rows = [(i, user, item, 3, behavior, T0 + t) for i, t in enumerate(times)]
    return spark.createDataFrame(rows, BEHAVIOR_SCHEMA)


def test_tumbling_hour_bounds(spark):
    out = traffic.hourly_page_views(_views(spark, [0, 3599, 3600])).orderBy("window_start").collect()
    assert [(r["window_start"] - T0, r["page_views"]) for r in out] == [(0, 2), (3600, 1)]


def test_one_view_lands_in_720_windows(spark):
    out = trending.item_view_counts(_views(spark, [0])).orderBy("window_end").collect()
    ends = [r["window_end"] - T0 for r in out]
    assert ends == list(range(5, 3601, 5))
    assert all(r["view_count"] == 1 for r in out)


def test_sliding_top_two_small_windows(spark):
    rows = [(0, 1, 10, 1, "pv", T0 + 1), (1, 1, 10, 1, "pv", T0 + 2), (2, 1, 11, 1, "pv", T0 + 7)]
    df = spark.createDataFrame(rows, BEHAVIOR_SCHEMA)
    out = trending.hot_items(df, size=10, slide=5, top=2).orderBy("window_end", "rank").collect()
    got = [(r["window_end"] - T0, r["rank"], r["item_id"], r["view_count"]) for r in out]
    assert got == [(5, 1, 10, 2), (10, 1, 10, 2), (10, 2, 11, 1), (15, 1, 11, 1)]


def test_ties_break_by_key(spark):
    counts = {4: 5, 3: 2, 2: 2, 1: 1}
    rows = []
    for item, n in counts.items():
        rows += [(len(rows) + i, 1, item, 1, "pv", T0 + 1) for i in range(n)]
    df = spark.createDataFrame(rows, BEHAVIOR_SCHEMA)
    out = trending.hot_items(df, size=10, slide=5, top=2).where(F.col("window_end") == T0 + 5).orderBy("rank").collect()
    assert [r["item_id"] for r in out] == [4, 2]


def test_visitors_versus_views(spark):
    rows = [(0, 1, 5, 1, "pv", T0), (1, 1, 5, 1, "pv", T0 + 10), (2, 2, 5, 1, "buy", T0 + 20)]
    df = spark.createDataFrame(rows, BEHAVIOR_SCHEMA)
    assert traffic.hourly_page_views(df).first()["page_views"] == 2
    assert traffic.hourly_unique_visitors(df).first()["unique_visitors"] == 1


def test_truncated_and_exact_mean(spark):
    df = spark.createDataFrame([(0, 1, 1, 1, "pv", 3), (1, 1, 1, 1, "pv", 4)], BEHAVIOR_SCHEMA)
    row = traffic.hourly_mean_event_time(df).first()
    assert (row["mean_truncated"], row["mean_exact"]) == (3.0, 3.5)


def test_uninstall_is_the_only_excluded_behaviour(spark):
    rows = [(f"u{i}", b, "web", (T0 + i) * 1000) for i, b in enumerate(["CLICK", "DOWNLOAD", "INSTALL", "UNINSTALL", "uninstall", None])]
    df = spark.createDataFrame(rows, "user_id string, behavior string, channel string, epoch_ms bigint")
    totals = marketing.marketing_total(df, size=3600, slide=10).where(F.col("window_end") == T0 + 3600).collect()
    assert totals[0]["event_count"] == 5


def _clicks(spark, n, day_offsets=(0,), user=9, ad=4):
    rows = []
    for d in day_offsets:
        for i in range(n):
            rows.append((len(rows), user, ad, "north", "alpha", T0 + d * 86400 + i * 10))
    return spark.createDataFrame(rows, CLICK_SCHEMA)


@pytest.mark.parametrize("n,warnings", [(100, 0), (101, 1), (150, 1)])
def test_daily_cap(spark, n, warnings):
    df = _clicks(spark, n)
    status = ads.ad_click_status(df).groupBy("status").count().collect()
    counts = {r["status"]: r["count"] for r in status}
    assert counts.get("kept") == 100
    assert counts.get("warned", 0) == warnings
    assert ads.ad_click_warnings(df).count() == warnings


def test_cap_resets_each_day(spark):
    df = _clicks(spark, 101, day_offsets=(0, 1))
    kept = ads.kept_clicks(df).count()
    assert kept == 200
    assert ads.ad_click_warnings(df).count() == 2
    assert ads.ad_click_cap_no_reset(df).count() == 1


def test_replayed_copies_are_numbered_apart(spark):
    rows = [(0, 9, 4, "north", "alpha", T0)] * 3 + [(1, 9, 4, "north", "alpha", T0 + 1)]
    df = spark.createDataFrame(rows, CLICK_SCHEMA)
    numbers = sorted(r["click_number"] for r in ads.ad_click_status(df, cap=2).collect())
    assert numbers == [1, 2, 3, 4]
    assert ads.ad_click_status(df, cap=2).where("status = 'warned'").first()["seq"] == 0


def test_capped_clicks_by_province_counts_first_hundred(spark):
    df = _clicks(spark, 150)
    out = ads.ad_clicks_by_province(df).agg(F.max("click_count")).first()[0]
    assert out == 100


def test_parse_lines_padding_and_errors(spark):
    # Invented raw lines, made up for the test.
    rows = [
        (0, "behavior", " 7 ,\t1001, 12 ,pv ,1704067200\r"),
        (1, "behavior", "7,1001,12,pv,1704067200,extra"),
        (2, "behavior", "7,1001,12,pv"),
        (3, "behavior", "x7,1001,12,pv,1704067200"),
        (4, "behavior", "7,1001,12.0,pv,1704067200"),
        (5, "behavior", "﻿7,1001,12,pv,1704067200"),
        (6, "behavior", "７,1001,12,pv,1704067200"),
        (7, "behavior", ""),
        (8, "behavior", "12345678901234567890,1,1,pv,1"),
        (9, "login", "7,192.0.2.1,fail,1704067200"),
    ]
    df = spark.createDataFrame(rows, "line_no bigint, kind string, value string")
    parsed = {r["line_no"]: r for r in csv_lines.parse_behavior_lines(df).collect()}
    assert sorted(parsed) == [0, 1]
    assert parsed[0]["behavior"] == "pv" and parsed[0]["epoch_s"] == 1704067200
    bad = sorted(r["line_no"] for r in csv_lines.malformed_csv_lines(df).collect())
    assert bad == [2, 3, 4, 5, 6, 7, 8]


def test_access_log_parsing(spark):
    # Invented log lines, made up for the test.
    rows = [
        (0, "192.0.2.1 - - 01/01/2024:00:00:03 +0000 GET /a HTTP/1.1 200 5"),
        (1, "192.0.2.1 - - 32/01/2024:00:00:03 +0000 GET /a"),
        (2, "192.0.2.1 - - 01/13/2024:00:00:03 +0000 GET /a"),
        (3, "192.0.2.1 - -  01/01/2024:00:00:03 +0000 GET /a"),
        (4, "192.0.2.1 - - 01/01/2024:00:00:03 +0800 get /B?q=1"),
        (5, "192.0.2.1 - - 01/01/2024:00:00:03 +0000 GET "),
        (6, "192.0.2.1 - - 01/01/2024:00:00:03"),
    ]
    df = spark.createDataFrame(rows, "line_no bigint, value string")
    out = {r["line_no"]: r for r in parse_access_log(df).collect()}
    assert sorted(out) == [0, 4]
    assert out[4]["event_time"] == T0 + 3 and out[4]["method"] == "get" and out[4]["url"] == "/B?q=1"


def test_keyless_and_keyed_sliding_counts_agree(spark):
    df = _views(spark, [0, 1, 7, 13, 3599, 3600, 4000])
    keyed = sliding_counts(df.withColumn("k", F.lit(1)), "epoch_s", ["k"], 60, 5, "n").drop("k")
    keyless = sliding_counts(df, "epoch_s", None, 60, 5, "n")
    assert sorted(keyed.collect()) == sorted(keyless.collect())


def test_only_control_characters_at_the_very_ends_are_stripped(spark):
    texts = ["\t pv \x85", "pv  ", "pv \n", " 7\x85"]
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    assert [r[0] for r in df.select(strip_control("value")).collect()] == ["pv \x85", "pv  ", "pv", "7\x85"]
    assert df.where(strict_long(strip_control("value")).isNotNull()).count() == 0


def test_console_prints_every_row(spark, capsys):
    print_console(spark.range(250), "n")
    assert capsys.readouterr().out.splitlines() == [f"n> ({i})" for i in range(250)]
