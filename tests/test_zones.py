"""Days and clock times in a named zone, across the two changes of the clocks."""

import pytest
from pyspark.sql import functions as F

from clickwise.functions.time import day_of, local_time, parse_log_time
from clickwise.plans import ads, overview
from clickwise.sources.access_log import parse_access_log
from clickwise.sources.tables import SCHEMAS

NEW_YORK = "America/New_York"
SPRING = 1710046800  # 2024-03-10 00:00 in New York, a day of 23 hours
AUTUMN = 1730606400  # 2024-11-03 00:00 in New York, a day of 25 hours


@pytest.fixture(params=["UTC", "Asia/Kolkata", NEW_YORK])
def session_zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_days_of_23_and_25_hours(spark, session_zone):
    times = [SPRING - 1, SPRING, SPRING + 23 * 3600 - 1, SPRING + 23 * 3600, AUTUMN, AUTUMN + 25 * 3600 - 1, AUTUMN + 25 * 3600, 10**12]
    rows = spark.createDataFrame([(t,) for t in times], "t long").coalesce(1)
    days = [str(r.day) for r in rows.select(day_of("t", NEW_YORK).alias("day")).collect()]
    assert days == ["2024-03-09", "2024-03-10", "2024-03-10", "2024-03-11", "2024-11-03", "2024-11-03", "2024-11-04", "None"]
    hours = rows.select(F.hour(local_time("t", NEW_YORK)).alias("hour")).collect()
    assert [r.hour for r in hours] == [23, 0, 23, 0, 0, 23, 0, None]


def test_log_times_in_a_zone(spark, session_zone):
    cases = {
        "10/03/2024:01:59:59": SPRING + 7199,
        "10/03/2024:02:30:00": SPRING + 9000,  # skipped: half an hour after the gap began
        "10/03/2024:03:00:00": SPRING + 7200,
        "03/11/2024:01:30:00": AUTUMN + 5400,  # the first of two
        "31/02/2024:01:30:00": None,
    }
    rows = spark.createDataFrame([(text,) for text in cases], "text string")
    found = rows.select("text", parse_log_time("text", NEW_YORK).alias("t")).collect()
    assert {r.text: r.t for r in found} == cases
    line = spark.createDataFrame([(1, "ip - - 10/03/2024:03:00:00 +0000 GET /a")], SCHEMAS["access_log"])
    assert parse_access_log(line, NEW_YORK).first().event_time == SPRING + 7200
    assert parse_access_log(line).first().event_time == SPRING - 5 * 3600 + 3 * 3600


def test_click_cap_per_local_day(spark):
    times = [SPRING - 1, SPRING, SPRING + 23 * 3600 - 1, SPRING + 23 * 3600]
    clicks = spark.createDataFrame([(i, 1, 2, "north", "town", t) for i, t in enumerate(times)], SCHEMAS["ad_click_log"])
    found = {r.seq: r.status for r in ads.ad_click_status(clicks, 1, NEW_YORK).collect()}
    assert found == {0: "kept", 1: "kept", 2: "warned", 3: "kept"}
    assert [r.seq for r in ads.kept_clicks(clicks, 1, NEW_YORK).orderBy("seq").collect()] == [0, 1, 3]
    assert [r.warned_at for r in ads.ad_click_warnings(clicks, 1, zone=NEW_YORK).collect()] == [times[2]]


def test_hours_of_the_same_name_share_a_row(spark):
    def table(name, *rows):
        return spark.createDataFrame(list(rows), SCHEMAS[name])

    report = overview.local_hour_report(
        table("user_behavior", (1, 7, 1, 1, "pv", AUTUMN + 3600), (2, 7, 1, 1, "pv", AUTUMN + 7200), (3, 7, 1, 1, "cart", 0)),
        table("access_log", (1, "ip - - 03/11/2024:01:00:00 +0000 GET /a"), (2, "")),
        table("marketing_events", ("u", None, "web", AUTUMN * 1000 - 1), ("u", "UNINSTALL", "web", 0)),
        table("ad_click_log", *((i, 1, 2, "north", "town", AUTUMN + 7200) for i in range(3))),
        table("login_log", (1, 7, "ip", "success", 0)),
        zone=NEW_YORK,
        log_zone=NEW_YORK,
        cap=1,
    )
    found = {(str(r.local_day), r.local_hour): tuple(r)[2:] for r in report.collect()}
    assert found == {("2024-11-03", 1): (2, 1, 0, 1, 0, 1, 1, 0), ("2024-11-02", 23): (0, 0, 0, 0, 1, 0, 0, 0)}
