"""Batch jobs over a folder of clickstream Parquet tables.

Each function takes a ``SparkSession`` and the folder that holds the tables
(``user_behavior``, ``access_log``, ``marketing_events``, ``ad_click_log``,
``login_log``, ``csv_lines``) and returns the job's result as a lazy
``DataFrame``. Jobs that take ``output`` first write their tables to that folder,
by default a fresh one in the shared checkpoint folder, and return the main table
as written. They never replace a table that is already there.
The analyses themselves live in ``clickwise.plans`` and take DataFrames, so
they serve any source of the same schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.time import UTC, day_of
from clickwise.plans import ads, estimates, journeys, logins, marketing, overview, predictions, profiles, quality, traffic, trending
from clickwise.session import new_run_dir, prepare
from clickwise.sources import csv_lines as csv
from clickwise.sources.access_log import malformed_access_lines, tag_access_log
from clickwise.sources.access_log import parse_access_log as _parse_access_log
from clickwise.sources.console import console_lines
from clickwise.sources.tables import read_table
from clickwise.sources.topics import topic_records


#: Where the shop is: its staff and customers live by this zone's clock.
SHOP_ZONE = "America/New_York"


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base, name)


def _requests(spark: SparkSession, base: str) -> DataFrame:
    return _parse_access_log(_table(spark, base, "access_log"))


def _output(spark: SparkSession, output: str | None, job: str) -> str:
    return (output or new_run_dir(spark, job)).rstrip("/")


def write_table(df: DataFrame, path: str, partition_by: Column | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path``, in one folder per value of ``partition_by``, and read it back."""
    if partition_by is None:
        df.write.parquet(path)
    else:
        df.withColumn("part", partition_by).write.partitionBy("part").parquet(path)
    return df.sparkSession.read.parquet(path).select(df.columns)


# What is trending.
def hot_items(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Top 3 items by page views in every 1 hour window sliding by 5 seconds, written as ``hot_items``."""
    ranked = trending.hot_items(_table(spark, base, "user_behavior"))
    return write_table(ranked, f"{_output(spark, output, 'hot_items')}/hot_items")


def item_view_counts(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Page views per item in every 1 hour window sliding by 5 seconds.

    The table ``item_view_runs`` holds them by day of the first window end, with one row for all neighbouring
    windows of an item that have the same count. They become a row each when the table is read.
    """
    runs = trending.item_view_runs(_table(spark, base, "user_behavior"))
    written = write_table(runs, f"{_output(spark, output, 'item_view_counts')}/item_view_runs", day_of("end_from"))
    return trending.expand_item_views(written)


def hot_categories(spark: SparkSession, base: str) -> DataFrame:
    """Top 3 categories by page views in every 1 hour window sliding by 5 seconds."""
    return trending.hot_categories(_table(spark, base, "user_behavior"))


def hot_items_per_category(spark: SparkSession, base: str) -> DataFrame:
    """Top 3 items per category in every clock hour."""
    return trending.hot_items_per_category(_table(spark, base, "user_behavior"))


def hot_items_report_text(spark: SparkSession, base: str) -> DataFrame:
    """Each hot-items window rendered as one text block."""
    return trending.hot_items_report(trending.hot_items(_table(spark, base, "user_behavior")))


def hot_urls(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Top 5 URLs in every 10 minute window sliding by 5 seconds, written as ``hot_urls``.

    The table ``line_counts`` beside it tells how many log lines were well formed and how many were not.
    """
    output = _output(spark, output, "hot_urls")
    lines = tag_access_log(_table(spark, base, "access_log"))
    write_table(lines.groupBy("well_formed").agg(F.count("*").alias("lines")), f"{output}/line_counts")
    return write_table(trending.hot_urls(_requests(spark, base)), f"{output}/hot_urls")


def url_view_counts(spark: SparkSession, base: str) -> DataFrame:
    """Requests per URL in every 10 minute window sliding by 5 seconds."""
    return trending.url_view_counts(_requests(spark, base))


def hot_urls_report_text(spark: SparkSession, base: str) -> DataFrame:
    """Each hot-URLs window rendered as one text block."""
    return trending.hot_urls_report(trending.hot_urls(_requests(spark, base)))


# How much traffic.
def hourly_page_views(spark: SparkSession, base: str) -> DataFrame:
    """Page views per clock hour."""
    return traffic.hourly_page_views(_table(spark, base, "user_behavior"))


def hourly_unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct page-view users per clock hour."""
    return traffic.hourly_unique_visitors(_table(spark, base, "user_behavior"))


def daily_unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Page views and exact distinct visitors per UTC day."""
    return traffic.daily_unique_visitors(_table(spark, base, "user_behavior"))


def sliding_unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct page-view users in every 1 hour window sliding by 5 minutes."""
    return traffic.sliding_unique_visitors(_table(spark, base, "user_behavior"))


def hourly_behavior_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events and users per behaviour value per clock hour."""
    return traffic.hourly_behavior_counts(_table(spark, base, "user_behavior"))


def hourly_unique_ips(spark: SparkSession, base: str) -> DataFrame:
    """Requests and distinct client IPs per clock hour."""
    return traffic.hourly_unique_ips(_requests(spark, base))


def hourly_mean_event_time(spark: SparkSession, base: str) -> DataFrame:
    """Mean event time per clock hour, truncated and exact."""
    return traffic.hourly_mean_event_time(_table(spark, base, "user_behavior"))


# Estimates.
def approx_hourly_unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct page-view users per clock hour."""
    return estimates.approx_hourly_unique_visitors(_table(spark, base, "user_behavior"))


def approx_daily_item_reach(spark: SparkSession, base: str) -> DataFrame:
    """Page views and estimated distinct viewers per item and UTC day."""
    return estimates.approx_daily_item_reach(_table(spark, base, "user_behavior"))


def approx_heavy_items_daily(spark: SparkSession, base: str) -> DataFrame:
    """Items with at least 1% of a day's page views, in bounded memory."""
    return estimates.approx_heavy_items_daily(_table(spark, base, "user_behavior"))


def approx_hourly_unique_ips(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct client IPs per clock hour."""
    return estimates.approx_hourly_unique_ips(_requests(spark, base))


# Which channel works.
def marketing_total(spark: SparkSession, base: str) -> DataFrame:
    """Marketing events other than uninstalls per 1 hour window sliding by 10 seconds."""
    return marketing.marketing_total(_table(spark, base, "marketing_events"))


def marketing_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Marketing events per channel and behaviour per 1 hour window sliding by 10 seconds."""
    return marketing.marketing_by_channel(_table(spark, base, "marketing_events"))


def window_bounds_as_text(spark: SparkSession, base: str) -> DataFrame:
    """Marketing-by-channel rows with window bounds as UTC timestamp text."""
    return marketing.with_text_bounds(marketing_by_channel(spark, base))


# Who is click-spamming.
def ad_click_status(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Every ad click tagged kept, warned or dropped under the daily cap, written as ``ad_click_status``."""
    tagged = ads.ad_click_status(_table(spark, base, "ad_click_log"))
    return write_table(tagged, f"{_output(spark, output, 'ad_click_status')}/ad_click_status")


def ad_click_warnings(spark: SparkSession, base: str) -> DataFrame:
    """One blacklist warning per user, ad and day over the cap."""
    return ads.ad_click_warnings(_table(spark, base, "ad_click_log"))


def ad_click_cap_no_reset(spark: SparkSession, base: str) -> DataFrame:
    """Blacklist warnings when the cap never resets."""
    return ads.ad_click_cap_no_reset(_table(spark, base, "ad_click_log"))


def ad_clicks_by_province(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Capped ad clicks per province in 1 hour windows sliding by 5 seconds.

    Writes the clicks under the cap as ``kept_clicks`` and the warnings about the others as ``warnings``.
    """
    output = _output(spark, output, "ad_clicks_by_province")
    clicks = _table(spark, base, "ad_click_log")
    kept = write_table(ads.kept_clicks(clicks), f"{output}/kept_clicks")
    write_table(ads.ad_click_warnings(clicks), f"{output}/warnings")
    return ads.kept_by_province(kept)


def hot_ads(spark: SparkSession, base: str) -> DataFrame:
    """Top 3 ads by capped clicks in 1 hour windows sliding by 5 seconds."""
    return ads.hot_ads(_table(spark, base, "ad_click_log"))


def ad_clicks_by_city_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Capped ad clicks and clicking users per province, city and hour."""
    return ads.ad_clicks_by_city_hourly(_table(spark, base, "ad_click_log"))


# Who is guessing passwords.
def login_fail_arrival_order(spark: SparkSession, base: str) -> DataFrame:
    """Consecutive failures under 2 seconds apart in arrival order."""
    return logins.login_fail_arrival_order(_table(spark, base, "login_log"))


def login_fail_event_order(spark: SparkSession, base: str) -> DataFrame:
    """Consecutive failures under 3 seconds apart in event order."""
    return logins.login_fail_event_order(_table(spark, base, "login_log"))


def login_fail_streaks(spark: SparkSession, base: str) -> DataFrame:
    """Three consecutive failures within 5 seconds in event order."""
    return logins.login_fail_streaks(_table(spark, base, "login_log"))


def login_failure_bursts(spark: SparkSession, base: str) -> DataFrame:
    """Bursts of at least 2 failures within 2 seconds with no success inside."""
    return logins.login_failure_bursts(_table(spark, base, "login_log"))


def hourly_login_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Attempts, failures, failing and warned users per clock hour."""
    return logins.hourly_login_outcomes(_table(spark, base, "login_log"))


def login_failures_by_ip(spark: SparkSession, base: str) -> DataFrame:
    """Failed logins and failed accounts per client IP and clock hour."""
    return logins.login_failures_by_ip(_table(spark, base, "login_log"))


# Data quality.
def behavior_late_rows(spark: SparkSession, base: str) -> DataFrame:
    """Behaviour rows that arrive behind the newest event time already seen."""
    return quality.behavior_late_rows(_table(spark, base, "user_behavior"))


def access_late_lines(spark: SparkSession, base: str) -> DataFrame:
    """Access log lines more than 61 seconds behind the newest time already seen."""
    return quality.access_late_lines(_requests(spark, base))


def failing_urls(spark: SparkSession, base: str) -> DataFrame:
    """URLs whose requests end in errors, per day."""
    return quality.failing_urls(_table(spark, base, "access_log"))


# Ingest.
def _parsed_lines(spark: SparkSession, base: str, layout: csv.Layout, output: str | None) -> DataFrame:
    output = _output(spark, output, f"{layout.kind}_lines")
    lines = csv.lines_of_kind(_table(spark, base, "csv_lines"), layout.kind)
    write_table(csv.malformed_lines(lines, layout), f"{output}/malformed")
    return write_table(csv.parse_lines(lines, layout), f"{output}/{layout.kind}")


def parse_behavior_lines(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Typed behaviour records from raw behaviour lines, written as ``behavior``; the other lines as ``malformed``."""
    return _parsed_lines(spark, base, csv.BEHAVIOR_LAYOUT, output)


def parse_ad_click_lines(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Typed ad click records from raw ad click lines, written as ``ad_click``; the other lines as ``malformed``."""
    return _parsed_lines(spark, base, csv.AD_CLICK_LAYOUT, output)


def parse_login_lines(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Typed login records from raw login lines, written as ``login``; the other lines as ``malformed``."""
    return _parsed_lines(spark, base, csv.LOGIN_LAYOUT, output)


def malformed_csv_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every raw CSV line that fails its file's layout."""
    return csv.malformed_csv_lines(_table(spark, base, "csv_lines"))


def parse_access_log(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Typed requests from raw access log lines, written as ``access``; the other lines as ``malformed``."""
    output = _output(spark, output, "access_lines")
    write_table(malformed_access_lines(_table(spark, base, "access_log")), f"{output}/malformed")
    return write_table(_requests(spark, base), f"{output}/access")


def publish_lines_to_topic(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Publish every raw behaviour line as a record of ``behavior_topic``, a folder that other jobs can read as a stream.

    ``sources.topics.publish_lines`` sends the same records to a Kafka topic.
    """
    records = topic_records(csv.lines_of_kind(_table(spark, base, "csv_lines"), "behavior"))
    return write_table(records, f"{_output(spark, output, 'publish_lines')}/behavior_topic")


def console_report_sink(spark: SparkSession, base: str) -> DataFrame:
    """The labelled console lines of the hot-items, hot-URLs, blacklist and login-warning outputs."""
    parts = [
        console_lines(hot_items_report_text(spark, base).select("report"), "hot items"),
        console_lines(hot_urls_report_text(spark, base).select("report"), "hot urls"),
        console_lines(ad_click_warnings(spark, base), "blacklist"),
        console_lines(login_fail_event_order(spark, base), "login warning"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# What users do next.
def session_paths(spark: SparkSession, base: str) -> DataFrame:
    """Page-view sessions of each user, split at gaps of 30 minutes."""
    return journeys.session_paths(_table(spark, base, "user_behavior"))


def next_item_views(spark: SparkSession, base: str) -> DataFrame:
    """The 3 items most often viewed directly after each item."""
    return journeys.next_item_views(_table(spark, base, "user_behavior"))


def visitor_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many users first seen on a day return on each later day."""
    return journeys.visitor_retention(_table(spark, base, "user_behavior"))


def hourly_item_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Viewers of each item per clock hour and the share who later buy it."""
    return journeys.hourly_item_conversion(_table(spark, base, "user_behavior"))


def purchase_ad_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Each purchase with the buyer's last ad click in the 24 hours before it."""
    return journeys.purchase_ad_attribution(_table(spark, base, "user_behavior"), _table(spark, base, "ad_click_log"))


def channel_install_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Users per channel and day of first click who download, install and uninstall."""
    return marketing.channel_install_funnel(_table(spark, base, "marketing_events"))


def guessed_logins(spark: SparkSession, base: str) -> DataFrame:
    """Successful logins that end a run of rapid failures from the same IP."""
    return logins.guessed_logins(_table(spark, base, "login_log"))


def guessed_login_impact(spark: SparkSession, base: str) -> DataFrame:
    """Activity and purchases on each account after a probably guessed login, until its next login."""
    return logins.guessed_login_impact(_table(spark, base, "login_log"), _table(spark, base, "user_behavior"))


def login_attack_groups(spark: SparkSession, base: str) -> DataFrame:
    """Accounts grouped by the client IPs that their failed logins share."""
    return logins.login_attack_groups(_table(spark, base, "login_log"))


# How did each hour go.
def local_hour_report(spark: SparkSession, base: str, zone: str = SHOP_ZONE, log_zone: str = UTC) -> DataFrame:
    """Key figures of all logs per clock hour in the shop's time zone."""
    names = ["user_behavior", "access_log", "marketing_events", "ad_click_log", "login_log"]
    return overview.local_hour_report(*(_table(spark, base, name) for name in names), zone=zone, log_zone=log_zone)


# Who are the users, and what will they do.
def user_profiles(spark: SparkSession, base: str) -> DataFrame:
    """One profile per user from the behaviour, ad click and login logs."""
    return profiles.user_profiles(*(_table(spark, base, name) for name in ("user_behavior", "ad_click_log", "login_log")))


def next_day_buyers(spark: SparkSession, base: str) -> DataFrame:
    """How likely each user is to buy something on the day after the log's last one."""
    return predictions.next_day_buyers(_table(spark, base, "user_behavior"))


def user_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """For each user, 10 items not viewed yet that users of the same taste view."""
    return predictions.user_recommendations(_table(spark, base, "user_behavior"))
