"""Every job with an exact answer equals its brute-force DuckDB SQL on the small and the odd tables."""

import pytest
from compare import duck, same_rows

from clickwise import jobs
from clickwise.plans import ads, journeys, logins, marketing, overview, profiles, quality, traffic, trending
from clickwise.sources import csv_lines

CASES = [
    (jobs.hot_items, trending.HOT_ITEMS_SQL),
    (jobs.item_view_counts, trending.ITEM_VIEW_COUNTS_SQL),
    (jobs.hot_categories, trending.HOT_CATEGORIES_SQL),
    (jobs.hot_items_per_category, trending.HOT_ITEMS_PER_CATEGORY_SQL),
    (jobs.hot_items_report_text, trending.HOT_ITEMS_REPORT_TEXT_SQL),
    (jobs.hot_urls, trending.HOT_URLS_SQL),
    (jobs.url_view_counts, trending.URL_VIEW_COUNTS_SQL),
    (jobs.hot_urls_report_text, trending.HOT_URLS_REPORT_TEXT_SQL),
    (jobs.parse_access_log, trending.PARSED_REQUESTS_SQL),
    (jobs.hourly_page_views, traffic.HOURLY_PAGE_VIEWS_SQL),
    (jobs.hourly_unique_visitors, traffic.HOURLY_UNIQUE_VISITORS_SQL),
    (jobs.daily_unique_visitors, traffic.DAILY_UNIQUE_VISITORS_SQL),
    (jobs.sliding_unique_visitors, traffic.SLIDING_UNIQUE_VISITORS_SQL),
    (jobs.hourly_behavior_counts, traffic.HOURLY_BEHAVIOR_COUNTS_SQL),
    (jobs.hourly_unique_ips, traffic.HOURLY_UNIQUE_IPS_SQL),
    (jobs.hourly_mean_event_time, traffic.HOURLY_MEAN_EVENT_TIME_SQL),
    (jobs.marketing_total, marketing.MARKETING_TOTAL_SQL),
    (jobs.marketing_by_channel, marketing.MARKETING_BY_CHANNEL_SQL),
    (jobs.window_bounds_as_text, marketing.WINDOW_BOUNDS_AS_TEXT_SQL),
    (jobs.ad_click_status, ads.AD_CLICK_STATUS_SQL),
    (jobs.ad_click_warnings, ads.AD_CLICK_WARNINGS_SQL),
    (jobs.ad_click_cap_no_reset, ads.AD_CLICK_CAP_NO_RESET_SQL),
    (jobs.ad_clicks_by_province, ads.AD_CLICKS_BY_PROVINCE_SQL),
    (jobs.hot_ads, ads.HOT_ADS_SQL),
    (jobs.ad_clicks_by_city_hourly, ads.AD_CLICKS_BY_CITY_HOURLY_SQL),
    (jobs.login_fail_arrival_order, logins.LOGIN_FAIL_ARRIVAL_ORDER_SQL),
    (jobs.login_fail_event_order, logins.LOGIN_FAIL_EVENT_ORDER_SQL),
    (jobs.login_fail_streaks, logins.LOGIN_FAIL_STREAKS_SQL),
    (jobs.hourly_login_outcomes, logins.HOURLY_LOGIN_OUTCOMES_SQL),
    (jobs.login_failures_by_ip, logins.LOGIN_FAILURES_BY_IP_SQL),
    (jobs.behavior_late_rows, quality.BEHAVIOR_LATE_ROWS_SQL),
    (jobs.access_late_lines, quality.ACCESS_LATE_LINES_SQL),
    (jobs.parse_behavior_lines, csv_lines.PARSE_BEHAVIOR_LINES_SQL),
    (jobs.parse_ad_click_lines, csv_lines.PARSE_AD_CLICK_LINES_SQL),
    (jobs.parse_login_lines, csv_lines.PARSE_LOGIN_LINES_SQL),
    (jobs.malformed_csv_lines, csv_lines.MALFORMED_CSV_LINES_SQL),
    (jobs.publish_lines_to_topic, csv_lines.PUBLISH_LINES_TO_TOPIC_SQL),
    (jobs.session_paths, journeys.SESSION_PATHS_SQL),
    (jobs.next_item_views, journeys.NEXT_ITEM_VIEWS_SQL),
    (jobs.visitor_retention, journeys.VISITOR_RETENTION_SQL),
    (jobs.hourly_item_conversion, journeys.HOURLY_ITEM_CONVERSION_SQL),
    (jobs.purchase_ad_attribution, journeys.PURCHASE_AD_ATTRIBUTION_SQL),
    (jobs.channel_install_funnel, marketing.CHANNEL_INSTALL_FUNNEL_SQL),
    (jobs.guessed_logins, logins.GUESSED_LOGINS_SQL),
    (jobs.login_attack_groups, logins.LOGIN_ATTACK_GROUPS_SQL),
    (jobs.guessed_login_impact, logins.GUESSED_LOGIN_IMPACT_SQL),
    (jobs.failing_urls, quality.FAILING_URLS_SQL),
    (jobs.local_hour_report, overview.LOCAL_HOUR_REPORT_SQL),
    (jobs.user_profiles, profiles.USER_PROFILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_small_tables(spark, data_dir, job, sql):
    base = f"{data_dir}/sf0.001"
    ok, msg = same_rows(job(spark, base), duck(base, sql))
    assert ok, msg


ODD = [
    (jobs.hot_items_per_category, trending.HOT_ITEMS_PER_CATEGORY_SQL),
    (jobs.hourly_behavior_counts, traffic.HOURLY_BEHAVIOR_COUNTS_SQL),
    (jobs.marketing_total, marketing.MARKETING_TOTAL_SQL),
    (jobs.ad_click_status, ads.AD_CLICK_STATUS_SQL),
    (jobs.ad_click_warnings, ads.AD_CLICK_WARNINGS_SQL),
    (jobs.ad_clicks_by_city_hourly, ads.AD_CLICKS_BY_CITY_HOURLY_SQL),
    (jobs.login_fail_arrival_order, logins.LOGIN_FAIL_ARRIVAL_ORDER_SQL),
    (jobs.login_fail_event_order, logins.LOGIN_FAIL_EVENT_ORDER_SQL),
    (jobs.login_fail_streaks, logins.LOGIN_FAIL_STREAKS_SQL),
    (jobs.behavior_late_rows, quality.BEHAVIOR_LATE_ROWS_SQL),
    (jobs.malformed_csv_lines, csv_lines.MALFORMED_CSV_LINES_SQL),
    (jobs.session_paths, journeys.SESSION_PATHS_SQL),
    (jobs.next_item_views, journeys.NEXT_ITEM_VIEWS_SQL),
    (jobs.visitor_retention, journeys.VISITOR_RETENTION_SQL),
    (jobs.hourly_item_conversion, journeys.HOURLY_ITEM_CONVERSION_SQL),
    (jobs.purchase_ad_attribution, journeys.PURCHASE_AD_ATTRIBUTION_SQL),
    (jobs.channel_install_funnel, marketing.CHANNEL_INSTALL_FUNNEL_SQL),
    (jobs.guessed_logins, logins.GUESSED_LOGINS_SQL),
    (jobs.login_attack_groups, logins.LOGIN_ATTACK_GROUPS_SQL),
    (jobs.local_hour_report, overview.LOCAL_HOUR_REPORT_SQL),
    (jobs.user_profiles, profiles.USER_PROFILES_SQL),
    (jobs.guessed_login_impact, logins.GUESSED_LOGIN_IMPACT_SQL),
    (jobs.failing_urls, quality.FAILING_URLS_SQL),
]


@pytest.mark.parametrize("job,sql", ODD, ids=[job.__name__ for job, _ in ODD])
def test_odd_tables(spark, data_dir, job, sql):
    """Tables with nulls, repeated rows and repeated keys."""
    base = f"{data_dir}/odd"
    ok, msg = same_rows(job(spark, base), duck(base, sql))
    assert ok, msg
