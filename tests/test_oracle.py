"""Each query with reference SQL returns exactly what DuckDB computes over the same tables."""

import os

import pytest

from feedlens.plans import alerts, dashboards, experiments, feed_reports, ingest, product_reports, streams
from tests.conftest import data_root, duck_rows, rows_of

CASES = {
    "user_metrics": (experiments.user_metrics, experiments.USER_METRICS_SQL),
    "pooled_ctr": (experiments.pooled_ctr, experiments.POOLED_CTR_SQL),
    "smoothed_ctr": (experiments.smoothed_ctr, experiments.SMOOTHED_CTR_SQL),
    "feed_day_kpis": (feed_reports.feed_day_kpis, feed_reports.FEED_DAY_KPIS_SQL),
    "feed_daily_kpis": (feed_reports.feed_daily_kpis, feed_reports.FEED_DAILY_KPIS_SQL),
    "post_metrics": (feed_reports.post_metrics, feed_reports.POST_METRICS_SQL),
    "feed_user_daily": (feed_reports.feed_user_daily, feed_reports.FEED_USER_DAILY_SQL),
    "top_posts": (feed_reports.top_posts, feed_reports.TOP_POSTS_SQL),
    "feed_trend": (feed_reports.feed_trend, feed_reports.FEED_TREND_SQL),
    "feed_slots": (feed_reports.feed_slots, feed_reports.FEED_SLOTS_SQL),
    "feed_scan": (ingest.feed_scan, ingest.FEED_SCAN_SQL),
    "message_scan": (ingest.message_scan, ingest.MESSAGE_SCAN_SQL),
    "dashboard_feed": (dashboards.dashboard_feed, dashboards.DASHBOARD_FEED_SQL),
    "dashboard_overlap": (dashboards.dashboard_overlap, dashboards.DASHBOARD_OVERLAP_SQL),
    "dashboard_today": (dashboards.dashboard_today, dashboards.DASHBOARD_TODAY_SQL),
    "dashboard_messenger": (dashboards.dashboard_messenger, dashboards.DASHBOARD_MESSENGER_SQL),
    "dashboard_feed_weekly": (dashboards.dashboard_feed_weekly, dashboards.DASHBOARD_FEED_WEEKLY_SQL),
    "messages_sent_daily": (product_reports.messages_sent_daily, product_reports.MESSAGES_SENT_DAILY_SQL),
    "messages_received_daily": (product_reports.messages_received_daily, product_reports.MESSAGES_RECEIVED_DAILY_SQL),
    "messenger_user_daily": (product_reports.messenger_user_daily, product_reports.MESSENGER_USER_DAILY_SQL),
    "messenger_user_daily_by_user": (product_reports.messenger_user_daily_by_user, product_reports.MESSENGER_USER_DAILY_BY_USER_SQL),
    "product_user_daily": (product_reports.product_user_daily, product_reports.PRODUCT_USER_DAILY_SQL),
    "messenger_slots": (alerts.messenger_slots, alerts.MESSENGER_SLOTS_SQL),
    "product_slots": (alerts.product_slots, alerts.PRODUCT_SLOTS_SQL),
    "stream_slots": (streams.stream_slots, streams.STREAM_SLOTS_SQL),
    "product_slots_outer": (alerts.product_slots_outer, alerts.PRODUCT_SLOTS_OUTER_SQL),
    "slot_deviation": (alerts.slot_deviation, alerts.SLOT_DEVIATION_SQL),
    "messenger_user_slots": (alerts.messenger_user_slots, alerts.MESSENGER_USER_SLOTS_SQL),
    "product_user_daily_any": (product_reports.product_user_daily_any, product_reports.PRODUCT_USER_DAILY_ANY_SQL),
    "product_day_kpis": (product_reports.product_day_kpis, product_reports.PRODUCT_DAY_KPIS_SQL),
    "product_daily_kpis": (product_reports.product_daily_kpis, product_reports.PRODUCT_DAILY_KPIS_SQL),
    "product_daily_report": (product_reports.product_daily_report, product_reports.PRODUCT_DAILY_KPIS_SQL),
    "top_users": (product_reports.top_users, product_reports.TOP_USERS_SQL),
    "product_trend": (product_reports.product_trend, product_reports.PRODUCT_TREND_SQL),
    "ctr_describe": (experiments.ctr_describe, experiments.CTR_DESCRIBE_SQL),
    "linearized_likes": (experiments.linearized_likes, experiments.LINEARIZED_LIKES_SQL),
    "feed_report_backfill": (feed_reports.feed_report_backfill, feed_reports.FEED_REPORT_BACKFILL_SQL),
    "messenger_slots_by_user": (alerts.messenger_slots_by_user, alerts.MESSENGER_SLOTS_BY_USER_SQL),
    "retention_cohorts": (dashboards.retention_cohorts, dashboards.RETENTION_COHORTS_SQL),
    "service_sessions": (dashboards.service_sessions, dashboards.SERVICE_SESSIONS_SQL),
    "report_restatement": (product_reports.report_restatement, product_reports.REPORT_RESTATEMENT_SQL),
    "alert_breakdown": (alerts.alert_breakdown, alerts.ALERT_BREAKDOWN_SQL),
    "message_replies": (dashboards.message_replies, dashboards.MESSAGE_REPLIES_SQL),
    "user_history": (dashboards.user_history, dashboards.USER_HISTORY_SQL),
    "user_day_store_merge": (feed_reports.user_day_store_merge, feed_reports.USER_DAY_STORE_MERGE_SQL),
}

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    job, sql = CASES[name]
    df = job(spark, data_dir)
    cols, expected = duck_rows(data_dir, sql)
    assert df.columns == cols
    assert rows_of(df) == expected
