"""Start-up-log jobs against DuckDB statements of the same results."""

import pytest

from compare import assert_same
from tidemark.plans import activity_jobs as jobs
from tidemark.plans import activity_sql as sql

CASES = [
    (jobs.startup_decode, sql.STARTUP_ROWS_SQL),
    (jobs.startup_rejects, sql.STARTUP_REJECTS_SQL),
    (jobs.startup_reject_summary, sql.REJECTS_PER_DAY_AND_REASON_SQL),
    (jobs.startup_duplicate_messages, sql.RESENT_PAYLOADS_SQL),
    (jobs.dau_first_seen, sql.FIRST_SEEN_ROWS_SQL),
    (jobs.dau_first_seen_event_time, sql.FIRST_SEEN_BY_EVENT_TIME_SQL),
    (jobs.dau_first_seen_zone, sql.FIRST_SEEN_SHANGHAI_SQL),
    (jobs.dau_seen_set, sql.SEEN_DEVICE_DAYS_SQL),
    (jobs.dau_new_in_batch, sql.NEW_KEYS_PER_BATCH_SQL),
    (jobs.dau_dedup_counts, sql.DEDUP_COUNTS_SQL),
    (jobs.dau_daily_count, sql.DAILY_ACTIVE_DEVICES_SQL),
    (jobs.dau_daily_by_channel, sql.DAILY_DEVICES_BY_CHANNEL_SQL),
    (jobs.dau_daily_by_area, sql.DAILY_DEVICES_BY_AREA_SQL),
    (jobs.dau_daily_by_version, sql.DAILY_DEVICES_BY_VERSION_SQL),
    (jobs.dau_hourly_new, sql.NEW_DEVICES_PER_HOUR_SQL),
    (jobs.hourly_active_devices, sql.HOURLY_ACTIVE_DEVICES_SQL),
    (jobs.version_adoption, sql.VERSION_SHARE_SQL),
    (jobs.top_devices_daily, sql.TOP_DEVICES_PER_DAY_SQL),
    (jobs.late_arrival_profile, sql.LATENESS_BANDS_SQL),
    (jobs.wau_rolling, sql.ACTIVE_DEVICES_7D_SQL),
    (jobs.device_active_days, sql.DEVICE_ACTIVE_DAYS_SQL),
    (jobs.device_longest_streak, sql.LONGEST_STREAK_SQL),
    (jobs.device_user_links, sql.DEVICE_USER_LINKS_SQL),
    (jobs.dau_retention, sql.RETENTION_SQL),
    (jobs.province_daily_active, sql.DAILY_DEVICES_BY_PROVINCE_SQL),
    (jobs.dau_mau_stickiness, sql.ACTIVE_30D_SHARE_SQL),
    (jobs.new_vs_returning_daily, sql.NEW_AND_RETURNING_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_statement(spark, job, statement, scale):
    import os
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, tables), statement, tables)
