"""Index and offset jobs against DuckDB statements of the same results."""

import os

import pytest

from compare import assert_same
from tidemark.plans import index_jobs, index_sql, offset_jobs, offset_sql

CASES = [
    (index_jobs.upsert_by_event_date, index_sql.LAST_DOCUMENT_PER_EVENT_DAY_SQL),
    (index_jobs.upsert_by_processing_date, index_sql.LAST_DOCUMENT_PER_ARRIVAL_DAY_SQL),
    (index_jobs.dau_index_merge, index_sql.MERGED_INDEX_SQL),
    (index_jobs.dau_backfill_range, index_sql.BACKFILLED_INDEX_SQL),
    (index_jobs.dau_seen_union, index_sql.SEEN_WITH_HISTORY_SQL),
    (index_jobs.new_devices_daily, index_sql.NEW_DEVICES_WITH_HISTORY_SQL),
    (index_jobs.index_write_counts, index_sql.DOCUMENTS_SUBMITTED_SQL),
    (index_jobs.index_date_mismatch, index_sql.LATE_FILED_DOCUMENTS_SQL),
    (offset_jobs.offset_ranges, offset_sql.BATCH_OFFSET_RANGES_SQL),
    (offset_jobs.offset_latest, offset_sql.LATEST_POSITIONS_SQL),
    (offset_jobs.replay_from_offsets, offset_sql.REPLAY_FROM_SAVED_SQL),
    (offset_jobs.consumer_lag, offset_sql.CONSUMER_LAG_SQL),
    (offset_jobs.offset_gap_audit, offset_sql.OFFSET_GAPS_SQL),
    (offset_jobs.offset_commit_audit, offset_sql.COMMIT_ISSUES_SQL),
    (offset_jobs.record_redelivery_audit, offset_sql.REDELIVERED_ROWS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_statement(spark, job, statement, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, tables), statement, tables)
