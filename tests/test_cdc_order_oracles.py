"""Change-router and order jobs against DuckDB statements of the same results."""

import os

import pytest

from compare import assert_same
from tidemark.plans import cdc_jobs, order_jobs
from tidemark.plans import cdc_sql as sql

CASES = [
    (cdc_jobs.cdc_route, sql.ROUTED_MESSAGES_SQL, ["value"]),
    (cdc_jobs.cdc_route_keyed, sql.ROUTED_MESSAGES_WITH_KEY_SQL, ["value"]),
    (cdc_jobs.cdc_rejects, sql.UNROUTABLE_ENVELOPES_SQL, []),
    (cdc_jobs.cdc_topic_counts, sql.ROUTED_PER_TOPIC_AND_DAY_SQL, []),
    (cdc_jobs.cdc_table_type_counts, sql.CHANGES_PER_TABLE_TYPE_DAY_SQL, []),
    (cdc_jobs.cdc_current_state, sql.CURRENT_ROW_IMAGES_SQL, ["value"]),
    (cdc_jobs.cdc_hot_rows, sql.MOST_CHANGED_ROWS_SQL, []),
    (order_jobs.order_decode, sql.DECODED_ORDERS_SQL, []),
    (order_jobs.order_first_flag, sql.FIRST_ORDER_FLAGS_SQL, []),
    (order_jobs.order_province_enrich, sql.ORDER_PROVINCES_SQL, []),
    (order_jobs.order_user_enrich, sql.ORDER_BUYERS_SQL, []),
    (order_jobs.order_wide_build, sql.WIDE_ORDERS_SQL, []),
    (order_jobs.order_gmv_province_day, sql.GMV_PER_DAY_AND_PROVINCE_SQL, []),
    (order_jobs.first_order_daily, sql.FIRST_ORDERS_PER_DAY_SQL, []),
    (order_jobs.order_age_gender_day, sql.ORDERS_BY_AGE_AND_GENDER_SQL, []),
    (order_jobs.province_order_top, sql.TOP_PROVINCES_PER_DAY_SQL, []),
    (order_jobs.user_age_distribution, sql.USERS_BY_AGE_AND_GENDER_SQL, []),
    (order_jobs.order_status_daily, sql.CURRENT_ORDERS_PER_DAY_AND_STATUS_SQL, []),
]


@pytest.mark.parametrize("job,statement,json_cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_statement(spark, job, statement, json_cols, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, tables), statement, tables, json_columns=json_cols)
