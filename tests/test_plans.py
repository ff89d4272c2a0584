"""Executed plans: each log decoded once per query and no Python UDFs."""

import contextlib
import io
import os

import pytest

from tidemark.plans import activity_jobs, cdc_jobs, index_jobs, order_jobs

SINGLE_PASS = [
    activity_jobs.startup_decode, activity_jobs.dau_first_seen, activity_jobs.dau_dedup_counts,
    activity_jobs.dau_daily_count, activity_jobs.dau_daily_by_channel, activity_jobs.version_adoption,
    activity_jobs.top_devices_daily, activity_jobs.wau_rolling, activity_jobs.device_longest_streak,
    activity_jobs.dau_retention, activity_jobs.mau_rolling_approx, activity_jobs.heavy_devices_approx,
    activity_jobs.dau_mau_stickiness, activity_jobs.new_vs_returning_daily,
    index_jobs.new_devices_daily, index_jobs.dau_index_merge, index_jobs.dau_seen_union,
    cdc_jobs.cdc_topic_counts, cdc_jobs.cdc_table_type_counts, cdc_jobs.cdc_hot_rows,
]

# Order jobs decode the envelope, then the order fields inside it: two fences in a row.
TWO_STEP = [order_jobs.order_gmv_province_day, order_jobs.order_decode, order_jobs.first_order_daily]


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue().split("Initial Plan")[0]


@pytest.mark.parametrize("job,fences", [(j, 1) for j in SINGLE_PASS] + [(j, 2) for j in TWO_STEP],
                         ids=[j.__name__ for j in SINGLE_PASS + TWO_STEP])
def test_log_is_decoded_once(spark, job, fences):
    plan = _final_plan(job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")))
    assert plan.count("inline(") <= fences, plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
