"""Change-capture delay percentiles against exact ranks."""

import math
import os

import pytest

from compare import duckdb_rows
from tidemark.plans import cdc_jobs
from tidemark.plans.cdc_sql import ENVELOPES_CTE


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_percentiles_are_close_in_rank(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    _, rows = duckdb_rows("WITH " + ENVELOPES_CTE + """
        SELECT topic, proc_date, list(epoch_us(ts_arrival) // 1000 - change_ts * 1000 ORDER BY 1)
        FROM (SELECT r.*, m."timestamp" AS ts_arrival FROM routed r JOIN msgs m USING ("partition", "offset")
              WHERE change_ts IS NOT NULL)
        GROUP BY ALL""", tables)
    exact = {(t, d): sorted(v) for t, d, v in rows}
    got = {(r["topic"], r["proc_date"]): r for r in cdc_jobs.change_capture_lag(spark, tables).collect()}
    assert got.keys() == exact.keys()
    for key, values in exact.items():
        n = len(values)
        row = got[key]
        assert row["messages"] == n and row["max_lag_ms"] == values[-1]
        for q, col in ((0.5, "p50_lag_ms"), (0.99, "p99_lag_ms")):
            target = max(1, math.ceil(q * n))
            slack = math.ceil(0.01 * n)
            window = values[max(0, target - 1 - slack):target + slack]
            assert row[col] in window, (key, q, row[col])
