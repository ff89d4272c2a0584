"""Approximate counts within their error bounds; clusters against a union-find."""

import os

import pytest

from compare import duckdb_rows
from tidemark.operators.graph import components
from tidemark.plans import activity_jobs as jobs
from tidemark.plans.activity_sql import VALID_STARTUPS_CTE

SCALES = ["sf0.01", "odd"]


def _exact(sql, tables):
    return duckdb_rows("WITH " + VALID_STARTUPS_CTE + sql, tables)[1]


@pytest.mark.parametrize("scale", SCALES)
def test_daily_estimate_within_five_percent(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    exact = dict(_exact("SELECT dt, count(DISTINCT mid) FROM valid GROUP BY dt", tables))
    got = dict(jobs.dau_approx_count(spark, tables).collect())
    assert got.keys() == exact.keys()
    for dt, n in exact.items():
        assert abs(got[dt] - n) <= 0.05 * n, (dt, got[dt], n)


@pytest.mark.parametrize("scale", SCALES)
def test_rolling_30_day_estimate_within_five_percent(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    exact = dict(_exact("""
        SELECT d.dt, count(DISTINCT p.mid) FROM (SELECT DISTINCT dt FROM valid) d
        JOIN (SELECT DISTINCT dt, mid FROM valid) p
          ON CAST(p.dt AS DATE) BETWEEN CAST(d.dt AS DATE) - 29 AND CAST(d.dt AS DATE)
        GROUP BY d.dt""", tables))
    got = dict(jobs.mau_rolling_approx(spark, tables).collect())
    assert got.keys() == exact.keys()
    for dt, n in exact.items():
        assert abs(got[dt] - n) <= 0.05 * n, (dt, got[dt], n)


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_devices_meet_the_bounds(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    counts = dict(_exact("SELECT mid, count(*) FROM valid GROUP BY mid", tables))
    total = sum(counts.values())
    got = dict(jobs.heavy_devices_approx(spark, tables).collect())
    for mid, n in counts.items():
        if n > 0.01 * total:
            assert mid in got
        if n < 0.005 * total:
            assert mid not in got
    for mid, est in got.items():
        assert abs(est - counts[mid]) <= 0.005 * total


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


@pytest.mark.parametrize("scale", SCALES)
def test_device_clusters_match_union_find(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    pairs = _exact("SELECT DISTINCT mid, uid FROM valid WHERE uid IS NOT NULL", tables)
    roots = _union_find([("0" + m, "1" + u) for m, u in pairs])
    members = {}
    for node, root in roots.items():
        if node.startswith("0"):
            members.setdefault(root, []).append(node[1:])
    want = {}
    for mids in members.values():
        smallest = min(mids, key=lambda s: s.encode())
        for m in mids:
            want[m] = (smallest, len(mids))
    got = {r[0]: (r[1], r[2]) for r in jobs.device_user_components(spark, tables).collect()}
    assert got == want


def test_components_of_a_long_chain(spark):
    # A path graph needs many label-propagation steps; star rounds finish in few.
    n = 200
    edges = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(n)]
                                  + [("x1", "x2")], "a string, b string")
    got = dict(components(edges).collect())
    assert all(got[f"n{i:04d}"] == "n0000" for i in range(n + 1))
    assert got["x1"] == "x1" and got["x2"] == "x1"


def test_clusters_keep_whole_long_device_ids(spark):
    from pyspark.sql import functions as F

    from tidemark.operators.activity import device_clusters
    long_mid = "d" * ((1 << 20) + 5)
    valid = spark.createDataFrame([(long_mid, "u1"), ("m2", "u1"), ("m3", None)], "mid string, uid string")
    got = {r["n"]: (r["c"], r["component_devices"]) for r in device_clusters(valid).select(
        F.length("mid").alias("n"), F.length("component").alias("c"), "component_devices").collect()}
    assert got == {len(long_mid): (len(long_mid), 2), 2: (len(long_mid), 2)}
