"""Row histories, order items, payments, order life cycles, releases and conversion; hand-written messages are made up."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import assert_same, data_dir
from records import at, records
from tidemark.operators import cdc as C
from tidemark.operators.history import row_history
from tidemark.operators.ranks import value_at_share
from tidemark.plans import activity_jobs, activity_sql, cdc_jobs, cdc_sql, order_jobs
from tidemark.sources.archive import read_archive


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", [
    (order_jobs.order_item_wide_build, cdc_sql.WIDE_ORDER_ITEMS_SQL), (order_jobs.order_payment_reconcile, cdc_sql.PAYMENT_ISSUES_SQL),
    (order_jobs.order_lifecycle_build, cdc_sql.ORDER_LIFECYCLES_SQL), (activity_jobs.release_health_daily, activity_sql.RELEASE_HEALTH_SQL),
    (activity_jobs.active_buyer_conversion, activity_sql.BUYERS_AMONG_ACTIVE_USERS_SQL)], ids=lambda v: getattr(v, "__name__", ""))
def test_matches_statement(spark, job, statement, scale):
    assert_same(job(spark, data_dir(scale)), statement, data_dir(scale))


def expected_history(changes) -> set[tuple]:
    """Versions from plain Python; images compare as parsed JSON with exact numbers."""
    rows, out = {}, set()
    for r in sorted(changes, key=lambda r: (r.batch_id, r.offset, r.partition)):
        versions = rows.setdefault((r.route, r.id), [])
        is_open = versions and versions[-1][2] is None
        image = json.loads(r.value, parse_float=Decimal, parse_int=Decimal)
        if r.change_type == "delete" or not is_open or versions[-1][0] != image:
            if is_open:
                versions[-1][2] = r.timestamp
            if r.change_type != "delete":
                versions.append([image, r.timestamp, None])
    for (topic, i), versions in rows.items():
        out |= {(topic, i, n, _text(image), since, until) for n, (image, since, until) in enumerate(versions, 1)}
    return out


def _text(image) -> str:
    return json.dumps(image, sort_keys=True, default=lambda d: format(d.normalize(), "f"))


def _history(df) -> set[tuple]:
    return {(r.topic, r.id, r.version, _text(json.loads(r.value, parse_float=Decimal, parse_int=Decimal)), r.valid_from, r.valid_to) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_row_history(spark, scale):
    log = read_archive(spark, data_dir(scale), "db_changes")
    found = cdc_jobs.cdc_row_history(spark, data_dir(scale))
    assert _history(found) == expected_history(C.keyed_changes(log).distinct().collect())
    still_open = {(r.topic, r.id, r.value) for r in found.where("valid_to IS NULL").collect()}
    assert still_open == {tuple(r) for r in C.current_state(log).collect()}


def test_history_of_a_row_that_fills_many_parts(spark):
    def change(i, row, data, kind="update"):
        return 0, i, at(f"2026-05-03T10:{i // 60 % 60:02}:{i % 60:02}"), json.dumps({"table": "t", "type": kind, "data": {"id": row, **data}})

    rows = [change(i, 7, {"n": i // 3 % 2 + 10**41}, "delete" if i % 50 == 49 else "update") for i in range(900)]
    rows += [change(i, i % 5, {"a": None} if i % 2 else {}) for i in range(900, 960)]
    log = records(spark, rows, topic="db_binlog").repartition(8)
    found = row_history(log)
    assert _history(found) == expected_history(C.keyed_changes(log).collect()) and found.where("id = 7").count() > 250


def test_each_payment_issue(spark):
    orders = [(1, "1002", 10.0), (2, "1002", 10.0), (3, "1001", 10.0), (4, "1002", 10.0), (5, "1004", None), (6, "1001", 5.0), (7, "1002", 0.3), (8, "1005", 1.005)]
    payments = [(1, 10.004), (3, 10.0), (4, 9.0), (5, 1.0), (9, 3.0), (None, 1.0), (None, None), (7, 0.1), (7, 0.2), (8, 1.01)]
    found = order_jobs.reconcile(spark.createDataFrame(orders, "id long, order_status string, final_total_amount double"),
                                 spark.createDataFrame(payments, "order_id long, total_amount double")).collect()
    assert {r.order_id: (r.payments, r.issue) for r in found} == {
        1: (1, None), 2: (0, "missing_payment"), 3: (1, "unexpected_payment"), 4: (1, "amount_differs"), 5: (1, "amount_differs"),
        6: (0, None), 7: (2, None), 8: (1, None), 9: (1, "unknown_order"), None: (2, "unknown_order")}


def test_value_at_rank(spark):
    values = {"a": list(range(100)), "b": [5], None: [-3, -(2**40), 2**62, 2**45 + 1, 2**45], "none": [None]}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v long")
    for percent in (1, 50, 95, 100):
        expected = {k: sorted(vs)[-(-len(vs) * percent // 100) - 1] for k, vs in values.items() if vs != [None]}
        assert {r.k: r.v for r in value_at_share(rows, ["k"], "v", percent).collect()} == expected
    assert value_at_share(rows.where(F.lit(False)), ["k"], "v", 50).count() == 0
