"""Order attribution, as-of joins and row schemas; hand-written messages are made up."""

import random

import pytest
from pyspark.sql import functions as F

from compare import assert_same, data_dir
from records import at, records
from tidemark.operators import cdc as C
from tidemark.operators.asof import latest_before
from tidemark.plans import activity_sql, cdc_jobs, cdc_sql, order_jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", [
    (order_jobs.order_channel_attribution, activity_sql.ORDERS_WITH_LAST_START_SQL),
    (cdc_jobs.cdc_payload_schema, cdc_sql.MEMBER_TYPES_SQL)], ids=lambda v: getattr(v, "__name__", ""))
def test_matches_statement(spark, job, statement, scale):
    assert_same(job(spark, data_dir(scale)), statement, data_dir(scale))


def test_latest_before_with_one_busy_key(spark):
    """One key holds most rows, so its events fill several parts of the sorted table."""
    rng = random.Random(5)
    key = lambda: rng.choice([1, 1, 1, 1, 2, 3, None])
    rows = [(i, key(), rng.choice([None, rng.randrange(300)])) for i in range(400)] + [(400, 9, 5), (400, 9, 5)]
    events = [(key(), rng.randrange(100, 300), n) for n in range(300)]
    found = latest_before(spark.createDataFrame(rows, "id int, k int, at int"), spark.createDataFrame(events, "k int, at int, n int"), "k", "at", ["n"], "e")
    got = sorted((r.id, r.e and (r.e["at"], r.e["n"])) for r in found.collect())
    before = lambda k, t: max(((a, n) for e, a, n in events if k is not None and t is not None and e == k and a <= t), default=None)
    assert got == sorted(((i, before(k, t)) for i, k, t in rows), key=lambda r: r[0])


def test_latest_before_works_events_out_once(spark):
    worked_out = spark.sparkContext.accumulator(0)

    def counted(text):
        worked_out.add(1)
        return text

    events = spark.range(100).select((F.col("id") % 3).alias("k"), F.col("id").alias("at"), F.udf(counted, "string")(F.col("id").cast("string")).alias("n"))
    rows = spark.range(10).select((F.col("id") % 3).alias("k"), (F.col("id") * 7).alias("at"))
    assert latest_before(rows, events, "k", "at", ["n"], "e").count() == 10
    assert worked_out.value == 100


def test_json_types_of_members(spark):
    data = '{"a":5,"b":5.00,"c":1e3,"d":123456789012345678901234567890123456789012345,"e":"5","f":null,"g":{},"h":[1],"i":true,"A b":1,"r":1,"r":"x","s":1E50}'
    log = records(spark, [(0, 1, at("2026-05-01 00:00:00"), '{"table":"t","data":%s}' % data), (0, 2, at("2026-05-01 00:00:01"), '{"table":"t","data":{}}')])
    found = {r.member: r.json_type for r in C.payload_schema(log.union(log)).where("messages = 1").collect()}
    assert found == {"a": "integer", "b": "decimal", "c": "decimal", "d": "integer", "e": "string", "f": "null", "g": "object", "h": "array",
                     "i": "boolean", "A b": "integer", "r": "string", "s": "decimal"}
