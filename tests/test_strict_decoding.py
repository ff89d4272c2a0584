"""Malformed values, folder tables and hot buyers; all messages here are made up."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import assert_same, data_dir
from tidemark.functions import jsonval as J
from tidemark.operators.orders import first_order_flags
from tidemark.plans import activity_jobs, activity_sql, cdc_jobs, stream_jobs
from tidemark.sources.archive import read_archive


def test_text_behind_an_object_is_rejected(spark):
    good = ['{"a":1}', ' {"a":1} ', '{"a":"}, \\"end\\""}', "{}"]
    bad = ['{"a":1} trailing', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1},"end"', '{"a":1},"end"]', '{"a":1},"end"],"end"]', '{"a":01e5}', '{1e5:2}', '{"a":1', "[1]", "", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select(J.parse_object(F.col("t")).isNotNull().alias("ok")).collect()
    assert [r.ok for r in rows] == [True] * len(good) + [False] * len(bad)


def test_digits_and_large_numbers(spark):
    row = spark.createDataFrame([('{"a":"12\\n","b":"12","c":1e20,"d":1.5}',)], "t string").select(J.parse_object(F.col("t")).alias("o"))
    value = row.select(J.integer_or_digits(J.member(F.col("o"), "a")).alias("a"), J.integer_or_digits(J.member(F.col("o"), "b")).alias("b"),
                       J.scalar_text(J.member(F.col("o"), "c")).alias("c"), J.scalar_text(J.member(F.col("o"), "d")).alias("d")).first()
    assert tuple(value) == (None, 12, "100000000000000000000", "1.5")


def test_an_impossible_date_never_makes_a_first_order(spark):
    rows = [(1, 7, "0000-00-00 00:00:00"), (2, 7, "2026-05-03 10:00:00"), (3, 7, "2026-05-02 10:00:00"), (4, None, "2026-05-01 10:00:00"),
            (5, 8, None), (6, 8, "soon"), (None, 8, "2026-05-01 10:00:00")]
    found = first_order_flags(spark.createDataFrame(rows, "id long, user_id long, create_time string")).collect()
    assert {r.id: r.if_first_order for r in found} == {1: "0", 2: "0", 3: "1", 4: None, 5: "1", 6: "0", None: None}


def test_a_stream_reads_a_table_of_several_files(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/startup_log.parquet").repartition(3).write.parquet(f"{tmp_path}/startup_log.parquet")
    expected = {tuple(r) for r in activity_jobs.dau_daily_count(spark, sf001).collect()}
    assert expected and {tuple(r) for r in stream_jobs.stream_dau_daily_count(spark, str(tmp_path)).collect()} == expected


def test_numbers_keep_every_digit(spark):
    numbers = {"1e-15": "0.000000000000001", "1.2345678e-7": "0.00000012345678", "-1.50E+3": "-1500", "1" * 42: "1" * 42, "-0.0e9": "0",
               "0." + "0" * 50 + "120": "0." + "0" * 50 + "12", "2.50": "2.5", "1e99999999999": "1e99999999999"}
    rows = spark.createDataFrame([(n, f'{{"b":[{n}],"a":{n},"c":" {n}, \\"1e5"}}') for n in numbers], "n string, t string")
    obj = rows.select("n", "t", J.parse_object(F.col("t")).alias("o"))
    for r in obj.select("n", "t", J.scalar_text(J.member(F.col("o"), "a")).alias("a"), J.json_text(F.col("o")).alias("j")).collect():
        assert r.a == numbers[r.n]
        assert json.loads(r.j, parse_float=Decimal, parse_int=Decimal) == json.loads(r.t, parse_float=Decimal, parse_int=Decimal)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_routed_rows_keep_every_digit(spark, scale):
    exact = lambda text: json.loads(text, parse_float=Decimal, parse_int=Decimal)
    sent = {(r.partition, r.offset): r.value for r in read_archive(spark, data_dir(scale), "db_changes").collect()}
    routed = cdc_jobs.cdc_route(spark, data_dir(scale)).where("value IS NOT NULL").collect()
    assert routed and all(exact(r.value) == exact(sent[r.partition, r.offset])["data"] for r in routed)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", [(stream_jobs.stream_late_drop, activity_sql.LATE_STARTUPS_PER_DAY_SQL),
                                           (stream_jobs.stream_dau_watermark_dedup, activity_sql.FIRST_DOCUMENTS_IN_TIME_SQL)])
def test_one_large_batch_drops_late_rows(spark, job, statement, scale):
    found = job(spark, data_dir(scale))
    assert_same(found, statement, data_dir(scale))
    assert found.count()
