"""Hand-written start-up messages: ordering, midnight, zones, coercion and rejects."""

import pytest

from records import at, records
from tidemark.operators import activity as A
from tidemark.operators import documents as D
from tidemark.operators.startup import decode_startups, rejected_startups, valid_startups

# Offsets 0-3 arrive in one batch on 2024-01-01, offsets 4-10 in one on 2024-01-02.
VALUES = [
    '{"common":{"mid":"m1","uid":"u1","ar":"11","ch":"web","vc":"v1"},"ts":1704103200000}',
    '{"common":{"mid":"m1","uid":"u1","ar":"11","ch":"app","vc":"v1"},"ts":1704099600000}',
    '{"common":{"mid":"m2","uid":7},"ts":"1704106800000","extra":[1]}',
    '{"common":{"mid":"m1","uid":"u2"},"ts":1704110400000}',
    '{"common":{"mid":"m1"},"ts":1704153599999}',
    '{"common":{"mid":"m1"},"ts":1704153600000}',
    '{"common":"{\\"mid\\":\\"m3\\"}","ts":1704157200000}',
    '{"common":{},"ts":1704157200000}',
    '{"common":{"mid":"m4"}}',
    '{"ts":1704157200000}',
    '{bad',
]


@pytest.fixture(scope="module")
def log(spark):
    rows = []
    for i, v in enumerate(VALUES):
        ts = at("2024-01-01T23:59:50") if i < 4 else at("2024-01-02T00:00:10")
        rows.append((0, i, ts, v))
    return records(spark, rows)


def offsets(df):
    return sorted(r["offset"] for r in df.select("offset").collect())


def test_reject_reasons(log):
    got = {r["offset"]: r["reject_reason"] for r in rejected_startups(log).collect()}
    assert got == {7: "missing_mid", 8: "bad_ts", 9: "missing_common", 10: "bad_json"}


def test_every_message_is_valid_or_rejected_once(log):
    assert valid_startups(log).count() + rejected_startups(log).count() == len(VALUES)


def test_coercion_and_midnight(log):
    rows = {r["offset"]: r for r in valid_startups(log).collect()}
    assert rows[2]["uid"] == "7" and rows[2]["ts"] == 1704106800000
    assert (rows[4]["dt"], rows[4]["hr"]) == ("2024-01-01", "23")
    assert (rows[5]["dt"], rows[5]["hr"]) == ("2024-01-02", "00")
    assert rows[6]["mid"] == "m3" and rows[0]["mi"] == "00"


def test_first_per_day_in_arrival_order(log):
    assert offsets(A.first_seen(valid_startups(log, dedup=False))) == [0, 2, 5, 6]


def test_first_per_day_in_event_time_order(log):
    assert offsets(A.first_seen(valid_startups(log, dedup=False), order=A.EVENT_ORDER)) == [1, 2, 5, 6]


def test_first_per_day_in_a_plus_eight_zone(log):
    firsts = A.first_seen(valid_startups(log, dedup=False, tz="Asia/Shanghai"))
    assert offsets(firsts) == [0, 2, 4, 6]


def test_last_per_event_day_and_per_arrival_day(log):
    valid = valid_startups(log, dedup=False)
    by_event = {(r["dt"], r["mid"]): r["ts"] for r in D.upserted(valid, "dt").collect()}
    assert by_event[("2024-01-01", "m1")] == 1704153599999
    by_arrival = D.upserted(valid, "proc_date").collect()
    assert sorted(r["ts"] for r in by_arrival) == sorted([1704106800000, 1704110400000,
                                                          1704153600000, 1704157200000])


def test_counts_per_batch_and_day(log):
    counts = sorted((r["valid_rows"], r["first_seen_rows"]) for r in A.dedup_counts(valid_startups(log)).collect())
    assert counts == [(3, 2), (4, 2)]
    daily = dict(A.daily_active(valid_startups(log)).collect())
    assert daily == {"2024-01-01": 2, "2024-01-02": 2}


def test_copies_count_once(spark, log):
    doubled = log.unionByName(log)
    assert valid_startups(doubled).count() == 7
    assert rejected_startups(doubled).count() == 4


def test_out_of_range_and_fractional_times_are_rejected(spark):
    rows = [(0, 0, at("2024-01-01T00:00:00"), '{"common":{"mid":"a"},"ts":253402300800000}'),
            (0, 1, at("2024-01-01T00:00:00"), '{"common":{"mid":"a"},"ts":1.5}'),
            (0, 2, at("2024-01-01T00:00:00"), '{"common":{"mid":"a"},"ts":-5}'),
            (0, 3, at("2024-01-01T00:00:00"), '{"common":{"mid":"a"},"ts":"2024-01-01"}'),
            (0, 4, at("2024-01-01T00:00:00"), '[{"common":{"mid":"a"},"ts":1}]'),
            (0, 5, at("2024-01-01T00:00:00"), '{"common":{"mid":" A"},"ts":253402300799999}')]
    got = {r["offset"]: r["reject_reason"] for r in decode_startups(records(spark, rows)).collect()}
    assert got == {0: "bad_ts", 1: "bad_ts", 2: "bad_ts", 3: "bad_ts", 4: "bad_json", 5: None}


def test_non_text_device_fields_become_null(spark):
    rows = [(0, 0, at("2024-01-01T00:00:00"),
             '{"common":{"mid":"a","uid":true,"ar":{"x":1},"ch":[1],"vc":2.5},"ts":1}')]
    row = valid_startups(records(spark, rows)).first()
    assert (row["uid"], row["ar"], row["ch"], row["vc"]) == (None, None, None, "2.5")
