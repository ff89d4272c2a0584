"""Hand-written change envelopes: routing, rejects and exact decimals."""

import json
from decimal import Decimal

from records import at, records
from tidemark.operators import cdc as C

ENVELOPES = [
    '{"table":"order_info","type":"insert","data":{"id":1,"amount":12345678901234567890.123456789}}',
    '{"table":"Order_Info","type":"delete","data":{"id":1}}',
    '{"table":"user_info","data":{"id":2,"name":null}}',
    '{"table":"user_info","data":{}}',
    '{"table":"user_info"}',
    '{"data":{"id":3}}',
    '{"table":"order_info ","data":{"id":"4"}}',
    '{"table":5,"data":{"id":5}}',
    'not json',
]


def _log(spark):
    return records(spark, [(0, i, at("2024-01-01T00:00:00"), v) for i, v in enumerate(ENVELOPES)],
                   topic="db_binlog")


def test_routes_and_keeps_every_digit(spark):
    got = {r["offset"]: (r["topic"], r["key"], r["value"]) for r in C.routed(_log(spark), keyed=True).collect()}
    assert got[0][0] == "ODS_ORDER_INFO" and got[0][1] == "1"
    assert json.loads(got[0][2], parse_float=Decimal) == {
        "amount": Decimal("12345678901234567890.123456789"), "id": 1}
    assert got[1] == ("ODS_ORDER_INFO", "1", '{"id":1}')
    assert json.loads(got[2][2]) == {"id": 2, "name": None}
    assert got[3][2] == "{}" and got[4] == ("ODS_USER_INFO", None, None)
    assert got[6][0] == "ODS_ORDER_INFO " and got[6][1] == "4"


def test_rejects(spark):
    got = {r["offset"]: r["reject_reason"] for r in C.rejected(_log(spark)).collect()}
    assert got == {5: "missing_table", 7: "missing_table", 8: "bad_json"}


def test_current_state_applies_deletes(spark):
    got = {(r["topic"], r["id"]): r["value"] for r in C.current_state(_log(spark)).collect()}
    assert ("ODS_ORDER_INFO", 1) not in got
    assert got[("ODS_USER_INFO", 2)] == '{"id":2,"name":null}'
    assert got[("ODS_ORDER_INFO ", 4)] == '{"id":"4"}'
