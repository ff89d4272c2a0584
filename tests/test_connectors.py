"""Connector options and shapes that can be checked without a live cluster."""

from records import at, records
from tidemark.operators import cdc as C
from tidemark.sinks.topics import _kafka_rows
from tidemark.sources.archive import kafka_options


def test_kafka_subscription_options():
    opts = kafka_options("broker:9092", "app_startup", "dau_group")
    assert opts["subscribe"] == "app_startup" and opts["kafka.group.id"] == "dau_group"
    assert opts["startingOffsets"] == "latest"


def test_routed_rows_have_the_kafka_sink_shape(spark):
    log = records(spark, [(2, 7, at("2024-01-01T00:00:00"), '{"table":"t","data":{"id":9}}')], "db_binlog")
    row = _kafka_rows(C.routed(log, keyed=True)).first()
    assert (row["topic"], row["key"], row["value"]) == ("ODS_T", "9", '{"id":9}')
    assert {h["key"]: bytes(h["value"]).decode() for h in row["headers"]} == {
        "source_partition": "2", "source_offset": "7"}
