"""Replayed writes change nothing; results do not depend on partitioning."""

import json
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from records import at, records
from tidemark.operators import activity as A
from tidemark.operators import documents as D
from tidemark.operators.offsets import offset_gaps
from tidemark.operators.startup import decode_startups, rejected_startups, valid_startups
from tidemark.sinks import index as I
from tidemark.sinks.tap import tap

DEVICES = ["m1", "m2", "M1", " m1", ""]
# Made-up start-up messages: well-formed ones with small variations plus broken ones.
message = st.one_of(
    st.builds(lambda mid, uid, ts, as_text: json.dumps(
        {"common": json.dumps({"mid": mid, "uid": uid}) if as_text else {"mid": mid, "uid": uid},
         "ts": str(ts) if uid == 3 else ts}),
        st.sampled_from(DEVICES), st.one_of(st.none(), st.integers(0, 5), st.text("ab", max_size=2)),
        st.integers(1_704_000_000_000, 1_704_400_000_000), st.booleans()),
    st.sampled_from(['{"common":{"mid":"m1"}}', '{"ts":1}', "{bad", "", "[1]", '{"common":null,"ts":5}']))


def _log(spark, values, copies):
    rows = [(i % 3, i, at("2024-01-01T00:00:00"), v) for i, v in enumerate(values)]
    rows += rows[:copies]
    return records(spark, rows)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(message, min_size=1, max_size=30), copies=st.integers(0, 5))
def test_valid_plus_rejected_is_every_message(spark, values, copies):
    log = _log(spark, values, copies)
    assert valid_startups(log).count() + rejected_startups(log).count() == len(values)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(message, min_size=1, max_size=30))
def test_first_seen_does_not_depend_on_partitioning(spark, values):
    log = _log(spark, values, 0)
    one = sorted(A.first_seen(valid_startups(log.coalesce(1), dedup=False)).collect())
    many = sorted(A.first_seen(valid_startups(log.repartition(7), dedup=False)).collect())
    assert one == many


def _valid_sample(spark):
    values = ['{"common":{"mid":"a"},"ts":1704100000000}', '{"common":{"mid":"a"},"ts":1704200000000}',
              '{"common":{"mid":"b","uid":2},"ts":1704100000000}']
    return valid_startups(_log(spark, values, 0))


def test_replaying_an_index_batch_changes_nothing(spark):
    path = tempfile.mkdtemp(prefix="tidemark-index-") + "/index"
    docs = D.upserted(_valid_sample(spark), "dt")
    I.write_batch(docs, path, 0)
    first = sorted(I.read_index(spark, path).collect())
    I.write_batch(docs, path, 0)
    assert sorted(I.read_index(spark, path).collect()) == first


def test_later_batch_replaces_whole_documents(spark):
    path = tempfile.mkdtemp(prefix="tidemark-index-") + "/index"
    docs = D.upserted(_valid_sample(spark), "dt")
    I.write_batch(docs, path, 0)
    newer = docs.where(F.col("doc_id") == "b").withColumn("uid", F.lit(None).cast("string"))
    I.write_batch(newer, path, 1)
    got = {r["doc_id"]: r["uid"] for r in I.read_index(spark, path).where(F.col("dt") == "2024-01-01").collect()}
    assert got == {"a": None, "b": None}


def test_backfill_twice_gives_the_same_index(spark):
    valid = _valid_sample(spark)
    firsts = A.first_seen(valid)
    existing = D.as_documents(valid, "dt").where(F.col("mid") == "a")
    once = D.backfill(existing, firsts, "2024-01-01", "2024-01-01")
    twice = D.backfill(once, firsts, "2024-01-01", "2024-01-01")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_merge_twice_gives_the_same_index(spark):
    valid = _valid_sample(spark)
    new = D.upserted(valid, "dt")
    existing = D.as_documents(valid, "dt")
    once = D.merge(existing, new)
    assert sorted(D.merge(once, new).collect()) == sorted(once.collect())


def test_tap_counts_rows_without_changing_them(spark):
    decoded = decode_startups(_log(spark, ['{"common":{"mid":"a"},"ts":1}', "{bad"], 0))
    tapped, seen = tap(decoded, "decoded", F.col("reject_reason").isNotNull())
    assert sorted(tapped.collect()) == sorted(decoded.collect())
    assert seen.get == {"rows": 2, "flagged": 1}


def test_compaction_keeps_the_current_documents(spark):
    root = tempfile.mkdtemp(prefix="tidemark-index-")
    docs = D.upserted(_valid_sample(spark), "dt")
    I.write_batch(docs, root + "/index", 0)
    I.write_batch(docs.where(F.col("doc_id") == "a").withColumn("vc", F.lit("v9")), root + "/index", 1)
    current = sorted(I.read_index(spark, root + "/index").collect())
    assert sorted(I.compact(spark, root + "/index", root + "/compacted").collect()) == current


# Made-up change envelopes: routable ones, ones without a usable table, broken text.
envelope = st.one_of(
    st.builds(lambda table, data: json.dumps({"table": table, "data": data}),
              st.one_of(st.sampled_from(["order_info", "User_Info ", ""]), st.none(), st.integers(0, 3)),
              st.one_of(st.none(), st.dictionaries(st.sampled_from(["id", "x"]), st.integers(-5, 5)))),
    st.sampled_from(["{bad", "", "[]", '"text"', '{"data":{}}']))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(envelope, min_size=1, max_size=25), copies=st.integers(0, 4))
def test_routed_plus_rejected_is_every_envelope(spark, values, copies):
    from tidemark.operators import cdc as C
    rows = [(i % 2, i, at("2024-01-01T00:00:00"), v) for i, v in enumerate(values)]
    log = records(spark, rows + rows[:copies], topic="db_binlog")
    routed = {(r[0], r[1]) for r in C.routed(log).select("partition", "offset").collect()}
    rejected = {(r[0], r[1]) for r in C.rejected(log).select("partition", "offset").collect()}
    assert not routed & rejected and len(routed | rejected) == len(values)


def _brute_force_gaps(rows):
    gaps = []
    for key in {(t, p) for t, p, _ in rows}:
        offsets = sorted({o for t, p, o in rows if (t, p) == key})
        gaps += [(*key, a + 1, b) for a, b in zip(offsets, offsets[1:]) if b > a + 1]
    return sorted(gaps)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(st.sampled_from(["t1", "t2"]), st.integers(0, 2), st.integers(0, 40)),
                     min_size=1, max_size=60))
def test_offset_gaps_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint")
    got = sorted(tuple(r) for r in offset_gaps(df.repartition(3)).collect())
    assert got == _brute_force_gaps(rows)
