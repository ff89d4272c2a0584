"""Runs that stop and go on; all messages here are made up."""

import json

import pytest

from compare import data_dir
from records import at, records, stage_batches
from tidemark.operators import cdc as C
from tidemark.operators import offsets as O
from tidemark.operators.startup import rejected_startups, valid_startups
from tidemark.plans import resume_jobs
from tidemark.sinks.lasting import LastingTable
from tidemark.sources.archive import read_archive, read_table, starting_offsets, stream_archive
from tidemark.streaming.cdc import ChangeRouterJob


def _tuples(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_index_gets_new_devices_once(spark, scale, tmp_path):
    tables = data_dir(scale)
    found = _tuples(resume_jobs.dau_resume_run(spark, tables, root=str(tmp_path)))
    held = {(r.index_name, r.doc_id): tuple(r) for r in read_table(spark, tables, "dau_index").collect()}
    log = read_archive(spark, tables, "startup_log")
    unread = O.unread(log, O.saved_positions(read_table(spark, tables, "offset_commits"), "app_startup", "dau_group"))
    expected = dict(held)
    for r in sorted(valid_startups(unread).collect(), key=lambda r: (r.batch_id, r.offset, r.partition)):
        expected.setdefault((f"dau_info_{r.dt}", r.mid), (f"dau_info_{r.dt}", r.mid, r.mid, r.uid, r.ar, r.ch, r.vc, r.dt, r.hr, r.mi, r.ts))
    assert found == sorted(expected.values(), key=str) and len(found) > len(held)
    rejects = spark.read.parquet(f"{tmp_path}/quarantine").select("partition", "offset").distinct().count()
    assert rejects == rejected_startups(unread).count()
    assert _tuples(resume_jobs.dau_resume_run(spark, tables, root=str(tmp_path))) == found


def _start(i, mid, day="2026-05-03"):
    return 0, i, at(f"{day}T10:00:00"), json.dumps({"ts": int(at(f"{day}T09:00:00").timestamp() * 1000), "common": {"mid": mid, "vc": str(i)}})


def test_a_stop_before_the_commit_loses_nothing(spark, tmp_path, monkeypatch):
    index = lambda: LastingTable(spark, f"{tmp_path}/index", resume_jobs.DOCUMENT_SCHEMA, "index_name")
    add = lambda rows: resume_jobs.add_new_devices(index(), records(spark, rows), f"{tmp_path}/quarantine")
    add([_start(0, "a"), _start(1, "b")])
    rows = [_start(i, m) for i, m in enumerate(["a", "b", "a", "c"])] + [(1, 7, at("2026-05-03T11:00:00"), "not json")]

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(O, "positions_after", stop)
        with pytest.raises(RuntimeError):
            add(rows)
    assert index().version == 1 and _tuples(index().positions()) == [(0, 2)]
    for _ in range(2):
        add(rows)
        assert sorted((r.doc_id, r.vc) for r in index().rows().collect()) == [("a", "0"), ("b", "1"), ("c", "3")]
        assert _tuples(index().positions()) == [(0, 4), (1, 8)]
    assert len(index()._commit.folders) == 2  # the last run had nothing to add


def test_many_runs_are_gathered_in_one_folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tidemark.sinks.lasting.MOST_FOLDERS", 2)
    table = LastingTable(spark, str(tmp_path), spark.createDataFrame([], "day string, n int").schema, "day")
    nowhere = spark.createDataFrame([], "partition int, until_offset bigint")
    for i in range(4):
        table.append(spark.createDataFrame([(f"d{i % 2}", i)], "day string, n int"), nowhere)
    assert _tuples(table.rows()) == [("d0", 0), ("d0", 2), ("d1", 1), ("d1", 3)] and len(table._commit.folders) == 2
    assert _tuples(table.rows(["d1"])) == [("d1", 1), ("d1", 3)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_router_publishes_what_was_not_read_yet(spark, scale):
    tables = data_dir(scale)
    positions = {r.partition: r.until_offset for r in
                 O.saved_positions(read_table(spark, tables, "offset_commits"), "db_binlog", "db_router_group").collect()}
    every = _tuples(C.routed(read_archive(spark, tables, "db_changes")))
    expected = [r for r in every if r[1] >= positions.get(r[0], 0)]
    assert _tuples(resume_jobs.router_resume_run(spark, tables)) == expected and 0 < len(expected) < len(every)


def test_router_repeats_nothing_after_a_stop(spark, tmp_path):
    change = lambda i: (0, i, at("2026-05-03T10:00:00"), json.dumps({"table": "t", "data": {"id": i}}) if i % 5 else "broken")
    stage_batches(f"{tmp_path}/in", [[change(i) for i in range(b, b + 4)] for b in (0, 4, 8)], topic="db_binlog")
    saved = spark.createDataFrame([(0, 3)], "partition int, until_offset bigint")
    stream = lambda: O.unread(stream_archive(spark, f"{tmp_path}/in", 1), saved)
    sent = []

    def send(routed):
        if len(sent) == 1:
            sent.append(None)
            raise RuntimeError("broker gone")
        sent.append([r.offset for r in routed.collect()])

    with pytest.raises(Exception, match="broker gone"):
        ChangeRouterJob(f"{tmp_path}/out", publish=send).run(stream())
    ChangeRouterJob(f"{tmp_path}/out", publish=send).run(stream())
    assert [sorted(s) for s in sent if s is not None] == [[3], [4, 6, 7], [8, 9, 11]]
    query = ChangeRouterJob(f"{tmp_path}/again").run(stream(), interval="1 second")
    query.processAllAvailable()
    query.stop()
    job = ChangeRouterJob(f"{tmp_path}/again")
    assert sorted(r.offset for r in job.messages(spark).collect()) == [3, 4, 6, 7, 8, 9, 11]
    assert sorted(r.offset for r in job.rejects(spark).collect()) == [5, 10]


def test_positions_for_a_broker(spark):
    saved = spark.createDataFrame([(1, 40)], "partition int, until_offset bigint")
    assert json.loads(starting_offsets(saved, "changes", 3)) == {"changes": {"0": -2, "1": 40, "2": -2}}
