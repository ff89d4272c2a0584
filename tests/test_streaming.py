"""Streaming jobs: stream equals batch, restarts, replays and watermarks."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from records import at, stage_batches
from tidemark.operators import activity as A
from tidemark.operators import cdc as C
from tidemark.operators import documents as D
from tidemark.operators.startup import rejected_startups, valid_startups
from tidemark.sources.archive import read_archive, stream_archive
from tidemark.streaming.cdc import ChangeRouterJob
from tidemark.streaming.dau import DailyActiveJob
from tidemark.streaming.monitors import DailyCountJob, LateDropJob, RejectsJob, WatermarkDedupJob


def _scratch():
    return tempfile.mkdtemp(prefix="tidemark-stream-")


def _split(rows, parts):
    """Split archive rows into ``parts`` batches, each in offset order per partition."""
    rows = sorted(rows, key=lambda r: (r[1], r[0]))
    size = -(-len(rows) // parts)
    return [rows[i:i + size] for i in range(0, len(rows), size)]


@pytest.fixture(scope="module")
def odd_startups(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    log = read_archive(spark, tables, "startup_log")
    rows = [(r["partition"], r["offset"], r["timestamp"], r["value"]) for r in
            log.select("partition", "offset", F.to_utc_timestamp("timestamp", "UTC").alias("timestamp"),
                       "value").collect()]
    rows = [(p, o, ts.replace(tzinfo=at("2024-01-01T00:00:00").tzinfo), v) for p, o, ts, v in rows]
    return log, rows


def _keyed(df, cols=("index_name", "doc_id")):
    return {tuple(r[c] for c in cols): r.asDict() for r in df.collect()}


def _single_partition_keys(valid, key_expr):
    per_key = valid.groupBy(key_expr.alias("k")).agg(F.count_distinct("partition").alias("n"))
    return {r["k"] for r in per_key.where("n = 1").collect()}


@pytest.mark.parametrize("mode,date_col", [("first_seen", "dt"), ("by_arrival", "proc_date"),
                                           ("by_event", "dt")])
def test_daily_active_stream_equals_batch(spark, odd_startups, mode, date_col):
    log, rows = odd_startups
    root = _scratch()
    stage_batches(f"{root}/in", _split(rows, 4))
    job = DailyActiveJob(f"{root}/out", mode)
    job.run(stream_archive(spark, f"{root}/in", max_files_per_trigger=1))
    got = _keyed(job.documents(spark))
    valid = valid_startups(log, dedup=False)
    want = _keyed(D.first_documents(valid) if mode == "first_seen" else D.upserted(valid, date_col))
    assert got.keys() == want.keys()
    single = _single_partition_keys(valid, F.concat(F.lit("dau_info_"), F.col(date_col), F.lit("|"), F.col("mid")))
    for key, doc in want.items():
        if "|".join(key) in single:
            assert got[key] == doc
    assert {(r["partition"], r["offset"]) for r in job.rejects(spark).collect()} == \
        {(r["partition"], r["offset"]) for r in rejected_startups(log).collect()}
    positions = spark.read.parquet(job.positions_path)
    assert positions.select("batch_id").distinct().count() == 4


@pytest.mark.parametrize("mode", ["first_seen", "by_arrival", "by_event"])
def test_daily_active_stream_does_not_hold_whole_messages(odd_startups, monkeypatch, mode):
    log, _ = odd_startups
    held, persist = [], type(log).persist
    monkeypatch.setattr(type(log), "persist", lambda df, *level: held.append(df.columns) or persist(df, *level))
    DailyActiveJob(_scratch(), mode).process(log, 0)
    assert not [columns for columns in held if "value" in columns]


def test_first_seen_stream_survives_stop_and_failure(spark, odd_startups):
    log, rows = odd_startups
    root = _scratch()
    batches = _split(rows, 5)
    stage_batches(f"{root}/in", batches[:2])
    job = DailyActiveJob(f"{root}/out", "first_seen")
    job.run(stream_archive(spark, f"{root}/in", max_files_per_trigger=1))
    stage_batches(f"{root}/in", batches, first_mtime=1_700_000_000)

    calls = {"n": 0}
    real = job.process

    def failing(batch, batch_id):
        real(batch, batch_id)
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("injected failure after the batch's writes")

    with pytest.raises(Exception):
        from tidemark.streaming.runner import run_available
        run_available(stream_archive(spark, f"{root}/in", max_files_per_trigger=1), failing, job.checkpoint)
    job.run(stream_archive(spark, f"{root}/in", max_files_per_trigger=1))
    got = _keyed(job.documents(spark))
    want = _keyed(D.first_documents(valid_startups(log, dedup=False)))
    assert got.keys() == want.keys()


def test_router_stream_equals_batch(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    log = read_archive(spark, tables, "db_changes")
    rows = [(r["partition"], r["offset"], r["timestamp"].replace(tzinfo=at("2024-01-01T00:00:00").tzinfo), r["value"])
            for r in log.select("partition", "offset", "timestamp", "value").collect()]
    root = _scratch()
    stage_batches(f"{root}/in", _split(rows, 3), topic="db_binlog")
    job = ChangeRouterJob(f"{root}/out")
    job.run(stream_archive(spark, f"{root}/in", max_files_per_trigger=1))
    got = {(r[0], r[1]): (r[2], r[3]) for r in job.messages(spark).collect()}
    want = {(r[0], r[1]): (r[2], r[3]) for r in C.routed(log).collect()}
    assert got == want
    assert job.rejects(spark).count() == C.rejected(log).count()


def test_rejects_and_daily_counts_stream(spark, odd_startups):
    log, rows = odd_startups
    root = _scratch()
    stage_batches(f"{root}/in", _split(rows, 3))
    rejects = RejectsJob(f"{root}/rejects")
    rejects.run(stream_archive(spark, f"{root}/in", max_files_per_trigger=1))
    assert sorted(rejects.rejects(spark).collect()) == sorted(rejected_startups(log).collect())
    counts = DailyCountJob(f"{root}/counts")
    counts.run(stream_archive(spark, f"{root}/in", max_files_per_trigger=1))
    assert dict(counts.counts(spark).collect()) == dict(A.daily_active(valid_startups(log)).collect())


def _start(mid, when):
    ms = int(at(when).timestamp() * 1000)
    return f'{{"common":{{"mid":"{mid}"}},"ts":{ms}}}'


# Six batches in January 2024 (device, event time); batch 5 brings two rows
# more than 24 hours behind the watermark and one new device.
WATERMARK_BATCHES = [
    [("a", "2024-01-01T10:00:00")],
    [("a", "2024-01-01T09:00:00"), ("b", "2024-01-01T23:00:00")],
    [("a", "2024-01-02T00:30:00")],
    [("c", "2024-01-06T12:00:00")],
    [("d", "2024-01-06T13:00:00")],
    [("a", "2024-01-01T11:00:00"), ("z", "2024-01-01T12:00:00"), ("e", "2024-01-06T14:00:00")],
]


def _watermark_input(root):
    batches, offset = [], 0
    for i, rows in enumerate(WATERMARK_BATCHES):
        batch = []
        for mid, when in rows:
            batch.append((0, offset, at(f"2024-01-0{min(i + 1, 9)}T00:00:00"), _start(mid, when)))
            offset += 1
        batches.append(batch)
    stage_batches(f"{root}/in", batches)


def test_watermark_dedup_drops_late_rows_and_evicts_days(spark):
    root = _scratch()
    _watermark_input(root)
    job = WatermarkDedupJob(f"{root}/out")
    job.run(stream_archive(spark, f"{root}/in", max_files_per_trigger=1))
    got = {(r["dt"], r["mid"]) for r in job.documents(spark).collect()}
    assert got == {("2024-01-01", "a"), ("2024-01-01", "b"), ("2024-01-02", "a"),
                   ("2024-01-06", "c"), ("2024-01-06", "d"), ("2024-01-06", "e")}


def test_late_drop_counts_rows_behind_the_watermark(spark):
    root = _scratch()
    _watermark_input(root)
    job = LateDropJob(f"{root}/out")
    job.run(stream_archive(spark, f"{root}/in", max_files_per_trigger=1))
    assert dict((r["dt"], r["late_rows"]) for r in job.drops(spark).collect()) == {"2024-01-01": 2}


def test_order_stream_flags_one_first_order_per_buyer(spark):
    from tidemark.plans import order_jobs
    from tidemark.sources.archive import read_table
    from tidemark.streaming.orders import OrderWideJob

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    log = read_archive(spark, tables, "db_changes")
    rows = [(r["partition"], r["offset"], r["timestamp"].replace(tzinfo=at("2024-01-01T00:00:00").tzinfo), r["value"])
            for r in log.select("partition", "offset", "timestamp", "value").collect()]
    root = _scratch()
    stage_batches(f"{root}/in", _split(rows, 3), topic="db_binlog")
    job = OrderWideJob(f"{root}/out", read_table(spark, tables, "base_province"),
                       read_table(spark, tables, "user_info"))
    job.run(stream_archive(spark, f"{root}/in", max_files_per_trigger=1))
    wide = job.wide(spark)
    batch = order_jobs.order_wide_build(spark, tables)
    assert sorted(wide.select("partition", "offset").collect()) == sorted(batch.select("partition", "offset").collect())
    firsts = wide.where(F.col("if_first_order") == "1").groupBy("user_id").agg(F.count_distinct("id").alias("n"))
    assert firsts.where("n > 1").count() == 0
    buyers = wide.where(F.col("user_id").isNotNull() & F.col("id").isNotNull()).select("user_id").distinct().count()
    assert firsts.count() == buyers


def test_daily_count_state_survives_a_restart(spark, odd_startups):
    log, rows = odd_startups
    root = _scratch()
    batches = _split(rows, 4)
    stage_batches(f"{root}/in", batches[:2])
    job = DailyCountJob(f"{root}/counts")
    job.run(stream_archive(spark, f"{root}/in", max_files_per_trigger=1))
    before = dict(job.counts(spark).collect())
    stage_batches(f"{root}/in", batches)
    job.run(stream_archive(spark, f"{root}/in", max_files_per_trigger=1))
    after = dict(job.counts(spark).collect())
    assert after == dict(A.daily_active(valid_startups(log)).collect())
    assert all(after[dt] >= n for dt, n in before.items())


# Batches of (device, event time); None stands for a message that fails validation.
RESTART_BATCHES = [
    [("a", "2024-01-03T00:00:00")],
    [None],
    [("b", "2024-01-01T12:00:00"), ("c", "2024-01-05T00:00:00")],
    [("d", "2024-01-03T12:00:00"), ("e", "2024-01-04T06:00:00")],
]


def _brute_force_late(batches, delay_ms=86_400_000):
    """Rows per event date behind the largest event time of earlier batches minus the delay."""
    late, seen = {}, []
    for rows in batches:
        times = [int(at(when).timestamp() * 1000) for _, when in filter(None, rows)]
        for ms in times:
            if seen and ms < max(seen) - delay_ms:
                day = str(at(_iso_utc(ms)).date())
                late[day] = late.get(day, 0) + 1
        seen += times
    return late


def _iso_utc(ms):
    return datetime.datetime.fromtimestamp(ms / 1000, datetime.timezone.utc).replace(tzinfo=None).isoformat()


def test_late_drop_keeps_its_clock_across_a_restart_and_empty_batches(spark):
    root = _scratch()
    offset = 0
    staged = []
    for rows in RESTART_BATCHES:
        batch = []
        for row in rows:
            value = "{bad" if row is None else _start(*row)
            batch.append((0, offset, at("2024-01-06T00:00:00"), value))
            offset += 1
        staged.append(batch)
    stage_batches(f"{root}/in", staged[:2])
    LateDropJob(f"{root}/out").run(stream_archive(spark, f"{root}/in", max_files_per_trigger=1))
    stage_batches(f"{root}/in2", staged[2:], first_mtime=1_800_000_000)
    for name in sorted(os.listdir(f"{root}/in2")):
        os.link(f"{root}/in2/{name}", f"{root}/in/later-{name}")
    job = LateDropJob(f"{root}/out")
    job.run(stream_archive(spark, f"{root}/in", max_files_per_trigger=1))
    got = {r["dt"]: r["late_rows"] for r in job.drops(spark).collect()}
    assert got == _brute_force_late(RESTART_BATCHES) == {"2024-01-01": 1, "2024-01-03": 1}
