"""Streaming jobs run over an archived topic table.

Each job replays the table as a file stream, processes everything available
(micro-batches of any size, in file order), and returns the table it wrote.
Checkpoints and outputs live in a fresh folder under the shared checkpoint
folder, so every call is a new consumer starting from the beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.config import prepare_session, run_dir
from tidemark.sources.archive import read_table, stream_table
from tidemark.streaming.cdc import ChangeRouterJob
from tidemark.streaming.dau import DailyActiveJob
from tidemark.streaming.monitors import (DailyCountJob, LateDropJob, OffsetAuditJob, RejectsJob,
                                         WatermarkDedupJob)
from tidemark.streaming.orders import OrderWideJob


def _startups(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return stream_table(spark, tables_dir, "startup_log")


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return stream_table(spark, tables_dir, "db_changes")


def _daily_active(spark, tables_dir, mode) -> DataFrame:
    job = DailyActiveJob(run_dir(spark, f"dau_stream_{mode}"), mode)
    job.run(_startups(spark, tables_dir))
    return job.documents(spark)


def dau_stream_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _daily_active(spark, tables_dir, "first_seen")


def dau_stream_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _daily_active(spark, tables_dir, "by_arrival")


def dau_stream_event_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _daily_active(spark, tables_dir, "by_event")


def cdc_router_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = ChangeRouterJob(run_dir(spark, "cdc_router_stream"))
    job.run(_changes(spark, tables_dir))
    return job.messages(spark)


def stream_startup_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = RejectsJob(run_dir(spark, "stream_startup_rejects"))
    job.run(_startups(spark, tables_dir))
    return job.rejects(spark)


def stream_dau_daily_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = DailyCountJob(run_dir(spark, "stream_dau_daily_count"))
    job.run(_startups(spark, tables_dir))
    return job.counts(spark)


def stream_dau_watermark_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = WatermarkDedupJob(run_dir(spark, "stream_dau_watermark_dedup"))
    job.run(_startups(spark, tables_dir))
    return job.documents(spark)


def stream_late_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = LateDropJob(run_dir(spark, "stream_late_drop"))
    job.run(_startups(spark, tables_dir))
    return job.drops(spark)


def stream_offset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = OffsetAuditJob(run_dir(spark, "stream_offset_audit"))
    job.run(_startups(spark, tables_dir).unionByName(_changes(spark, tables_dir)))
    return job.ranges(spark)


def stream_order_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    provinces = read_table(spark, tables_dir, "base_province")
    job = OrderWideJob(run_dir(spark, "stream_order_wide"), provinces,
                       read_table(spark, tables_dir, "user_info"))
    job.run(_changes(spark, tables_dir))
    return job.wide(spark)
