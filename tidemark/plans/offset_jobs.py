"""Batch jobs over consumer positions and the archived logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.config import prepare_session
from tidemark.operators import offsets as O
from tidemark.sources.archive import read_archive, read_table


def _logs(spark, tables_dir) -> dict[str, DataFrame]:
    prepare_session(spark)
    return {topic: read_archive(spark, tables_dir, table) for topic, table in O.TOPIC_LOGS.items()}


def _both(spark, tables_dir) -> DataFrame:
    logs = list(_logs(spark, tables_dir).values())
    return logs[0].unionByName(logs[1])


def _commits(spark, tables_dir) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, tables_dir, "offset_commits")


def offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.batch_ranges(_both(spark, tables_dir))


def offset_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.latest_positions(_commits(spark, tables_dir))


def replay_from_offsets(spark: SparkSession, tables_dir: str, group_id: str = "dau_group") -> DataFrame:
    log = read_archive(spark, tables_dir, "startup_log")
    return O.replay_from(log, _commits(spark, tables_dir), "app_startup", group_id)


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.consumer_lag(_commits(spark, tables_dir), _logs(spark, tables_dir))


def offset_gap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.offset_gaps(_both(spark, tables_dir))


def offset_commit_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.commit_issues(_commits(spark, tables_dir), _logs(spark, tables_dir))


def record_redelivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.redeliveries(_both(spark, tables_dir))
