"""Batch jobs over the archived database change topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.config import prepare_session, run_dir
from tidemark.operators import cdc as C
from tidemark.operators.history import row_history
from tidemark.sinks.tables import read_partitioned, write_partitions
from tidemark.sources.archive import read_archive

CHANGE_TOPIC_TABLE = "db_changes"


def change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_archive(spark, tables_dir, CHANGE_TOPIC_TABLE)


def publish_routed(spark: SparkSession, routed: DataFrame, path: str) -> DataFrame:
    """Write routed messages under one folder per target topic; return them."""
    write_partitions(routed, path, ["topic"])
    return read_partitioned(spark, path, routed.schema)


def cdc_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route every valid envelope to its table's topic and publish it."""
    routed = C.routed(change_log(spark, tables_dir))
    return publish_routed(spark, routed, run_dir(spark, "routed_changes"))


def cdc_route_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.routed(change_log(spark, tables_dir), keyed=True)


def cdc_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine envelopes that cannot be routed; return the written table."""
    rejects = C.rejected(change_log(spark, tables_dir))
    path = run_dir(spark, "change_quarantine")
    write_partitions(rejects, path, ["reject_reason"])
    return read_partitioned(spark, path, rejects.schema)


def cdc_topic_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.topic_counts(change_log(spark, tables_dir))


def cdc_table_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.table_type_counts(change_log(spark, tables_dir))


def cdc_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the change log and write the current image of every row, per topic."""
    state = C.current_state(change_log(spark, tables_dir))
    path = run_dir(spark, "current_state")
    write_partitions(state, path, ["topic"])
    return read_partitioned(spark, path, state.schema)


def cdc_row_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every version that a source row had, per topic, with the period in which it held."""
    history = row_history(change_log(spark, tables_dir))
    path = run_dir(spark, "row_history")
    write_partitions(history, path, ["topic"])
    return read_partitioned(spark, path, history.schema)


def change_capture_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long changes take from commit to the change topic, per topic and day."""
    return C.capture_lag(change_log(spark, tables_dir))


def cdc_hot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequently changed source rows of each table: the hot keys downstream jobs see."""
    return C.hot_rows(change_log(spark, tables_dir))


def cdc_payload_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The members and JSON types of each table's rows, and when each was seen, to notice schema drift."""
    return C.payload_schema(change_log(spark, tables_dir))
