"""Batch jobs maintaining the daily-active index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.config import run_dir
from tidemark.operators import activity as A
from tidemark.operators import documents as D
from tidemark.plans.activity_jobs import _log
from tidemark.schemas import DOC_COLUMNS
from tidemark.sinks import index as I
from tidemark.sinks.tables import read_partitioned, write_partitions
from tidemark.sources.archive import read_table
from tidemark.operators.startup import valid_startups

INDEX_TABLE = "dau_index"


def _valid(spark, tables_dir, dedup=False):
    return valid_startups(_log(spark, tables_dir), dedup=dedup)


def _existing(spark, tables_dir):
    return read_table(spark, tables_dir, INDEX_TABLE).select(*DOC_COLUMNS)


def _store(spark: SparkSession, docs: DataFrame, name: str) -> DataFrame:
    """Upsert documents into a fresh index table partitioned by index name."""
    path = run_dir(spark, name)
    I.write_batch(docs, path, 0)
    return I.read_index(spark, path)


def upsert_by_event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index by event date, last start-up per device and day wins; stored, replay-safe."""
    return _store(spark, D.upserted(_valid(spark, tables_dir), "dt"), "dau_index_by_event_date")


def upsert_by_processing_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index by the day a row arrived; a late event may sit in a later day's index."""
    return _store(spark, D.upserted(_valid(spark, tables_dir), "proc_date"), "dau_index_by_arrival_date")


def dau_index_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the log's documents into the existing index and write the result."""
    merged = D.merge(_existing(spark, tables_dir), D.upserted(_valid(spark, tables_dir), "dt"))
    path = run_dir(spark, "dau_index_merged")
    write_partitions(merged, path, ["index_name"])
    return read_partitioned(spark, path, merged.schema)


def dau_backfill_range(spark: SparkSession, tables_dir: str, start_dt: str = "2026-05-01",
                       end_dt: str = "2026-05-07") -> DataFrame:
    """Rebuild the indexes of a date range from the log's first-seen rows.

    The whole index is written once; a second run over the written table
    replaces the same indexes with the same documents.
    """
    firsts = A.first_seen(_valid(spark, tables_dir))
    rebuilt = D.backfill(_existing(spark, tables_dir), firsts, start_dt, end_dt)
    path = run_dir(spark, "dau_index_backfill")
    write_partitions(rebuilt, path, ["index_name"])
    return read_partitioned(spark, path, rebuilt.schema)


def _devices(spark, tables_dir, dedup=False, columns=None):
    return valid_startups(_log(spark, tables_dir), dedup=dedup, fields=("mid",), columns=columns)


def dau_seen_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.seen_union(_existing(spark, tables_dir), _devices(spark, tables_dir))


def new_devices_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.new_devices_daily(_existing(spark, tables_dir), _devices(spark, tables_dir))


def index_write_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.write_counts(_devices(spark, tables_dir, dedup=True, columns=("batch_id", "proc_date")))


def index_date_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.date_mismatches(D.upserted(_valid(spark, tables_dir), "proc_date"))
