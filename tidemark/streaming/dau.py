"""Streaming daily-active jobs.

Three jobs share one shape: decode each micro-batch, quarantine rejected
start-ups, write documents into the daily index, then save the consumer
positions the batch read.

``first_seen``   the intended job: a (date, device) key is written once, from
                 its first start-up; keys written by earlier batches are
                 skipped however late a row arrives.  The index itself is the
                 seen-device state, so it survives restarts with the index.
``by_arrival``   the job as first deployed: every start-up upserts its device's
                 document in the index of the day it arrived; last write wins.
``by_event``     every start-up upserts its device's document in the index of
                 its own event date; late rows of any age reach their day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import documents as D
from tidemark.operators.keyed import distinct_messages
from tidemark.operators.startup import decode_startups
from tidemark.schemas import DOC_COLUMNS, QUARANTINE_SCHEMA
from tidemark.sinks import index as I
from tidemark.sinks.positions import save_positions
from tidemark.sinks.tables import read_partitioned, write_partitions
from tidemark.streaming.runner import read_or_empty, run_available

MODES = ("first_seen", "by_arrival", "by_event")

QUARANTINE_COLUMNS = ["partition", "offset", "reject_reason", "value"]


def write_rejects(decoded: DataFrame, path: str, batch_id: int) -> None:
    """Quarantine this batch's rejected messages under its batch id."""
    rejects = distinct_messages(decoded.where(F.col("reject_reason").isNotNull())
                                .select("topic", *QUARANTINE_COLUMNS))
    write_partitions(rejects.drop("topic").withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                     path, ["batch_id"])


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Quarantined messages, one per (partition, offset) across all batches."""
    rows = read_or_empty(lambda: read_partitioned(spark, path, QUARANTINE_SCHEMA),
                         lambda: spark.createDataFrame([], QUARANTINE_SCHEMA))
    return rows.dropDuplicates(["partition", "offset"]).select(*QUARANTINE_COLUMNS)


MOST_NAMED_INDEXES = 1000


def not_written_before(firsts: DataFrame, spark: SparkSession, index_path: str, batch_id: int) -> DataFrame:
    """Documents whose key no batch before ``batch_id`` has written.

    The days of a batch are few and are named in the query, so that only their
    folders are listed and read; a batch of more than 1,000 days reads all.
    """
    names = [r.index_name for r in firsts.select("index_name").distinct().limit(MOST_NAMED_INDEXES + 1).collect()]
    keys = read_or_empty(lambda: I.read_keys(spark, index_path), lambda: spark.createDataFrame([], "index_name string, doc_id string, batch_id bigint"))
    if len(names) <= MOST_NAMED_INDEXES:
        keys = keys.where(F.col("index_name").isin(names))
    return firsts.join(keys.where(F.col("batch_id") < batch_id), ["index_name", "doc_id"], "left_anti")


class DailyActiveJob:
    """One daily-active streaming job writing under ``root``."""

    def __init__(self, root: str, mode: str = "first_seen", group_id: str = "dau_group"):
        if mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}")
        self.root = root.rstrip("/")
        self.mode = mode
        self.group_id = group_id
        self.index_path = f"{self.root}/index"
        self.quarantine_path = f"{self.root}/quarantine"
        self.positions_path = f"{self.root}/positions"
        self.checkpoint = f"{self.root}/checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch; safe to repeat with the same id and input.

        Each output reads the batch for itself and decodes only what it needs:
        decoded messages are several times as large as their files, too large
        to be held.
        """
        write_rejects(decode_startups(batch, fields=()), self.quarantine_path, batch_id)
        valid = decode_startups(batch, with_value=False).where(F.col("reject_reason").isNull())
        if self.mode == "first_seen":
            firsts = D.first_documents(valid).persist()  # one row for each device and day
            try:
                I.write_batch(not_written_before(firsts, batch.sparkSession, self.index_path, batch_id), self.index_path, batch_id)
            finally:
                firsts.unpersist()
        else:
            I.write_batch(D.upserted(valid, "proc_date" if self.mode == "by_arrival" else "dt"), self.index_path, batch_id)
        save_positions(batch, self.positions_path, self.group_id, batch_id)

    def run(self, stream: DataFrame) -> None:
        run_available(stream, self.process, self.checkpoint)

    def rejects(self, spark: SparkSession) -> DataFrame:
        return read_rejects(spark, self.quarantine_path)

    def documents(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(lambda: I.read_index(spark, self.index_path),
                             lambda: spark.createDataFrame([], I.INDEX_SCHEMA).select(*DOC_COLUMNS))
