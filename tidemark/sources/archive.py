"""Readers for topic records: archived tables, file streams and live Kafka.

All readers return the same columns (``schemas.RECORD_SCHEMA``), so every
operator downstream is indifferent to where records come from.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schemas import RECORD_SCHEMA

_RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_archive(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """An archived topic table with the record columns."""
    return read_table(spark, tables_dir, name).select(*_RECORD_COLUMNS)


def stream_archive(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay archived records from Parquet files as a stream, with a declared schema.

    ``path`` may be a folder, a file or a pattern.  Files come in order of
    modification time; ``max_files_per_trigger`` bounds one micro-batch.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).select(*_RECORD_COLUMNS)


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay the archived table ``<tables_dir>/<name>.parquet``, one file or a folder of files, as a stream.

    A stream takes a single file only by a pattern, so the last letter is one.
    """
    return stream_archive(spark, f"{tables_dir.rstrip('/')}/{name}.parque[t]", max_files_per_trigger)


def starting_offsets(positions: DataFrame, topic: str, n_partitions: int) -> str:
    """Saved positions as the ``startingOffsets`` of a Kafka subscription.

    Kafka wants every partition of the topic named; those without a position
    start at the beginning.
    """
    offsets = {str(p): -2 for p in range(n_partitions)}  # -2 stands for the earliest offset
    offsets |= {str(r.partition): r.until_offset for r in positions.collect()}  # one row for each topic partition
    return json.dumps({topic: offsets})


def kafka_options(bootstrap_servers: str, topic: str, group_id: str | None = None,
                  starting_offsets: str = "latest") -> dict[str, str]:
    """Options of a Kafka subscription: one topic, string payloads, no auto-commit.

    Lost records stop the query (Spark's default) rather than being skipped.
    Progress lives in the streaming checkpoint, which is the consumer's identity.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic,
            "startingOffsets": starting_offsets}
    if group_id:
        opts["kafka.group.id"] = group_id
    return opts


def stream_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
                 group_id: str | None = None, starting_offsets: str = "latest",
                 max_offsets_per_trigger: int | None = None,
                 min_partitions: int | None = None) -> DataFrame:
    """Subscribe to a live topic; needs the Kafka connector on the classpath.

    ``max_offsets_per_trigger`` bounds a micro-batch; ``min_partitions``
    splits large per-partition offset ranges into more tasks than the topic
    has partitions, so decoding uses every core without a shuffle.
    """
    reader = spark.readStream.format("kafka").options(
        **kafka_options(bootstrap_servers, topic, group_id, starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load().select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset", "timestamp", F.col("timestampType").alias("timestamp_type"))
