"""The daily-active index: one document per (index_name, doc_id).

The index is a Parquet table partitioned by ``(index_name, batch_id)``.  Each
batch writes the winning document of every key it touches into its own
``batch_id`` partitions with dynamic overwrite, so replaying a batch rewrites
identical files.  Reading resolves each key to the document of its highest
batch: an upsert where the whole document is replaced.  ``compact`` writes
the resolved documents as a new single-batch table, for readers to switch to
once a period is closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark.operators.keyed import last_per_key
from tidemark.schemas import DOC_COLUMNS
from tidemark.sinks.tables import read_partitioned, write_partitions

INDEX_SCHEMA = StructType(
    [StructField(c, LongType() if c == "ts" else StringType()) for c in DOC_COLUMNS]
    + [StructField("batch_id", LongType())])


def write_batch(docs: DataFrame, path: str, batch_id: int) -> None:
    """Upsert one batch of documents (at most one per key) into the index."""
    rows = docs.select(*DOC_COLUMNS, F.lit(batch_id).cast("bigint").alias("batch_id"))
    write_partitions(rows, path, ["index_name", "batch_id"])


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Current documents: per key, the one written by the latest batch."""
    raw = read_partitioned(spark, path, INDEX_SCHEMA)
    return last_per_key(raw, ["index_name", "doc_id"], ["batch_id"], INDEX_SCHEMA.fieldNames()) \
        .select(*DOC_COLUMNS)


def read_keys(spark: SparkSession, path: str) -> DataFrame:
    """(index_name, doc_id, batch_id) of stored documents."""
    return read_partitioned(spark, path, INDEX_SCHEMA).select("index_name", "doc_id", "batch_id")


def compact(spark: SparkSession, path: str, target: str, index_names: DataFrame | None = None) -> DataFrame:
    """Write the current documents of ``path`` (optionally some indexes only)
    to ``target`` as batch 0, and return them read back from ``target``."""
    docs = read_index(spark, path)
    if index_names is not None:
        docs = docs.join(index_names, "index_name", "left_semi")
    write_batch(docs, target, 0)
    return read_index(spark, target)
