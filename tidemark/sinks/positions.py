"""Consumer positions saved by streaming jobs after each batch's output.

One row per (batch, topic, partition) read: the offsets ``[from, until)``
the batch consumed.  The latest ``until`` per partition is where a consumer
resumes; Spark's own checkpoint does the resuming, this table lets people
audit it and replay from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tidemark.sinks.tables import read_partitioned, write_partitions

POSITION_SCHEMA = StructType([
    StructField("group_id", StringType()), StructField("topic", StringType()),
    StructField("partition", IntegerType()), StructField("from_offset", LongType()),
    StructField("until_offset", LongType()), StructField("batch_id", LongType())])


def batch_positions(records: DataFrame, group_id: str, batch_id: int) -> DataFrame:
    return (records.groupBy("topic", "partition")
            .agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"))
            .select(F.lit(group_id).alias("group_id"), "topic", "partition", "from_offset",
                    "until_offset", F.lit(batch_id).cast("bigint").alias("batch_id")))


def save_positions(records: DataFrame, path: str, group_id: str, batch_id: int) -> None:
    write_partitions(batch_positions(records, group_id, batch_id), path, ["batch_id"])


def read_positions(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, POSITION_SCHEMA)
