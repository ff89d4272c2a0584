"""Partitioned Parquet tables with replay-safe writes.

Writes use dynamic partition overwrite: a job replaces exactly the partitions
it produces, so re-running a batch rewrites the same partitions with the same
rows and leaves every other partition alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                     max_records_per_file: int = 5_000_000) -> None:
    """Replace the partitions of ``path`` that ``df`` holds rows for.

    Rows are brought together by partition first, so that not every task
    writes a small file for every partition; adaptive execution splits a
    partition that is too large for one task.
    """
    (df.hint("rebalance", *[F.col(c) for c in partition_by]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", str(max_records_per_file))
     .partitionBy(*partition_by).parquet(path))


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write (or fully replace) a table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = df.hint("rebalance", *[F.col(c) for c in partition_by]).write.mode("overwrite").partitionBy(*partition_by)
    writer.parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned table with a declared schema (no type inference on
    partition values, so text such as dates or trailing spaces stays text)."""
    return (spark.read.schema(schema).option("basePath", path).parquet(path)
            .select(*[f.name for f in schema.fields]))
