"""A stored table that lasts from run to run and changes in one step.

A run writes its rows to a folder of its own and then adds a commit: one small
file that lists the folders which now make up the table, together with the
consumer positions that belong to them.  Readers go by the latest commit, and a
single file appears at once or not at all.  So a run that stops before its
commit leaves table and positions as they were, and the next one does its work
again; after the commit both are new.

One run at a time may write to a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.sinks.tables import read_partitioned, write_partitions
from tidemark.streaming.runner import read_or_empty

MOST_FOLDERS = 64  # a commit that would list more writes all rows anew into one folder

_COMMIT = "version bigint, folders array<string>, positions array<struct<partition:int, until_offset:bigint>>"


class LastingTable:
    def __init__(self, spark: SparkSession, root: str, schema: StructType, partition_by: str):
        self.spark, self.root, self.schema, self.partition_by = spark, root.rstrip("/"), schema, partition_by
        self._commit = self._latest()

    def _latest(self):
        nothing = lambda: self.spark.createDataFrame([], _COMMIT)
        commits = read_or_empty(lambda: self.spark.read.schema(_COMMIT).parquet(f"{self.root}/commits"), nothing)
        return commits.orderBy(F.col("version").desc()).first()

    @property
    def version(self) -> int:
        """Number of the latest commit; 0 for a table that does not exist yet."""
        return self._commit.version if self._commit else 0

    def rows(self, values: list[str] | None = None) -> DataFrame:
        """The rows of the latest commit, optionally only some partitions, whose folders alone are then read."""
        found = self.spark.createDataFrame([], self.schema)
        for folder in self._commit.folders if self._commit else []:
            part = read_partitioned(self.spark, f"{self.root}/{folder}", self.schema)
            found = found.unionByName(part if values is None else part.where(F.col(self.partition_by).isin(values)))
        return found

    def positions(self) -> DataFrame:
        """(partition, until_offset): where the consumer that feeds the table reads on, one row for each topic partition."""
        saved = [tuple(p) for p in self._commit.positions] if self._commit else []
        return self.spark.createDataFrame(saved, "partition int, until_offset bigint")

    def append(self, rows: DataFrame, positions: DataFrame) -> None:
        """Add ``rows`` and replace the positions, in one step."""
        folders = list(self._commit.folders) if self._commit else []
        if len(folders) >= MOST_FOLDERS:
            rows, folders = self.rows().unionByName(rows), []
        folder = f"rows-{self.version + 1:06d}-{uuid.uuid4().hex[:8]}"
        columns = [f.name for f in self.schema.fields]
        write_partitions(rows.select(*columns), f"{self.root}/{folder}", [self.partition_by])
        if not read_partitioned(self.spark, f"{self.root}/{folder}", self.schema).isEmpty():
            folders.append(folder)
        until = sorted((r.partition, r.until_offset) for r in positions.collect())  # one row for each topic partition
        commit = self.spark.createDataFrame([(self.version + 1, folders, until)], _COMMIT)
        commit.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        self._commit = self._latest()
