"""Streaming change router: envelopes in, per-table topic messages out.

Each micro-batch is decoded, rejected envelopes are quarantined, and every
routed message is written under its target topic and batch id.  Message
identity is (partition, offset): an archive copy of a message that arrives in
a later batch is written again with identical content, and readers of the
routed table see each message once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tidemark.operators import cdc as C
from tidemark.schemas import QUARANTINE_SCHEMA
from tidemark.sinks.positions import save_positions
from tidemark.sinks.tables import read_partitioned, write_partitions
from tidemark.streaming.runner import read_or_empty, run_available, start

ROUTED_SCHEMA = StructType([
    StructField("partition", IntegerType()), StructField("offset", LongType()),
    StructField("value", StringType()), StructField("topic", StringType()),
    StructField("batch_id", LongType())])


class ChangeRouterJob:
    """Routes changes to files by topic, or to a broker's topics when ``publish`` is given.

    A broker gets a batch that is repeated after a failure again; its messages
    carry their source position, by which consumers tell repeats.
    """

    def __init__(self, root: str, group_id: str = "db_router_group", publish: Callable[[DataFrame], None] | None = None):
        self.publish = publish
        self.root = root.rstrip("/")
        self.group_id = group_id
        self.routed_path = f"{self.root}/topics"
        self.quarantine_path = f"{self.root}/quarantine"
        self.positions_path = f"{self.root}/positions"
        self.checkpoint = f"{self.root}/checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        tag = F.lit(batch_id).cast("bigint").alias("batch_id")
        decoded = C.decode_envelopes(batch).persist()
        try:
            rejects = C.rejected_from(decoded)
            write_partitions(rejects.select("*", tag), self.quarantine_path, ["batch_id"])
            routed = C.routed_from(decoded)
            if self.publish:
                self.publish(routed)
            else:
                write_partitions(routed.select("partition", "offset", "value", "topic", tag),
                                 self.routed_path, ["topic", "batch_id"])
            save_positions(decoded.select("topic", "partition", "offset"), self.positions_path,
                           self.group_id, batch_id)
        finally:
            decoded.unpersist()

    def run(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Route what is there and stop, or go on every ``interval`` until the returned query is stopped."""
        return start(stream, self.process, self.checkpoint, interval) if interval else run_available(stream, self.process, self.checkpoint)

    def messages(self, spark: SparkSession) -> DataFrame:
        rows = read_or_empty(lambda: read_partitioned(spark, self.routed_path, ROUTED_SCHEMA),
                             lambda: spark.createDataFrame([], ROUTED_SCHEMA))
        return rows.dropDuplicates(["partition", "offset"]).select("partition", "offset", "topic", "value")

    def rejects(self, spark: SparkSession) -> DataFrame:
        rows = read_or_empty(lambda: read_partitioned(spark, self.quarantine_path, QUARANTINE_SCHEMA),
                             lambda: spark.createDataFrame([], QUARANTINE_SCHEMA))
        return rows.dropDuplicates(["partition", "offset"]).select("partition", "offset",
                                                                   "reject_reason", "value")
