"""Publishing routed messages to a live Kafka cluster.

Routed frames carry ``topic``, optional ``key`` and ``value`` columns, which is
the shape Spark's Kafka sink expects, so one write fans messages out to every
target topic.  Kafka delivery is at-least-once; consumers key on
(partition, offset) of the source message, carried in the record headers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _kafka_rows(routed: DataFrame) -> DataFrame:
    key = F.col("key") if "key" in routed.columns else F.lit(None).cast("string")
    origin = F.array(
        F.struct(F.lit("source_partition").alias("key"), F.col("partition").cast("string").cast("binary").alias("value")),
        F.struct(F.lit("source_offset").alias("key"), F.col("offset").cast("string").cast("binary").alias("value")))
    return routed.select("topic", key.alias("key"), "value", origin.alias("headers"))


def publish(routed: DataFrame, bootstrap_servers: str) -> None:
    """Write a batch of routed messages to their topics."""
    (_kafka_rows(routed).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("includeHeaders", "true").save())


def publish_stream(routed: DataFrame, bootstrap_servers: str, checkpoint: str,
                   interval: str = "3 seconds") -> StreamingQuery:
    """Continuously write a stream of routed messages to their topics."""
    return (_kafka_rows(routed).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers).option("includeHeaders", "true")
            .option("checkpointLocation", checkpoint).trigger(processingTime=interval).start())
