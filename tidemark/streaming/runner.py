"""Running micro-batch jobs with exactly-once effects.

Jobs write from ``foreachBatch``.  Every write replaces the partitions of
its own batch id, and Spark's checkpoint replays an unfinished batch with
the same id and the same input, so a stop at any point followed by a
restart leaves each table as if the batch had run once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, which spills to local disk instead of the heap."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)


def start(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
          interval: str | None = None, output_mode: str | None = None) -> StreamingQuery:
    """Start a query calling ``on_batch(batch, batch_id)`` for each micro-batch.

    With no ``interval`` the query processes what is available and stops,
    which is how backfills and tests run; otherwise it triggers every
    ``interval`` (for example ``"3 seconds"``).
    """
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if output_mode:
        writer = writer.outputMode(output_mode)
    writer = writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)
    return writer.start()


def run_available(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str | None = None) -> StreamingQuery:
    """Process everything available now, then return the finished query."""
    query = start(stream, on_batch, checkpoint, output_mode=output_mode)
    query.awaitTermination()
    return query


def read_or_empty(read: Callable[[], DataFrame], empty: Callable[[], DataFrame]) -> DataFrame:
    """A table that the first batch has not written yet reads as empty."""
    try:
        return read()
    except AnalysisException:
        return empty()
