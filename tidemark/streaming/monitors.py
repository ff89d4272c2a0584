"""Streaming monitors over the start-up topic.

``RejectsJob``          quarantine of messages failing validation, per batch.
``DailyCountJob``       running distinct devices per event date, kept in
                        Spark's state store; no lateness limit, so the seen
                        (date, device) set is the state.
``WatermarkDedupJob``   low-latency daily dedup with bounded state: rows more
                        than the delay behind the event-time watermark are
                        dropped, and days behind it are read no more.
``LateDropJob``         how many rows such a watermark drops, per event date.
``OffsetAuditJob``      offset range of every partition read in each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from tidemark.functions import timefmt as T
from tidemark.operators import documents as D
from tidemark.operators.keyed import distinct_messages, last_per_key
from tidemark.operators.lateness import with_lateness
from tidemark.operators.startup import decode_startups
from tidemark.schemas import DOC_COLUMNS
from tidemark.sinks import index as I
from tidemark.sinks.positions import POSITION_SCHEMA, save_positions
from tidemark.sinks.tables import read_partitioned, write_partitions
from tidemark.streaming.dau import not_written_before, read_rejects, write_rejects
from tidemark.streaming.runner import read_or_empty, run_available, use_rocksdb_state


class RejectsJob:
    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.quarantine_path = f"{self.root}/quarantine"
        self.checkpoint = f"{self.root}/checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        write_rejects(decode_startups(batch), self.quarantine_path, batch_id)

    def run(self, stream: DataFrame) -> None:
        run_available(stream, self.process, self.checkpoint)

    def rejects(self, spark: SparkSession) -> DataFrame:
        return read_rejects(spark, self.quarantine_path)


COUNT_SCHEMA = StructType([StructField("dt", StringType()), StructField("active_devices", LongType()),
                           StructField("batch_id", LongType())])


class DailyCountJob:
    """Distinct devices per event date, updated as batches arrive.

    ``dropDuplicates`` on (dt, mid) keeps every seen key in the state store
    (RocksDB, spilling to disk), and the count per dt is a second stateful
    aggregation emitting only the days a batch changed.  Each batch's changed
    counts are stored under its batch id; the current count of a day is the
    one from its latest batch, so counts never go down.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.counts_path = f"{self.root}/counts"
        self.checkpoint = f"{self.root}/checkpoint"

    def process(self, changed: DataFrame, batch_id: int) -> None:
        write_partitions(changed.select("dt", F.col("count").alias("active_devices"),
                                        F.lit(batch_id).cast("bigint").alias("batch_id")),
                         self.counts_path, ["batch_id"])

    def run(self, stream: DataFrame) -> None:
        spark = stream.sparkSession
        use_rocksdb_state(spark)
        valid = decode_startups(stream).where(F.col("reject_reason").isNull())
        counts = valid.select("dt", "mid").dropDuplicates(["dt", "mid"]).groupBy("dt").count()
        run_available(counts, self.process, self.checkpoint, output_mode="update")

    def counts(self, spark: SparkSession) -> DataFrame:
        rows = read_or_empty(lambda: read_partitioned(spark, self.counts_path, COUNT_SCHEMA),
                             lambda: spark.createDataFrame([], COUNT_SCHEMA))
        return last_per_key(rows, ["dt"], ["batch_id"], ["dt", "active_devices", "batch_id"]) \
            .select("dt", "active_devices")


CLOCK_VALUE_SCHEMA = StructType([StructField("max_event_ms", LongType())])
CLOCK_SCHEMA = StructType([*CLOCK_VALUE_SCHEMA.fields, StructField("batch_id", LongType())])
DROP_SCHEMA = StructType([StructField("dt", StringType()), StructField("late_rows", LongType()),
                          StructField("batch_id", LongType())])


class EventClock:
    """The largest event time that a stream has seen, kept as one row for each micro-batch.

    A batch reads only the row of the one before it, however long the stream
    has run.
    """

    def __init__(self, path: str):
        self.path = path

    def before(self, spark: SparkSession, batch_id: int) -> int | None:
        """Largest event time of the batches before ``batch_id``; None before any valid row."""
        if batch_id == 0:
            return None
        try:
            previous = spark.read.schema(CLOCK_VALUE_SCHEMA).parquet(f"{self.path}/batch_id={batch_id - 1}")
            return previous.agg(F.max("max_event_ms")).first()[0]
        except AnalysisException:
            clock = read_or_empty(lambda: read_partitioned(spark, self.path, CLOCK_SCHEMA),
                                  lambda: spark.createDataFrame([], CLOCK_SCHEMA))
            return clock.where(F.col("batch_id") < batch_id).agg(F.max("max_event_ms")).first()[0]

    def save(self, valid: DataFrame, seen: int | None, batch_id: int) -> None:
        running = F.greatest(F.max("ts"), F.lit(seen).cast("bigint")).alias("max_event_ms")
        write_partitions(valid.agg(running).withColumn("batch_id", F.lit(batch_id).cast("bigint")), self.path, ["batch_id"])


class WatermarkDedupJob:
    """First start-up of each device and day, without rows that the watermark leaves behind.

    The documents of earlier batches are the state.  A batch reads only the
    days its own rows belong to, and rows of older days are dropped as late, so
    a day is read no more once the watermark has passed it.
    """

    def __init__(self, root: str, delay_ms: int = T.MS_PER_DAY):
        self.root = root.rstrip("/")
        self.delay_ms = delay_ms
        self.index_path = f"{self.root}/index"
        self.clock = EventClock(f"{self.root}/clock")
        self.checkpoint = f"{self.root}/checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        valid = decode_startups(batch, with_value=False).where(F.col("reject_reason").isNull()).persist()
        try:
            seen = self.clock.before(spark, batch_id)
            firsts = D.first_documents(with_lateness(valid, self.delay_ms, seen).where(~F.col("late")))
            I.write_batch(not_written_before(firsts, spark, self.index_path, batch_id), self.index_path, batch_id)
            self.clock.save(valid, seen, batch_id)
        finally:
            valid.unpersist()

    def run(self, stream: DataFrame) -> None:
        run_available(stream, self.process, self.checkpoint)

    def documents(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(lambda: I.read_index(spark, self.index_path),
                             lambda: spark.createDataFrame([], I.INDEX_SCHEMA).select(*DOC_COLUMNS))


class LateDropJob:
    """Messages that a watermark of ``delay_ms`` leaves behind, per event date.

    Archived copies of a message count once in each micro-batch.
    """

    def __init__(self, root: str, delay_ms: int = T.MS_PER_DAY):
        self.root = root.rstrip("/")
        self.delay_ms = delay_ms
        self.clock = EventClock(f"{self.root}/clock")
        self.drops_path = f"{self.root}/drops"
        self.checkpoint = f"{self.root}/checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        valid = distinct_messages(decode_startups(batch, fields=("mid",), with_value=False).where(
            F.col("reject_reason").isNull()).select("topic", "partition", "offset", "dt", "ts", "batch_id")).persist()
        try:
            seen = self.clock.before(spark, batch_id)
            late = with_lateness(valid, self.delay_ms, seen).where("late").groupBy("dt").agg(F.count(F.lit(1)).alias("late_rows"))
            write_partitions(late.withColumn("batch_id", F.lit(batch_id).cast("bigint")), self.drops_path, ["batch_id"])
            self.clock.save(valid, seen, batch_id)
        finally:
            valid.unpersist()

    def run(self, stream: DataFrame) -> None:
        run_available(stream, self.process, self.checkpoint)

    def drops(self, spark: SparkSession) -> DataFrame:
        rows = read_or_empty(lambda: read_partitioned(spark, self.drops_path, DROP_SCHEMA),
                             lambda: spark.createDataFrame([], DROP_SCHEMA))
        return rows.groupBy("dt").agg(F.sum("late_rows").alias("late_rows"))


class OffsetAuditJob:
    """Offsets read per topic partition in each batch, with the batch id."""

    def __init__(self, root: str, group_id: str = "audit_group"):
        self.root = root.rstrip("/")
        self.group_id = group_id
        self.positions_path = f"{self.root}/positions"
        self.checkpoint = f"{self.root}/checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        save_positions(batch, self.positions_path, self.group_id, batch_id)

    def run(self, stream: DataFrame) -> None:
        run_available(stream, self.process, self.checkpoint)

    def ranges(self, spark: SparkSession) -> DataFrame:
        rows = read_or_empty(lambda: read_partitioned(spark, self.positions_path, POSITION_SCHEMA),
                             lambda: spark.createDataFrame([], POSITION_SCHEMA))
        return rows.select("batch_id", "topic", "partition", "from_offset", "until_offset")
