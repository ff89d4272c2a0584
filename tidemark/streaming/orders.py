"""Streaming wide order table.

Each micro-batch routes its change envelopes to per-table topics, decodes
the order rows, flags first orders and attaches province and buyer
attributes.  A buyer's first order is fixed by the first batch that sees the
buyer: later batches look the buyer up in the stored first-order table
instead of re-deciding, so a flag once written never changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.functions import jsonval as J
from tidemark.operators import cdc as C
from tidemark.operators import orders as O
from tidemark.operators.keyed import distinct_messages
from tidemark.sinks.tables import read_partitioned, write_partitions
from tidemark.streaming.runner import read_or_empty, run_available

BUYER_SCHEMA = StructType([StructField("user_id", LongType()), StructField("first_id", LongType()),
                           StructField("batch_id", LongType())])


class OrderWideJob:
    def __init__(self, root: str, provinces: DataFrame, users: DataFrame):
        self.root = root.rstrip("/")
        self.provinces = provinces
        self.users = users
        self.routed_path = f"{self.root}/topics"
        self.buyers_path = f"{self.root}/buyers"
        self.wide_path = f"{self.root}/wide"
        self.checkpoint = f"{self.root}/checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tag = F.lit(batch_id).cast("bigint").alias("batch_id")
        decoded = C.decode_envelopes(batch).persist()
        try:
            routed = C.routed_from(decoded)
            write_partitions(routed.select("*", tag), self.routed_path, ["topic", "batch_id"])
            rows = decoded.where(F.col("reject_reason").isNull()
                                 & (F.col("target_topic") == O.ORDER_TOPIC))
            orders = distinct_messages(O.typed_orders(rows.where(J.is_object(F.col("data"))),
                                                      keep=("topic", "partition", "offset"))).drop("topic")
            known = read_or_empty(lambda: read_partitioned(spark, self.buyers_path, BUYER_SCHEMA),
                                  lambda: spark.createDataFrame([], BUYER_SCHEMA)) \
                .where(F.col("batch_id") < batch_id).select("user_id", "first_id")
            fresh = O.first_order_flags(orders.join(known, "user_id", "left_anti"))
            new_buyers = (fresh.where(F.col("if_first_order") == "1")
                          .select("user_id", F.col("id").alias("first_id")).distinct())
            seen = (orders.join(known, "user_id")
                    .withColumn("if_first_order", F.when(F.col("id").isNull(), F.lit(None).cast("string"))
                                .when(F.col("id") == F.col("first_id"), "1").otherwise("0"))
                    .drop("first_id"))
            flagged = fresh.unionByName(seen)
            wide = O.with_buyer(O.with_province(flagged, self.provinces), self.users)
            write_partitions(wide.select(*O.WIDE_COLUMNS, tag), self.wide_path, ["batch_id"])
            write_partitions(new_buyers.select("*", tag), self.buyers_path, ["batch_id"])
        finally:
            decoded.unpersist()

    def run(self, stream: DataFrame) -> None:
        run_available(stream, self.process, self.checkpoint)

    def wide(self, spark: SparkSession) -> DataFrame:
        rows = spark.read.option("basePath", self.wide_path).parquet(self.wide_path)
        return rows.dropDuplicates(["partition", "offset"]).select(*O.WIDE_COLUMNS)
