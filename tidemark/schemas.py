"""Declared schemas of the topic records and of the tables the jobs write."""

from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

# An archived or live topic message, as a Kafka source delivers it.
RECORD_SCHEMA = StructType([
    StructField("key", StringType()),
    StructField("value", StringType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestamp_type", IntegerType()),
])

# Fields of a decoded start-up row, in output order.
STARTUP_COLUMNS = ["partition", "offset", "batch_id", "proc_date", "mid", "uid",
                   "ar", "ch", "vc", "dt", "hr", "mi", "ts"]

# Fields of a daily-active document, in output order.
DOC_COLUMNS = ["index_name", "doc_id", "mid", "uid", "ar", "ch", "vc", "dt", "hr",
               "mi", "ts"]

# Typed order fields decoded from routed order rows, in output order.
ORDER_COLUMNS = ["id", "province_id", "order_status", "user_id", "final_total_amount",
                 "benefit_reduce_amount", "original_total_amount", "feight_fee",
                 "expire_time", "create_time", "operate_time"]

# A quarantined message with the batch that wrote it.
QUARANTINE_SCHEMA = StructType([
    StructField("partition", IntegerType()), StructField("offset", LongType()),
    StructField("reject_reason", StringType()), StructField("value", StringType()),
    StructField("batch_id", LongType())])
