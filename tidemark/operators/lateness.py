"""Which rows an event-time watermark leaves behind, whatever the size of a run's batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ARRIVALS_PER_SPAN = 1200  # one hour of three-second arrival batches


def with_lateness(rows: DataFrame, delay_ms: int, seen_ms: int | None = None) -> DataFrame:
    """``rows`` with ``late``: whether ``ts`` lies more than ``delay_ms`` behind the watermark when the row arrives.

    The watermark moves with each ``batch_id``, the arrival batch of a row: it
    is the largest ``ts`` of earlier ones, or ``seen_ms`` from before these
    rows.  The running maximum goes over spans of arrival batches first, so no
    task sorts more than one span or one row for each span.
    """
    batches = rows.groupBy("batch_id").agg(F.max("ts").alias("_top")).withColumn("_span", F.floor(F.col("batch_id") / ARRIVALS_PER_SPAN))
    before = lambda window: F.max("_top").over(window.rowsBetween(Window.unboundedPreceding, -1))
    spans = batches.groupBy("_span").agg(F.max("_top").alias("_top")).select("_span", before(Window.orderBy("_span")).alias("_earlier"))
    clock = batches.withColumn("_within", before(Window.partitionBy("_span").orderBy("batch_id"))).join(spans, "_span").select(
        "batch_id", F.greatest("_within", "_earlier", F.lit(seen_ms).cast("bigint")).alias("_clock"))
    late = F.coalesce(F.col("ts") < F.col("_clock") - F.lit(delay_ms), F.lit(False))
    return rows.join(clock, "batch_id").withColumn("late", late).select(*rows.columns, "late")
