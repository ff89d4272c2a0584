"""Approximate device counts from mergeable sketches.

Daily HLL sketches are built with a partial aggregation (a few kilobytes per
day leave each map task) and merged for any span of days, so a 30-day
rolling count never revisits raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of HLL buckets: 2^14 buckets give about 0.8% relative standard error.
HLL_LG_K = 14


def daily_sketches(valid: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """One HLL sketch of device ids per event date."""
    return valid.groupBy("dt").agg(F.hll_sketch_agg("mid", lg_k).alias("sketch"))


def approx_daily_devices(valid: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    return daily_sketches(valid, lg_k).select(
        "dt", F.hll_sketch_estimate("sketch").cast("bigint").alias("approx_devices"))


def approx_rolling_devices(valid: DataFrame, days: int, name: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct devices in the ``days`` days ending on each present dt.

    Each day's sketch is sent to the ``days`` windows that contain it and the
    sketches of a window are unioned: ``days`` small rows per day, never raw
    rows, and no join between days.
    """
    daily = daily_sketches(valid, lg_k).select(F.unix_date(F.to_date("dt")).alias("d"), "sketch")
    spread = daily.select("d", "sketch", F.explode(F.sequence(F.col("d"), F.col("d") + (days - 1))).alias("end_day"))
    unions = (spread.groupBy("end_day")
              .agg(F.hll_union_agg("sketch", True).alias("sketch"),
                   F.max((F.col("end_day") == F.col("d")).cast("int")).alias("present")))
    return unions.where(F.col("present") == 1).select(
        F.date_from_unix_date("end_day").cast("string").alias("dt"),
        F.hll_sketch_estimate("sketch").cast("bigint").alias(name))


def heavy_devices(valid: DataFrame, share: float = 0.0075) -> DataFrame:
    """Devices producing more than ``share`` of all start-ups, with their counts.

    Per-device counts are a partial aggregation (one row per device per map
    task), so they are exact at the cost of one small shuffle.  The counts are
    checkpointed to the shared checkpoint folder, so the total (one number)
    and the filter read them instead of the log.  The default share sits
    between the 0.5% below which no device may be reported and the 1% above
    which every device must be.
    """
    counts = valid.groupBy("mid").agg(F.count(F.lit(1)).alias("est_starts")).checkpoint()
    total = counts.agg(F.sum("est_starts")).first()[0] or 0
    return counts.where(F.col("est_starts") > F.lit(share * total))
