"""Batch jobs over the archived start-up log.

Each job takes a SparkSession and the folder holding the input tables
(``startup_log.parquet`` and friends) and returns a DataFrame.  Jobs whose
product is a stored table write it under the shared checkpoint folder and
return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import prepare_session, run_dir
from tidemark.functions import jsonval as J
from tidemark.operators import activity as A
from tidemark.operators import startup as S
from tidemark.operators.keyed import distinct_messages
from tidemark.operators.ranks import value_at_share
from tidemark.operators.sketches import approx_daily_devices, approx_rolling_devices, heavy_devices
from tidemark.plans.cdc_jobs import change_log
from tidemark.plans.order_jobs import current_orders
from tidemark.schemas import STARTUP_COLUMNS
from tidemark.sinks.tables import read_partitioned, write_partitions
from tidemark.sources.archive import read_archive, read_table

STARTUP_TOPIC_TABLE = "startup_log"


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_archive(spark, tables_dir, STARTUP_TOPIC_TABLE)


def _valid(spark, tables_dir, **kw) -> DataFrame:
    return S.valid_startups(_log(spark, tables_dir), **kw)


def _devices(spark, tables_dir, dedup=False, columns=None) -> DataFrame:
    """Valid rows with only the device id decoded, for counting devices."""
    return S.valid_startups(_log(spark, tables_dir), dedup=dedup, fields=("mid",), columns=columns)


def startup_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid start-up messages as flat daily-active rows."""
    return _valid(spark, tables_dir)


def startup_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: write rejected messages, by reason, and return the table."""
    rejects = S.rejected_startups(_log(spark, tables_dir))
    path = run_dir(spark, "startup_quarantine")
    write_partitions(rejects, path, ["reject_reason"])
    schema = rejects.schema
    return read_partitioned(spark, path, schema)


def startup_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.reject_summary(_log(spark, tables_dir))


def startup_duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.duplicate_payloads(_log(spark, tables_dir))


def dau_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First row per (dt, mid) in arrival order."""
    return A.first_seen(_valid(spark, tables_dir, dedup=False)).select(*STARTUP_COLUMNS)


def dau_first_seen_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.first_seen(_valid(spark, tables_dir, dedup=False), order=A.EVENT_ORDER) \
        .select(*STARTUP_COLUMNS)


def dau_first_seen_zone(spark: SparkSession, tables_dir: str, tz: str = "Asia/Shanghai") -> DataFrame:
    return A.first_seen(_valid(spark, tables_dir, dedup=False, tz=tz)).select(*STARTUP_COLUMNS)


def dau_seen_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.seen_set(_devices(spark, tables_dir))


def dau_new_in_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.new_in_batch(_valid(spark, tables_dir, dedup=False))


def dau_dedup_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.dedup_counts(_devices(spark, tables_dir, dedup=True, columns=("batch_id", "dt", "mid")))


def dau_daily_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_active(_devices(spark, tables_dir))


def _devices_with_time(spark, tables_dir) -> DataFrame:
    return S.valid_startups(_log(spark, tables_dir), fields=("mid",), columns=("proc_date", "ts"),
                            extra=("timestamp",))


def _first_rows(spark, tables_dir):
    return A.first_seen(_valid(spark, tables_dir, dedup=False))


def dau_daily_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_by(_first_rows(spark, tables_dir), "ch")


def dau_daily_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_by(_first_rows(spark, tables_dir), "ar")


def dau_daily_by_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_by(_first_rows(spark, tables_dir), "vc")


def dau_hourly_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_by(_first_rows(spark, tables_dir), "hr", "new_devices")


def hourly_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.hourly_active(_devices(spark, tables_dir))


def version_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.version_adoption(_valid(spark, tables_dir, dedup=False))


def top_devices_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_devices(_devices(spark, tables_dir, dedup=True, columns=("dt", "mid")))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.late_arrival_profile(_devices_with_time(spark, tables_dir))


def wau_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.rolling_active(_devices(spark, tables_dir), 7, "active_devices_7d")


def dau_mau_stickiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily actives as a share of the 30-day actives ending that day: how habitual use is."""
    return A.stickiness(_devices(spark, tables_dir), 30)


def new_vs_returning_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's active devices split into first-time and returning devices."""
    return A.new_vs_returning(_devices(spark, tables_dir))


def device_active_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.device_active_days(_devices(spark, tables_dir, dedup=True, columns=("dt", "mid")))


def device_longest_streak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.longest_streak(_devices(spark, tables_dir))


def device_user_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.device_user_links(_valid(spark, tables_dir, fields=("mid", "uid"), columns=("mid", "uid", "ts")))


def dau_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.retention(_devices(spark, tables_dir))


def device_user_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.device_clusters(_valid(spark, tables_dir, dedup=False, fields=("mid", "uid")))


def dau_approx_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_devices(_devices(spark, tables_dir))


def mau_rolling_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_rolling_devices(_devices(spark, tables_dir), 30, "approx_devices_30d")


def heavy_devices_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_devices(_devices(spark, tables_dir, dedup=True, columns=("mid",)))


def province_daily_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily active devices per province of the area code of each device's first start-up."""
    provinces = read_table(spark, tables_dir, "base_province")
    return A.daily_by_province(_first_rows(spark, tables_dir), provinces)


def release_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed and slow starts of each app version per day, to judge a release.

    Starts are first summed per device, so a version that most rows have is
    counted in parts.
    """
    also = {"failed": lambda o: J.member(o, "err").isNotNull() & ~F.is_variant_null(J.member(o, "err")),
            "loading_ms": lambda o: J.integer_or_digits(F.try_variant_get(o, "$.start.loading_time", "variant"))}
    decoded = S.decode_startups(_log(spark, tables_dir), fields=("mid", "vc"), with_value=False, also=also)
    starts = distinct_messages(decoded.where(F.col("reject_reason").isNull())
                               .select("topic", "partition", "offset", "dt", "vc", "mid", "failed", "loading_ms")).checkpoint()
    devices = starts.groupBy("dt", "vc", "mid").agg(F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("failed"))
    health = devices.groupBy("dt", "vc").agg(
        F.sum("n").alias("starts"), F.sum("failed").alias("failed_starts"), F.count(F.lit(1)).alias("devices"),
        F.count_if(F.col("failed") > 0).alias("failed_devices"))
    slow = value_at_share(starts, ["dt", "vc"], "loading_ms", 95).withColumnsRenamed({"dt": "_dt", "vc": "_vc"})
    return health.join(slow, (F.col("dt") == F.col("_dt")) & F.col("vc").eqNullSafe(F.col("_vc")), "left").select(
        "dt", "vc", "starts", "failed_starts", "devices", "failed_devices", (F.col("failed_starts") / F.col("starts")).alias("error_rate"),
        F.col("loading_ms").alias("p95_loading_ms"))


def active_buyer_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how many signed-in active users also placed an order.

    Both logs become rows of (day, user, which log), so one aggregation finds
    active users, buyers and their overlap.
    """
    user = F.when(F.col("uid").rlike(r"^[0-9]+\z"), F.col("uid").try_cast("bigint"))
    active = S.valid_startups(_log(spark, tables_dir), dedup=False, fields=("mid", "uid"), columns=("dt", "uid")).select(
        "dt", user.alias("user_id"), F.lit(True).alias("active"), F.lit(False).alias("bought"))
    bought = current_orders(change_log(spark, tables_dir)).select(
        F.col("create_date").alias("dt"), "user_id", F.lit(False).alias("active"), F.lit(True).alias("bought"))
    users = (active.unionByName(bought).where("dt IS NOT NULL AND user_id IS NOT NULL").groupBy("dt", "user_id")
             .agg(F.bool_or("active").alias("active"), F.bool_or("bought").alias("bought")))
    days = users.groupBy("dt").agg(F.count_if("active").alias("active_users"), F.count_if("bought").alias("buyers"),
                                   F.count_if(F.col("active") & F.col("bought")).alias("active_buyers"))
    return days.withColumn("conversion", F.when(F.col("active_users") > 0, F.col("active_buyers") / F.col("active_users")))
