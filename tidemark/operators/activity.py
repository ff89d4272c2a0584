"""Daily-active-device metrics over decoded start-up rows.

Inputs are valid start-up rows (``startup.valid_startups``).  Devices are
compared exactly by ``mid``.  Every metric is an aggregation with a map-side
partial step, so a device producing a large share of all rows is reduced
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import timefmt as T
from tidemark.operators.graph import components
from tidemark.operators.keyed import first_per_key

ARRIVAL_ORDER = ("batch_id", "offset", "partition")
EVENT_ORDER = ("ts", "offset", "partition")


def first_seen(valid: DataFrame, order=ARRIVAL_ORDER) -> DataFrame:
    """The first row of each (dt, mid) in ``order``: the daily dedup."""
    return first_per_key(valid, ["dt", "mid"], list(order), columns=valid.columns)


def seen_set(valid: DataFrame) -> DataFrame:
    """Distinct (dt, mid) pairs: the state the daily dedup keeps."""
    return valid.select("dt", "mid").distinct()


def new_in_batch(valid: DataFrame) -> DataFrame:
    """Each (dt, mid) with the batch that first had it and that batch's first row."""
    firsts = first_per_key(valid, ["dt", "mid"], list(ARRIVAL_ORDER),
                           columns=["dt", "mid", *ARRIVAL_ORDER])
    return firsts.select("batch_id", "dt", "mid", "partition", "offset")


def dedup_counts(valid_messages: DataFrame) -> DataFrame:
    """Valid rows and first-seen rows per (batch_id, partition).

    One aggregation over two grouping sets reads the messages once: per
    (batch_id, partition) it counts rows, per (dt, mid) it finds the first
    row; the first rows are then counted by their own batch and partition.
    """
    sets = (valid_messages.groupingSets([["batch_id", "partition"], ["dt", "mid"]],
                                        "batch_id", "partition", "dt", "mid")
            .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_level"),
                 F.min(F.struct(*[F.col(c) for c in ARRIVAL_ORDER])).alias("_first")))
    is_total = F.col("_level") == 3
    rows = sets.select(
        F.when(is_total, F.col("batch_id")).otherwise(F.col("_first.batch_id")).alias("batch_id"),
        F.when(is_total, F.col("partition")).otherwise(F.col("_first.partition")).alias("partition"),
        F.when(is_total, F.col("n")).otherwise(F.lit(0)).alias("valid_rows"),
        F.when(is_total, F.lit(0)).otherwise(F.lit(1)).alias("first_seen_rows"))
    return (rows.groupBy("batch_id", "partition")
            .agg(F.sum("valid_rows").cast("bigint").alias("valid_rows"),
                 F.sum("first_seen_rows").cast("bigint").alias("first_seen_rows")))


def daily_active(valid: DataFrame) -> DataFrame:
    """Distinct devices per event date."""
    return valid.groupBy("dt").agg(F.count_distinct("mid").alias("active_devices"))


def daily_by(first_rows: DataFrame, dim: str, name: str = "devices") -> DataFrame:
    """First-seen rows per (dt, dim); a null dim is its own group."""
    return first_rows.groupBy("dt", dim).agg(F.count(F.lit(1)).alias(name))


def hourly_active(valid: DataFrame) -> DataFrame:
    """Distinct devices per (dt, hr)."""
    return valid.groupBy("dt", "hr").agg(F.count_distinct("mid").alias("active_devices"))


def version_adoption(valid: DataFrame) -> DataFrame:
    """Distinct devices per (dt, vc) and their share of the day's active devices.

    One aggregation over grouping sets (dt, vc) and (dt) counts both, and a
    window over each day's few rows divides them, so the log is read once.
    """
    counts = (valid.groupingSets([["dt", "vc"], ["dt"]], "dt", "vc")
              .agg(F.count_distinct("mid").alias("devices"), F.grouping_id().alias("_level")))
    day_total = F.max(F.when(F.col("_level") == 1, F.col("devices"))).over(Window.partitionBy("dt"))
    return (counts.withColumn("_active", day_total).where(F.col("_level") == 0)
            .select("dt", "vc", "devices", (F.col("devices") / F.col("_active")).cast("double").alias("share")))


def top_devices(valid: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` devices with most start-ups per dt; ties by mid ascending.

    The row_number filter lets Spark insert a partial group limit before the
    shuffle, so at most ``k`` rows per dt leave each map task.
    """
    starts = valid.groupBy("dt", "mid").agg(F.count(F.lit(1)).alias("starts"))
    w = Window.partitionBy("dt").orderBy(F.col("starts").desc(), F.col("mid").asc())
    return (starts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("dt", F.col("rank").cast("int").alias("rank"), "mid", "starts"))


# Lateness bands: (label, exclusive upper bound in ms); the last band is open.
LATENESS_BANDS = (("early", 0), ("on_time", 60_000), ("minutes", 3_600_000),
                  ("hours", 86_400_000), ("days", None))


def late_arrival_profile(valid_with_ts: DataFrame) -> DataFrame:
    """Valid rows per processing date and lateness band (broker time minus event time)."""
    lateness = T.epoch_ms(F.col("timestamp")) - F.col("ts")
    band = None
    for label, upper in LATENESS_BANDS:
        cond = F.lit(True) if upper is None else lateness < F.lit(upper)
        band = F.when(cond, label) if band is None else band.when(cond, label)
    return (valid_with_ts.groupBy("proc_date", band.alias("lateness"))
            .agg(F.count(F.lit(1)).alias("rows")))


def rolling_active(valid: DataFrame, days: int, name: str) -> DataFrame:
    """Exact distinct devices active in the ``days`` days ending on each present dt.

    A device active on day d counts for the window ending on T when
    d <= T < d + days.  Consecutive active days of a device give overlapping
    spans, so each active day only extends the span up to the device's next
    active day.  Each (mid, dt) pair then adds +1 at its day and -1 where its
    span ends; a running sum over the calendar gives the count.  The per-device
    window holds one row per active day, and the running sum runs over one row
    per calendar day, so neither grows with the number of start-ups; the log
    is read once.
    """
    return rolling_from_pairs(active_pairs(valid), days, name)


def active_pairs(valid: DataFrame) -> DataFrame:
    """Distinct (mid, d) pairs, d the event date as days since 1970-01-01."""
    return valid.select("mid", F.unix_date(F.to_date("dt")).alias("d")).distinct()


def rolling_from_pairs(pairs: DataFrame, days: int, name: str) -> DataFrame:
    """``rolling_active`` over distinct (mid, d) pairs."""
    return _window_counts(pairs, days).select("dt", F.col("active_window").alias(name))


def _window_counts(pairs: DataFrame, days: int) -> DataFrame:
    """Per present day: devices active that day and in the ``days`` days ending then.

    Every pair puts a +1 mark on its own day, so the marks per day also
    count that day's active devices.
    """
    nxt = F.lead("d").over(Window.partitionBy("mid").orderBy("d"))
    spans = pairs.select("d", F.least(F.col("d") + days, F.coalesce(nxt, F.col("d") + days)).alias("e"))
    end = F.col("e")
    marks = spans.select(F.explode(F.array(
        F.struct(F.col("d").alias("day"), F.lit(1).alias("delta"), F.lit(1).alias("present")),
        F.struct(end.alias("day"), F.lit(-1).alias("delta"), F.lit(0).alias("present")))).alias("m"))
    per_day = marks.groupBy("m.day").agg(F.sum("m.delta").alias("delta"), F.sum("m.present").alias("present"))
    running = per_day.select("day", "present", F.sum("delta").over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)).alias("active"))
    return (running.where(F.col("present") > 0)
            .select(F.date_from_unix_date("day").cast("string").alias("dt"),
                    F.col("present").cast("bigint").alias("active_day"),
                    F.col("active").cast("bigint").alias("active_window")))


def stickiness(valid: DataFrame, days: int = 30) -> DataFrame:
    """Daily active devices over distinct devices of the ``days`` days ending that day.

    Both counts come out of one running sum over the distinct (device, day)
    pairs, so the log is decoded and shuffled once and nothing is joined.
    """
    counts = _window_counts(active_pairs(valid), days)
    return counts.select("dt", F.col("active_day").alias("active_devices"),
                         F.col("active_window").alias(f"active_devices_{days}d"),
                         (F.col("active_day") / F.col("active_window")).cast("double").alias("stickiness"))


def new_vs_returning(valid: DataFrame) -> DataFrame:
    """Active devices per day split into first-time devices and returning ones.

    A device is new on the first event date it has in the log.  The window
    over a device's distinct active days holds one row per day, however many
    start-ups the device sends.
    """
    pairs = active_pairs(valid)
    first = F.min("d").over(Window.partitionBy("mid"))
    flagged = pairs.select("d", (F.col("d") == first).alias("is_new"))
    return (flagged.groupBy("d")
            .agg(F.count(F.lit(1)).alias("active_devices"),
                 F.count(F.when(F.col("is_new"), 1)).alias("new_devices"))
            .select(F.date_from_unix_date("d").cast("string").alias("dt"),
                    F.col("active_devices").cast("bigint").alias("active_devices"),
                    F.col("new_devices").cast("bigint").alias("new_devices"),
                    (F.col("active_devices") - F.col("new_devices")).cast("bigint").alias("returning_devices")))


def device_active_days(valid: DataFrame) -> DataFrame:
    """Per device: active days, first and last active date, start-ups."""
    return valid.groupBy("mid").agg(
        F.count_distinct("dt").alias("active_days"), F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"), F.count(F.lit(1)).alias("starts"))


def longest_streak(valid: DataFrame) -> DataFrame:
    """Per device, the longest run of consecutive active dates and its first date."""
    days = valid.select("mid", F.unix_date(F.to_date("dt")).alias("d")).distinct()
    island = F.col("d") - F.row_number().over(Window.partitionBy("mid").orderBy("d"))
    runs = (days.withColumn("island", island).groupBy("mid", "island")
            .agg(F.count(F.lit(1)).alias("length"), F.min("d").alias("start")))
    best = runs.groupBy("mid").agg(F.min(F.struct((-F.col("length")).alias("neg"), "start")).alias("b"))
    return best.select("mid", (-F.col("b.neg")).cast("int").alias("longest_streak"),
                       F.date_from_unix_date("b.start").cast("string").alias("streak_start"))


def device_user_links(valid: DataFrame) -> DataFrame:
    """Per (mid, uid) with a signed-in user: start-ups, first and last event time."""
    return (valid.where(F.col("uid").isNotNull()).groupBy("mid", "uid")
            .agg(F.count(F.lit(1)).alias("starts"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts")))


def retention(valid: DataFrame) -> DataFrame:
    """Devices by first day in the log, and how many returned 1 and 7 days later.

    A window over each device's distinct active days (one row per day) marks
    its cohort; one aggregation per cohort then counts the cohort and its
    returns.
    """
    pairs = valid.select("mid", F.unix_date(F.to_date("dt")).alias("d")).distinct()
    cohort = F.min("d").over(Window.partitionBy("mid"))
    gaps = pairs.select(cohort.alias("c"), (F.col("d") - cohort).alias("gap"))
    return (gaps.groupBy("c").agg(F.count(F.when(F.col("gap") == 0, 1)).alias("cohort_devices"),
                                 F.count(F.when(F.col("gap") == 1, 1)).alias("retained_d1"),
                                 F.count(F.when(F.col("gap") == 7, 1)).alias("retained_d7"))
            .select(F.date_from_unix_date("c").cast("string").alias("cohort_dt"),
                    *[F.col(c).cast("bigint").alias(c) for c in ("cohort_devices", "retained_d1", "retained_d7")]))


def device_clusters(valid: DataFrame) -> DataFrame:
    """Devices linked through shared signed-in users, as connected clusters.

    Device and user ids become graph nodes tagged so that every device sorts
    before every user; a cluster's root, its smallest node, is then its
    smallest device id in binary text order.
    """
    links = valid.where(F.col("uid").isNotNull()).select(
        F.concat(F.lit("0"), F.col("mid")).alias("a"), F.concat(F.lit("1"), F.col("uid")).alias("b")
    ).distinct()
    solved = components(links).where(F.col("node").startswith("0"))
    labelled = solved.select(F.substr(F.col("node"), F.lit(2)).alias("mid"),
                             F.substr(F.col("root"), F.lit(2)).alias("component"))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_devices"))
    return labelled.join(sizes, "component").select("mid", "component", "component_devices")


def daily_by_province(first_rows: DataFrame, provinces: DataFrame) -> DataFrame:
    """First-seen devices per event date and province, matching area code to province.

    The province dimension is reduced to one province per area code (the
    smallest id) so a repeated code cannot count a device twice; devices
    whose area matches no province form a group with null province.
    """
    by_area = (provinces.where(F.col("area_code").isNotNull()).groupBy("area_code")
               .agg(F.min(F.struct("id", "name")).alias("p"))
               .select(F.col("area_code").alias("ar"), F.col("p.id").alias("province_id"),
                       F.col("p.name").alias("province_name")))
    return (first_rows.select("dt", "ar").join(by_area, "ar", "left")
            .groupBy("dt", "province_id", "province_name").agg(F.count(F.lit(1)).alias("devices")))
