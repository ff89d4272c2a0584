"""Routing of database change envelopes to per-table topics.

An envelope is a JSON object naming the source ``table`` and carrying the
changed row in ``data``.  Each valid envelope becomes one message on topic
``ODS_`` + upper-cased table name whose value is ``data`` as JSON text.  Change
type and database are not used for routing: deletes and bootstrap markers
travel like inserts.  ``data`` is read through Variant so that decimals keep
every digit.

Rejects, first failing reason: ``bad_json`` (not a JSON object) and
``missing_table`` (table absent, null or not a string).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import BATCH_INTERVAL_MS, TOPIC_PREFIX
from tidemark.functions import jsonval as J
from tidemark.functions import timefmt as T
from tidemark.operators.fence import computed_once
from tidemark.operators.keyed import distinct_messages, last_per_key

_MIN_EPOCH_S = -62_135_596_800   # 0001-01-01T00:00:00Z
_MAX_EPOCH_S = 253_402_300_799   # 9999-12-31T23:59:59Z


def decode_envelopes(records: DataFrame, topic_prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Every record with its routing fields; invalid ones keep a ``reject_reason``.

    ``data`` stays a Variant column for downstream typed decoding.  Decoding
    is staged so that each envelope is parsed once, and fenced so that later
    filters read the decoded columns instead of re-deriving them.
    """
    keep = ["topic", "partition", "offset", "timestamp", "value"]
    parsed = records.select(*keep, J.parse_object(F.col("value")).alias("_obj"))
    members = parsed.select(*keep, "_obj", *[J.member(F.col("_obj"), m).alias(f"_{m}")
                                             for m in ("table", "type", "ts", "data")])
    typed = members.select(
        *keep, "_obj", F.col("_data").alias("data"),
        J.string_text(F.col("_table")).alias("source_table"), J.string_text(F.col("_type")).alias("change_type"),
        F.when(J.kind(F.col("_ts")) == "BIGINT", J.text(F.col("_ts")).try_cast("bigint")).alias("_ts_s"))
    reason = F.when(F.col("_obj").isNull(), "bad_json").when(F.col("source_table").isNull(), "missing_table")
    arrival_ms = T.epoch_ms(F.col("timestamp"))
    return computed_once(typed.select(
        "topic", "partition", "offset", "timestamp", F.col("value").alias("envelope"),
        reason.alias("reject_reason"), "source_table",
        F.concat(F.lit(topic_prefix), F.upper("source_table")).alias("target_topic"),
        "data", "change_type",
        F.when(F.col("_ts_s").between(_MIN_EPOCH_S, _MAX_EPOCH_S), F.col("_ts_s")).alias("change_ts"),
        T.batch_of(arrival_ms, BATCH_INTERVAL_MS).alias("batch_id"),
        T.utc_date(arrival_ms).alias("proc_date")))


def _valid(records: DataFrame) -> DataFrame:
    return decode_envelopes(records).where(F.col("reject_reason").isNull())


def routed(records: DataFrame, keyed: bool = False) -> DataFrame:
    """One message per valid envelope: (partition, offset, topic[, key], value)."""
    return routed_from(decode_envelopes(records), keyed)


def routed_from(decoded: DataFrame, keyed: bool = False) -> DataFrame:
    """``routed`` over envelopes already decoded by ``decode_envelopes``."""
    rows = decoded.where(F.col("reject_reason").isNull())
    cols = [F.col("target_topic").alias("route")]
    if keyed:
        cols.append(J.scalar_text(J.member(F.col("data"), "id")).alias("key"))
    cols.append(J.json_text(F.col("data")).alias("payload"))
    out = distinct_messages(rows.select("topic", "partition", "offset", *cols))
    names = ["partition", "offset", F.col("route").alias("topic")]
    if keyed:
        names.append("key")
    return out.select(*names, F.col("payload").alias("value"))


def rejected(records: DataFrame) -> DataFrame:
    """Envelopes that cannot be routed, with the first failing reason."""
    return rejected_from(decode_envelopes(records))


def rejected_from(decoded: DataFrame) -> DataFrame:
    """``rejected`` over envelopes already decoded by ``decode_envelopes``."""
    rows = decoded.where(F.col("reject_reason").isNotNull())
    return distinct_messages(rows.select("topic", "partition", "offset", "reject_reason",
                                         F.col("envelope").alias("value"))).drop("topic")


def topic_counts(records: DataFrame) -> DataFrame:
    """Routed messages per target topic and processing date."""
    rows = distinct_messages(_valid(records).select("topic", "partition", "offset",
                                                    "target_topic", "proc_date"))
    return (rows.groupBy(F.col("target_topic").alias("topic"), "proc_date")
            .agg(F.count(F.lit(1)).alias("messages")))


def table_type_counts(records: DataFrame) -> DataFrame:
    """Changes per source table, change type and UTC change date."""
    change_date = F.date_from_unix_date(T.floor_div(F.col("change_ts"), 86_400)).cast("string")
    rows = distinct_messages(_valid(records).select("topic", "partition", "offset", "source_table",
                                                    "change_type", change_date.alias("change_date")))
    return (rows.groupBy("source_table", "change_type", "change_date")
            .agg(F.count(F.lit(1)).alias("changes")))


def keyed_changes(records: DataFrame) -> DataFrame:
    """Valid changes whose data is an object with an integer id, with arrival order."""
    rows = _valid(records).where(J.is_object(F.col("data")))
    rid = J.integer_or_digits(J.member(F.col("data"), "id"))
    return rows.select("partition", "offset", "timestamp", "batch_id", F.col("target_topic").alias("route"),
                       rid.alias("id"), "change_type",
                       J.json_text(F.col("data")).alias("value")).where(F.col("id").isNotNull())


def hot_rows(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` source rows with the most changes per target topic; ties by id.

    Counts per (topic, id) are a partial aggregation, so a row updated very
    often reaches the shuffle as one count per map task, and the ranking keeps
    at most ``k`` rows per topic from each task before its own shuffle.
    """
    rid = J.integer_or_digits(J.member(F.col("data"), "id"))
    rows = distinct_messages(_valid(records).where(J.is_object(F.col("data")))
                             .select("topic", "partition", "offset", F.col("target_topic").alias("route"),
                                     rid.alias("id")))
    counts = (rows.where(F.col("id").isNotNull()).groupBy("route", "id")
              .agg(F.count(F.lit(1)).alias("changes")))
    w = Window.partitionBy("route").orderBy(F.col("changes").desc(), F.col("id").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(F.col("route").alias("topic"), F.col("rank").cast("int").alias("rank"), "id", "changes"))


def current_state(records: DataFrame) -> DataFrame:
    """Latest image of each source row per topic; a final delete removes the row."""
    return current_rows(records).select("topic", "id", "value")


def current_rows(records: DataFrame) -> DataFrame:
    """``current_state`` with the place (partition, offset) of the message that gave each image.

    The last change per (topic, id) is an aggregate, so a row updated very
    often is reduced map-side before the shuffle.
    """
    last = last_per_key(keyed_changes(records), ["route", "id"], ["batch_id", "offset", "partition"],
                        ["route", "id", "batch_id", "offset", "partition", "change_type", "value"])
    return (last.where(F.coalesce(F.col("change_type"), F.lit("")) != "delete")
            .select(F.col("route").alias("topic"), "id", "value", "partition", "offset"))


def capture_lag(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Delay from a change's commit (envelope ``ts``) to its arrival on the topic.

    Per target topic and processing date: routed messages with a change time,
    and the median, 99th percentile and largest delay in milliseconds.
    ``percentile_approx`` keeps a mergeable summary per group, so a busy table
    is summarised map-side.
    """
    rows = distinct_messages(decode_envelopes(records).where(
        F.col("reject_reason").isNull() & F.col("change_ts").isNotNull())
        .select("topic", "partition", "offset", "target_topic", "proc_date",
                (T.epoch_ms(F.col("timestamp")) - F.col("change_ts") * 1000).alias("lag_ms")))
    q = F.percentile_approx("lag_ms", [0.5, 0.99], accuracy)
    return (rows.groupBy(F.col("target_topic").alias("topic"), "proc_date")
            .agg(F.count(F.lit(1)).alias("messages"), q.alias("q"), F.max("lag_ms").alias("max_lag_ms"))
            .select("topic", "proc_date", "messages", F.col("q")[0].alias("p50_lag_ms"),
                    F.col("q")[1].alias("p99_lag_ms"), "max_lag_ms"))


def payload_schema(records: DataFrame) -> DataFrame:
    """Members of each topic's rows with their JSON types, and how often and when each type was seen.

    A new member, or one with a second type, shows that a source table
    changed.  Counts are combined on the map side, so a busy table reaches the
    shuffle as one row per member, type and task.
    """
    written = F.from_json("envelope", "data map<string,string>")["data"]   # numbers as they stand in the message
    rows = distinct_messages(_valid(records).where(J.is_object(F.col("data"))).select(
        "topic", "partition", "offset", "timestamp", F.col("target_topic").alias("route"), "data", F.map_entries(written).alias("written"))
        .select("topic", "partition", "offset", "timestamp", "route", J.member_types(F.col("data"), F.col("written")).alias("types")))
    return (rows.select("route", "timestamp", F.explode("types").alias("t")).groupBy(F.col("route").alias("topic"), "t.member", "t.json_type")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))
