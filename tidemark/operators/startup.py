"""Validation and decoding of app start-up messages.

A start-up message is a JSON object with an epoch-millisecond ``ts`` and a
``common`` object describing the device (``mid``), user (``uid``), area
(``ar``), channel (``ch``) and app version (``vc``).  Producers are sloppy, so
decoding is lenient where the meaning is clear and rejects the rest with the
first failing reason:

``bad_json``        value null, empty, unparseable or not a JSON object
``bad_ts``          ts missing, not a JSON integer or digit string, or out of range
``missing_common``  common missing, or neither an object nor a string holding one
``missing_mid``     common.mid missing, null or empty
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.config import BATCH_INTERVAL_MS
from tidemark.functions import jsonval as J
from tidemark.functions import timefmt as T
from tidemark.operators.fence import computed_once
from tidemark.operators.keyed import distinct_messages
from tidemark.schemas import STARTUP_COLUMNS

REJECT_REASONS = ("bad_json", "bad_ts", "missing_common", "missing_mid")
DEVICE_FIELDS = ("mid", "uid", "ar", "ch", "vc")


def _event_ms(ts: Column) -> Column:
    k = J.kind(ts)
    t = J.text(ts)
    digits = ((k == "BIGINT") | (k == "STRING")) & t.rlike(r"^[0-9]+\z")
    return F.when(digits, t.try_cast("bigint"))


def decode_startups(records: DataFrame, tz: str | None = None,
                    batch_interval_ms: int = BATCH_INTERVAL_MS,
                    fields: tuple[str, ...] = DEVICE_FIELDS, with_value: bool = True,
                    also: Mapping[str, Callable[[Column], Column]] = MappingProxyType({})) -> DataFrame:
    """Decode every record; invalid ones keep a ``reject_reason``.

    ``dt``/``hr`` are the event date and hour of ``ts`` in UTC, or in zone
    ``tz`` when given.  ``batch_id`` and ``proc_date`` come from the record's
    broker timestamp, which stands for the processing clock.

    Decoding runs as a chain of projections, each reading the previous one's
    columns, so the message is parsed once and every member is extracted once
    per row (the optimizer does not inline a projection that would repeat
    such work).  ``fields`` names the device fields to extract (``mid`` is
    always extracted, for validation) and ``with_value`` keeps the raw value;
    the fence computes every column it carries, so queries ask for only what
    they use.  ``also`` adds columns worked out from the whole parsed message.
    """
    fields = ("mid", *[f for f in fields if f != "mid"])
    keep = ["topic", "partition", "offset", "timestamp"] + (["value"] if with_value else [])
    parsed = records.select(*keep, J.parse_object(F.col("value")).alias("_obj"))
    members = parsed.select(*keep, "_obj", J.member(F.col("_obj"), "ts").alias("_ts"),
                            J.member(F.col("_obj"), "common").alias("_common"))
    typed = members.select(*keep, "_obj", _event_ms(F.col("_ts")).alias("_ms"),
                           J.object_or_embedded(F.col("_common")).alias("_c"))
    extracted = typed.select(*keep, "_obj", "_ms", "_c",
                             *[J.member(F.col("_c"), f).alias(f"_{f}") for f in fields])
    flat = extracted.select(*keep, "_obj", "_c",
                         F.when(F.col("_ms") <= F.lit(T.MAX_EPOCH_MS), F.col("_ms")).alias("ts"),
                         *[J.scalar_text(F.col(f"_{f}")).alias(f) for f in fields],
                         *[read(F.col("_obj")).alias(name) for name, read in also.items()])
    reason = (F.when(F.col("_obj").isNull(), "bad_json")
              .when(F.col("ts").isNull(), "bad_ts")
              .when(F.col("_c").isNull(), "missing_common")
              .when(F.coalesce(F.col("mid"), F.lit("")) == "", "missing_mid"))
    arrival_ms = T.epoch_ms(F.col("timestamp"))
    wall_ms = T.local_ms(F.col("ts"), tz) if tz else F.col("ts")
    return computed_once(flat.select(*keep, "ts", reason.alias("reject_reason"), *fields, *also,
                                     T.batch_of(arrival_ms, batch_interval_ms).alias("batch_id"),
                                     T.utc_date(arrival_ms).alias("proc_date"),
                                     T.utc_date(wall_ms).alias("dt"),
                                     T.utc_hour(wall_ms).alias("hr"),
                                     F.lit("00").alias("mi")))


def valid_startups(records: DataFrame, tz: str | None = None, dedup: bool = True,
                   extra: tuple[str, ...] = (), fields: tuple[str, ...] = DEVICE_FIELDS,
                   columns: tuple[str, ...] | None = None) -> DataFrame:
    """Decoded start-up rows that pass validation, one per message when ``dedup``.

    ``fields`` limits the device fields decoded (``mid`` always is).
    ``columns`` keeps only these columns besides ``partition`` and ``offset``;
    the dedup compares whole rows, so keeping only what a query reads keeps
    its shuffle narrow.
    """
    rows = decode_startups(records, tz, fields=fields, with_value=False).where(
        F.col("reject_reason").isNull())
    wanted = STARTUP_COLUMNS if columns is None else ["partition", "offset", *columns]
    rows = rows.select("topic", *[c for c in wanted if c in rows.columns], *extra)
    if dedup:
        rows = distinct_messages(rows)
    return rows.drop("topic") if "topic" not in extra else rows


def rejected_startups(records: DataFrame, dedup: bool = True) -> DataFrame:
    """Messages failing validation with the first failing reason; value as given."""
    rows = (decode_startups(records, fields=()).where(F.col("reject_reason").isNotNull())
            .select("topic", "partition", "offset", "reject_reason", "value"))
    if dedup:
        rows = distinct_messages(rows)
    return rows.drop("topic")


def reject_summary(records: DataFrame) -> DataFrame:
    """Rejected messages per processing date and reason."""
    rows = (decode_startups(records, fields=(), with_value=False).where(F.col("reject_reason").isNotNull())
            .select("topic", "partition", "offset", "proc_date", "reject_reason"))
    return (distinct_messages(rows).groupBy("proc_date", "reject_reason")
            .agg(F.count(F.lit(1)).alias("messages")))


def duplicate_payloads(records: DataFrame) -> DataFrame:
    """Messages whose value repeats an earlier offset's value in the same partition.

    One partial aggregation per (topic, partition, value) finds the first
    offset and the number of copies; only payloads sent more than once are
    joined back, so the join's build side holds the re-sends alone and a
    payload repeated very often cannot pile up in one window task.
    """
    msgs = distinct_messages(records.where(F.col("value").isNotNull())
                             .select("topic", "partition", "offset", "value"))
    firsts = (msgs.groupBy("topic", "partition", "value")
              .agg(F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") > 1).drop("copies"))
    return (msgs.join(firsts, ["topic", "partition", "value"])
            .where(F.col("offset") > F.col("first_offset"))
            .select("partition", "offset", "first_offset"))
