"""As-of join: for each row, the latest event of the same key at or before its moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, events: DataFrame, key: str, moment: str, ties: list[str], name: str) -> DataFrame:
    """``rows`` with the struct ``name`` of the last of ``events`` with the same ``key`` at or before ``moment``.

    Both tables have the columns ``key`` and ``moment``.  Of events at one
    moment the largest by ``ties`` counts.  Rows are neither lost nor
    repeated; without such an event, or with a null key or moment, the struct
    is null.

    Rows and events are sorted together over the whole cluster, so a key with
    very many events fills several parts of that order instead of one task.
    Each part looks back by itself, and takes what came before it from one
    carried event for each part.  Sorting looks at its input twice, so rows and
    events are stored first, and what they are derived from is worked out once.
    """
    rows, events = rows.checkpoint(), events.checkpoint()
    fields = [c for c in events.columns if c != key]
    event = F.struct(*fields)
    no_row, no_event = (F.lit(None).cast(t) for t in (rows.select(F.struct("*")).schema[0].dataType, events.select(event).schema[0].dataType))
    order = [key, moment, "is_row", *[f"tie_{c}" for c in ties]]
    usable = F.col(key).isNotNull() & F.col(moment).isNotNull()
    asked = rows.where(usable).select(key, moment, F.lit(True).alias("is_row"), *[F.lit(None).cast(events.schema[c].dataType).alias(f"tie_{c}") for c in ties],
                                      F.struct("*").alias("row"), no_event.alias("event"))
    given = events.where(usable).select(key, moment, F.lit(False).alias("is_row"), *[F.col(c).alias(f"tie_{c}") for c in ties],
                                        no_row.alias("row"), event.alias("event"))
    parts = asked.unionByName(given).repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()

    seen = F.last("event", ignorenulls=True)
    inside = parts.withColumn("own", seen.over(Window.partitionBy("part", key).orderBy(*order[1:]))).where("is_row")
    # The last event of each part; a later part that begins with the same key starts from it.
    ends = parts.groupBy("part").agg(F.max(F.when(~F.col("is_row"), F.struct(*order, "event"))).alias("end"))
    carried = ends.select("part", F.last("end", ignorenulls=True).over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("end"))
    carried = carried.where("end IS NOT NULL").select("part", F.col(f"end.{key}").alias(key), F.col("end.event").alias("carried"))
    found = inside.join(carried, ["part", key], "left").select("row.*", F.coalesce("own", "carried").alias(name))
    return found.unionByName(rows.where(~usable).withColumn(name, no_event))
