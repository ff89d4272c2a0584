"""Version history of source rows from their change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.cdc import keyed_changes

_ROW = ["route", "id"]
_ARRIVAL = ["batch_id", "offset", "partition"]


def row_history(records: DataFrame) -> DataFrame:
    """(topic, id, version, value, valid_from, valid_to): every image that a source row had, and when it held.

    A delete closes the open version; any other change opens one, unless its
    image equals the open one's as JSON.  ``valid_to`` is null while a version
    is open, so these rows are the current state.

    The changes are sorted by source row and arrival over the whole cluster.
    A row that changes very often fills several parts of that order, and each
    part is worked on by itself.  What a part must know of its neighbours is
    little, as only one row crosses each border.
    """
    part_row = ["part", *_ROW]
    changes = keyed_changes(records).select(*_ROW, *_ARRIVAL, "timestamp", "value",
                                            F.coalesce(F.col("change_type") == "delete", F.lit(False)).alias("deleted"))
    parts = (changes.repartitionByRange(*[F.col(c) for c in (*_ROW, *_ARRIVAL)])
             .withColumn("part", F.spark_partition_id()).checkpoint())
    in_part = Window.partitionBy(*part_row).orderBy(*_ARRIVAL)
    image = F.struct("deleted", "value")

    # The last change of each part is what the first one of the next part follows.
    ends = parts.groupBy("part").agg(F.min(F.struct(*_ROW)).alias("first"), F.max(F.struct(*_ROW, *_ARRIVAL, "deleted", "value")).alias("last"))
    borders = ends.select("part", "first", F.lag("last").over(Window.orderBy("part")).alias("last")).where(
        (F.col("first.route") == F.col("last.route")) & (F.col("first.id") == F.col("last.id"))).select(
        "part", "first.*", F.struct("last.deleted", "last.value").alias("carried")).checkpoint()
    followed = parts.withColumn("own", F.lag(image).over(in_part)).join(borders, part_row, "left").withColumn(
        "before", F.coalesce("own", "carried"))
    held = F.coalesce(~F.col("before.deleted"), F.lit(False))
    opens = ~F.col("deleted") & (~held | (F.col("before.value") != F.col("value")))
    steps = (followed.select(*part_row, *_ARRIVAL, "timestamp", "value", opens.alias("opens"), (F.col("deleted") & held).alias("closes"))
             .where("opens OR closes"))

    # Rows that cross a border take the number of their earlier versions and the next change's time from the other parts.
    crossing = (steps.join(borders.select(*_ROW).distinct(), _ROW, "left_semi").groupBy(*part_row)
                .agg(F.count_if("opens").alias("opened"), F.min(F.struct(*_ARRIVAL, "timestamp"))["timestamp"].alias("starts")))
    by_part = Window.partitionBy(*_ROW).orderBy("part")
    others = crossing.select(*part_row, F.sum("opened").over(by_part.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
                             F.lead("starts").over(by_part).alias("later"))
    numbered = steps.withColumns({
        "n": F.count_if("opens").over(in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "next": F.lead("timestamp").over(in_part)})
    return numbered.join(others, part_row, "left").where("opens").select(
        F.col("route").alias("topic"), "id", (F.col("n") + F.coalesce("earlier", F.lit(0))).alias("version"), "value",
        F.col("timestamp").alias("valid_from"), F.coalesce("next", "later").alias("valid_to"))
