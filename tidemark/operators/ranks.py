"""Exact values at a rank of large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DIGIT = 21  # a bigint is read as three digits of 21 bits


def value_at_share(rows: DataFrame, keys: Sequence[str], value: str, percent: int) -> DataFrame:
    """(keys, value): of each group's n non-null bigint values, the one at rank ceil(percent / 100 * n).

    The value is found digit by digit: a group is counted by its highest digit,
    then only the values that share the digit of the wanted rank are counted by
    the next one.  So no task sorts a group, however many rows or different
    values it has.  Null keys form groups.
    """
    left = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    group = F.struct(*keys)
    left = left.select(group.alias("_g"), value, "_n", F.lit(None).cast("bigint").alias("_rank"))
    for shift in (2 * _DIGIT, _DIGIT, 0):
        digit = F.shiftright(value, shift) if shift == 2 * _DIGIT else F.shiftright(value, shift).bitwiseAND(F.lit((1 << _DIGIT) - 1))
        counted = left.withColumn("_d", digit)
        per_digit = counted.groupBy("_g", "_d").agg(F.sum("_n").alias("_m"), F.max("_rank").alias("_rank"))
        whole = Window.partitionBy("_g")
        upto = F.sum("_m").over(whole.orderBy("_d"))
        # Integers, as 0.95 has no exact double.
        wanted = F.coalesce("_rank", F.ceil((F.sum("_m").over(whole) * percent).cast("decimal(38,0)") / 100).cast("bigint"))
        found = (per_digit.select("_g", "_d", "_m", upto.alias("_upto"), wanted.alias("_wanted"))
                 .where((F.col("_upto") >= F.col("_wanted")) & (F.col("_upto") - F.col("_m") < F.col("_wanted")))
                 .select("_g", "_d", (F.col("_wanted") - F.col("_upto") + F.col("_m")).alias("_rank")))
        left = counted.drop("_rank").join(found, ["_g", "_d"]).select("_g", value, "_n", "_rank")
    return left.select("_g.*", value)
