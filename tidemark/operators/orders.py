"""Typed order records from routed change rows, and their enrichment.

The wide order row follows the order schema of the warehouse: eleven fields
decoded from the change payload, the creation date and hour, a first-order
flag, the province's name and codes, and the buyer's gender and age band.
The derivation rules are this library's:

* ``create_date``/``create_hour`` are read from ``create_time`` when it has
  the form ``yyyy-MM-dd HH:mm:ss`` (no zone shift), else null.
* A user's first order is the smallest by (create moment, id), unreadable
  creation times last; every record of that order is flagged ``'1'``.
* Age is the difference of ``yyyyMMdd`` integers divided by 10000, rounded
  down, banded ``<=20``, ``21-30``, ``>30``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import jsonval as J
from tidemark.functions.ages import age_group, completed_years, yyyymmdd, yyyymmdd_of_text
from tidemark.operators.fence import computed_once
from tidemark.schemas import ORDER_COLUMNS

ORDER_TOPIC = "ODS_ORDER_INFO"
_CREATE_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_INT_FIELDS = ("id", "province_id", "user_id")
_AMOUNT_FIELDS = ("final_total_amount", "benefit_reduce_amount", "original_total_amount", "feight_fee")
_TEXT_FIELDS = ("order_status", "expire_time", "create_time", "operate_time")


def typed_orders(data: DataFrame, data_col: str = "data", keep=("partition", "offset")) -> DataFrame:
    """Decode order payloads (a Variant object column) into typed columns."""
    d = F.col(data_col)
    fields = {}
    for f in ORDER_COLUMNS:
        if f in _INT_FIELDS:
            fields[f] = J.integer_or_digits
        elif f in _AMOUNT_FIELDS:
            fields[f] = J.number_or_numeric
        else:
            fields[f] = J.scalar_text
    members = data.select(*keep, *[J.member(d, f).alias(f"_{f}") for f in ORDER_COLUMNS])
    rows = members.select(*keep, *[conv(F.col(f"_{f}")).alias(f) for f, conv in fields.items()])
    well_formed = F.col("create_time").rlike(_CREATE_FORM)
    return computed_once(rows.select(
        "*", F.when(well_formed, F.substring("create_time", 1, 10)).alias("create_date"),
        F.when(well_formed, F.substring("create_time", 12, 2)).alias("create_hour")))


def first_order_flags(orders: DataFrame) -> DataFrame:
    """``if_first_order`` for each order record; impossible and unreadable creation times come last.

    The first order per user is an aggregate (min of a struct), combined on
    the map side.  The flag is joined on user and order id together, so the
    orders of one dominant buyer, or of none, spread over all tasks.
    """
    created = F.col("create_time")
    moment = F.when(created.rlike(_CREATE_FORM) & F.try_to_timestamp(created, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull(), created)
    candidates = orders.where(F.col("user_id").isNotNull() & F.col("id").isNotNull())
    firsts = (candidates.groupBy("user_id")
              .agg(F.min(F.struct(moment.isNull().alias("late"), moment.alias("m"), F.col("id")))
                   .alias("f"))
              .select("user_id", F.col("f.id").alias("id"), F.lit("1").alias("_first")))
    flag = F.when(F.col("user_id").isNotNull() & F.col("id").isNotNull(), F.coalesce("_first", F.lit("0")))
    return orders.join(firsts, ["user_id", "id"], "left").select(*orders.columns, flag.alias("if_first_order"))


PROVINCE_FIELDS = {"province_name": "name", "province_area_code": "area_code",
                   "province_iso_code": "iso_code", "province_iso_3166_2": "iso_3166_2"}

# Columns of the wide order table, in output order.
DECODED_COLUMNS = ["partition", "offset", *ORDER_COLUMNS, "create_date", "create_hour"]
WIDE_COLUMNS = [*DECODED_COLUMNS, "if_first_order", *PROVINCE_FIELDS, "user_age_group", "user_gender"]


def with_province(orders: DataFrame, provinces: DataFrame) -> DataFrame:
    """Attach province name and codes; unmatched orders keep null attributes."""
    dim = provinces.select(F.col("id").alias("_pid"),
                           *[F.col(src).alias(dst) for dst, src in PROVINCE_FIELDS.items()])
    return orders.join(dim, orders["province_id"] == dim["_pid"], "left").drop("_pid")


def with_buyer(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Attach the buyer's gender and age band at the order's creation date."""
    dim = users.select(F.col("id").alias("_uid"), F.col("gender").alias("user_gender"),
                       F.col("birthday").alias("_birthday"))
    joined = orders.join(dim, orders["user_id"] == dim["_uid"], "left")
    age = completed_years(yyyymmdd(F.col("_birthday")), yyyymmdd_of_text(F.col("create_date")))
    return joined.withColumn("user_age_group", age_group(age)).drop("_uid", "_birthday")
