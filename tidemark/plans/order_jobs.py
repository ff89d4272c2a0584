"""Batch jobs building and summarising the wide order table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.config import prepare_session, run_dir
from tidemark.functions import jsonval as J
from tidemark.functions.ages import age_group, completed_years, yyyymmdd
from tidemark.operators import cdc as C
from tidemark.operators import orders as O
from tidemark.operators import startup as S
from tidemark.operators.asof import latest_before
from tidemark.operators.fence import computed_once
from tidemark.operators.keyed import distinct_messages
from tidemark.plans.cdc_jobs import change_log
from tidemark.sinks.tables import read_partitioned, write_partitions, write_table
from tidemark.sources.archive import read_archive, read_table


def decode_order_changes(changes: DataFrame) -> DataFrame:
    """Routed order rows with a data object, typed; one per message."""
    rows = (C.decode_envelopes(changes)
            .where(F.col("reject_reason").isNull() & (F.col("target_topic") == O.ORDER_TOPIC)
                   & J.is_object(F.col("data"))))
    typed = O.typed_orders(rows, keep=("topic", "partition", "offset"))
    return distinct_messages(typed).select(*O.DECODED_COLUMNS)


def current_orders(changes: DataFrame) -> DataFrame:
    """The latest non-deleted image of each order, typed."""
    state = C.current_state(changes).where(F.col("topic") == O.ORDER_TOPIC)
    return O.typed_orders(state.select(J.parse_object(F.col("value")).alias("data")), keep=())


def order_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_order_changes(change_log(spark, tables_dir))


def _orders_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded order rows checkpointed to the shared folder.

    The first-order flag reads the orders twice (first order per user, then
    the flag per row); reading a checkpoint of the narrow typed rows avoids
    parsing every envelope twice and cuts the lineage.
    """
    return order_decode(spark, tables_dir).checkpoint()


def order_first_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    flagged = O.first_order_flags(_orders_once(spark, tables_dir))
    return flagged.select("partition", "offset", "id", "user_id", "if_first_order")


def _provinces(spark, tables_dir):
    return read_table(spark, tables_dir, "base_province")


def order_province_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    enriched = O.with_province(order_decode(spark, tables_dir), _provinces(spark, tables_dir))
    return enriched.select("partition", "offset", "id", "province_id", *O.PROVINCE_FIELDS)


def order_user_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    enriched = O.with_buyer(order_decode(spark, tables_dir), read_table(spark, tables_dir, "user_info"))
    return enriched.select("partition", "offset", "id", "user_id", "user_gender", "user_age_group")



def build_wide(changes: DataFrame, provinces: DataFrame, users: DataFrame) -> DataFrame:
    orders = decode_order_changes(changes).checkpoint()
    flagged = O.first_order_flags(orders)
    return O.with_buyer(O.with_province(flagged, provinces), users).select(*O.WIDE_COLUMNS)


def order_wide_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route changes to per-table topics, then write the wide order table."""
    changes = change_log(spark, tables_dir)
    write_partitions(C.routed(changes), run_dir(spark, "routed_changes"), ["topic"])
    wide = build_wide(changes, _provinces(spark, tables_dir), read_table(spark, tables_dir, "user_info"))
    path = run_dir(spark, "order_wide")
    write_table(wide, path, ["create_date"])
    return read_partitioned(spark, path, wide.schema)


def _gmv(amount: str = "final_total_amount"):
    exact = F.col(amount).try_cast("decimal(38,10)")
    return F.round(F.sum(exact), 2).cast("decimal(18,2)").alias("gmv")


def order_gmv_province_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = current_orders(change_log(spark, tables_dir))
    return orders.groupBy("create_date", "province_id").agg(F.count(F.lit(1)).alias("orders"), _gmv())


def first_order_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    flagged = O.first_order_flags(_orders_once(spark, tables_dir))
    return (flagged.where(F.col("if_first_order") == "1").groupBy("create_date")
            .agg(F.count_distinct("id").alias("first_orders")))


def order_age_gender_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = current_orders(change_log(spark, tables_dir))
    enriched = O.with_buyer(orders, read_table(spark, tables_dir, "user_info"))
    return (enriched.groupBy("create_date", "user_age_group", "user_gender")
            .agg(F.count(F.lit(1)).alias("orders"), _gmv()))


def province_order_top(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    orders = current_orders(change_log(spark, tables_dir)).where(
        F.col("create_date").isNotNull() & F.col("province_id").isNotNull())
    counts = orders.groupBy("create_date", "province_id").agg(F.count(F.lit(1)).alias("orders"))
    w = Window.partitionBy("create_date").orderBy(F.col("orders").desc(), F.col("province_id").asc())
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    names = _provinces(spark, tables_dir).select(F.col("id").alias("province_id"),
                                                 F.col("name").alias("province_name"))
    return (top.join(names, "province_id", "left")
            .select("create_date", F.col("rank").cast("int").alias("rank"), "province_id",
                    "province_name", "orders"))


def user_age_distribution(spark: SparkSession, tables_dir: str, as_of: str = "2026-05-31") -> DataFrame:
    prepare_session(spark)
    users = read_table(spark, tables_dir, "user_info")
    age = completed_years(yyyymmdd(F.col("birthday")), yyyymmdd(F.to_date(F.lit(as_of))))
    return (users.groupBy(age_group(age).alias("age_group"), "gender")
            .agg(F.count(F.lit(1)).alias("users")))


def order_amount_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of order value per creation date.

    ``percentile_approx`` keeps a mergeable summary per group (partial
    aggregation), with rank error at most 1/accuracy of the group size.
    """
    orders = current_orders(change_log(spark, tables_dir)).where(
        F.col("create_date").isNotNull() & F.col("final_total_amount").isNotNull())
    q = F.percentile_approx("final_total_amount", [0.5, 0.9, 0.99], 10_000)
    return (orders.groupBy("create_date").agg(q.alias("q"))
            .select("create_date", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def order_status_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders per creation date and status code: where each day's orders stand now."""
    orders = current_orders(change_log(spark, tables_dir))
    return orders.groupBy("create_date", "order_status").agg(F.count(F.lit(1)).alias("orders"))


ITEM_TOPIC, PAYMENT_TOPIC = "ODS_ORDER_DETAIL", "ODS_PAYMENT_INFO"
_ITEM_ORDER = ["order_status", "user_id", "province_id", "create_date", "if_first_order", "province_name", "user_gender", "user_age_group"]


def _members(rows: DataFrame, readers: dict, *keep: str) -> DataFrame:
    """Typed members of the JSON objects in ``value``, each object parsed once."""
    parsed = rows.select(*keep, J.parse_object(F.col("value")).alias("_o"))
    found = parsed.select(*keep, *[J.member(F.col("_o"), name).alias(name) for name in readers])
    return computed_once(found.select(*keep, *[read(F.col(name)).alias(name) for name, read in readers.items()]))


def order_item_wide_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each current order item with the attributes of its order; items of unknown or deleted orders keep nulls.

    An order's attributes come from the wide order row of the message that
    gave its current image.
    """
    changes = change_log(spark, tables_dir)
    current = C.current_rows(changes).where(F.col("topic").isin(ITEM_TOPIC, O.ORDER_TOPIC)).checkpoint()
    items = _members(current.where(F.col("topic") == ITEM_TOPIC), {
        "order_id": J.integer_or_digits, "sku_id": J.integer_or_digits, "sku_name": J.string_text,
        "order_price": J.number_or_numeric, "sku_num": J.integer_or_digits}, "id")
    wide = build_wide(changes, _provinces(spark, tables_dir), read_table(spark, tables_dir, "user_info"))
    orders = (current.where(F.col("topic") == O.ORDER_TOPIC).select(F.col("id").alias("order_id"), "partition", "offset")
              .join(wide.drop("id"), ["partition", "offset"]).select("order_id", *_ITEM_ORDER))
    found = items.join(orders, "order_id", "left").select("id", "order_id", "sku_id", "sku_name", "order_price", "sku_num", *_ITEM_ORDER)
    path = run_dir(spark, "order_item_wide")
    write_table(found, path)
    return spark.read.schema(found.schema).parquet(path)


def _cents(amount: str) -> Column:
    return F.round(F.col(amount), 2).try_cast("decimal(18,2)")


def reconcile(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare (id, order_status, final_total_amount) of orders with (order_id, total_amount) of payments.

    One row for each order id found on either side; payments without one share
    a row.  The first issue that holds is named: ``unknown_order``,
    ``missing_payment`` (the order is paid, shipped, received or refunded),
    ``unexpected_payment`` (it is unpaid or cancelled) or ``amount_differs``.
    """
    paid = payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("payments"), F.sum(_cents("total_amount")).cast("decimal(18,2)").alias("paid_amount"))
    due = orders.select("id", "order_status", _cents("final_total_amount").alias("order_amount"))
    n = F.coalesce("payments", F.lit(0).cast("bigint"))
    issue = (F.when(F.col("id").isNull(), "unknown_order")
             .when((n == 0) & F.col("order_status").isin("1002", "1004", "1005", "1006"), "missing_payment")
             .when((n > 0) & F.col("order_status").isin("1001", "1003"), "unexpected_payment")
             .when((n > 0) & ~F.coalesce(F.col("paid_amount") == F.col("order_amount"), F.lit(False)), "amount_differs"))
    return due.join(paid, due["id"] == paid["order_id"], "full").select(
        F.coalesce("order_id", "id").alias("order_id"), "order_status", "order_amount", n.alias("payments"), "paid_amount", issue.alias("issue"))


def order_payment_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find orders whose payments are missing, unexpected or differ, and payments without an order."""
    current = C.current_state(change_log(spark, tables_dir)).where(F.col("topic").isin(PAYMENT_TOPIC, O.ORDER_TOPIC)).checkpoint()
    orders = _members(current.where(F.col("topic") == O.ORDER_TOPIC),
                      {"order_status": J.scalar_text, "final_total_amount": J.number_or_numeric}, "id")
    payments = _members(current.where(F.col("topic") == PAYMENT_TOPIC),
                        {"order_id": J.integer_or_digits, "total_amount": J.number_or_numeric})
    return reconcile(orders, payments)


_STEP_TIMES = {"paid_at": "1002", "cancelled_at": "1003", "shipped_at": "1004", "received_at": "1005", "refunded_at": "1006"}


def order_lifecycle_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write when each order was created, paid, shipped, received, cancelled or refunded, deleted orders included.

    All times are minima and the last status is a maximum of a struct, so an
    order with very many changes is reduced before the shuffle.
    """
    rows = (C.decode_envelopes(change_log(spark, tables_dir))
            .where(F.col("reject_reason").isNull() & (F.col("target_topic") == O.ORDER_TOPIC) & J.is_object(F.col("data"))))
    orders = O.typed_orders(rows, keep=("partition", "offset", "batch_id", "change_type")).where(F.col("id").isNotNull())
    moment = lambda c: F.when(F.col(c).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
                              F.try_to_timestamp(F.col(c), F.lit("yyyy-MM-dd HH:mm:ss")))
    last = F.max(F.struct("batch_id", "offset", "partition", "order_status", "change_type"))
    found = orders.groupBy("id").agg(
        F.min(moment("create_time")).alias("created_at"),
        *[F.min(F.when(F.col("order_status") == status, moment("operate_time"))).alias(name) for name, status in _STEP_TIMES.items()],
        last.alias("last"))
    found = found.select("id", "created_at", "paid_at", "shipped_at", "received_at", "cancelled_at", "refunded_at", "last.order_status",
                         F.coalesce(F.col("last.change_type") == "delete", F.lit(False)).alias("deleted"))
    path = run_dir(spark, "order_lifecycle")
    write_table(found, path)
    return spark.read.schema(found.schema).parquet(path)


def order_channel_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with the channel, version and device of its buyer's last app start before it.

    User ids of starts are digit strings compared as numbers.  An order whose
    buyer, time or earlier start is unknown keeps null attributes.
    """
    created = F.when(F.col("create_date").isNotNull(), F.try_to_timestamp("create_time", F.lit("yyyy-MM-dd HH:mm:ss")))
    orders = current_orders(change_log(spark, tables_dir)).select(
        "id", "user_id", "create_date", "final_total_amount", F.unix_millis(created).alias("moment"))
    user = F.when(F.col("uid").rlike(r"^[0-9]+\z"), F.col("uid").try_cast("bigint"))
    starts = S.valid_startups(read_archive(spark, tables_dir, "startup_log"), dedup=False, fields=("mid", "uid", "ch", "vc"),
                              columns=("batch_id", "ts", "mid", "uid", "ch", "vc")).select(
        user.alias("user_id"), F.col("ts").alias("moment"), "batch_id", "offset", "partition", "mid", "ch", "vc")
    found = latest_before(orders, starts, "user_id", "moment", ["batch_id", "offset", "partition"], "start")
    return found.select("id", "user_id", "create_date", "final_total_amount", "start.mid", "start.ch", "start.vc",
                        (F.col("moment") - F.col("start.moment")).alias("gap_ms"))
