"""Close each sales day after a grace period and record late orders as adjustments.

The stream's clock is the maximum ``enqueued_at`` seen so far, and each order is booked from its
earliest message. Both are derived from the messages, so the result does not depend on arrival order
or batch boundaries.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from storelake.functions.columns import zero_if_null
from storelake.functions.money import to_decimal_amount
from storelake.functions.parsing import parse_timestamp
from storelake.functions.times import day_of
from storelake.lake import Lake
from storelake.runtime import run_concurrently
from storelake.schemas import MESSAGE_ORDER
from storelake.sources.datasets import stream_dataset
from storelake.sources.messages import decode_messages
from storelake.streaming.sinks import process_stream
from storelake.tables.loads import Load
from storelake.tables.merges import (
    in_values,
    collect_distinct_periods,
    overwrite_periods,
    replace_rows,
)

BOOKED_ORDERS_TABLE = "booked_orders"
CLOSED_DAYS_TABLE = "closed_day_totals"
ADJUSTMENTS_TABLE = "late_order_adjustments"


def close_days(
    lake: Lake,
    messages: DataFrame,
    interval: str | None = None,
    grace_period: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Book orders by order date and publish each day's totals ``grace_period`` after it ends."""
    bookings = lake.silver(BOOKED_ORDERS_TABLE)
    totals = lake.gold(CLOSED_DAYS_TABLE)
    adjustments = lake.gold(ADJUSTMENTS_TABLE)
    order_updates = _get_earliest_messages(messages)

    def process_batch(batch: DataFrame, _: Load) -> None:
        booking_keys = batch.filter("orderid IS NOT NULL").select(
            "orderid", explode("claimed_days").alias("order_date")
        )
        replace_rows(bookings, booking_keys, _build_bookings(batch, grace_period))
        affected_days = collect_distinct_periods(booking_keys, "order_date")

        orders, day = bookings.read(), col("order_date")
        first_open_day = _get_max_date(
            batch, _first_open_day(col("clock"), grace_period)
        )
        last_published = _get_max_date(totals.read(), day)
        is_unpublished = lit(True) if last_published is None else day > last_published
        to_publish = orders.filter(
            (day < first_open_day) & (in_values(day, affected_days) | is_unpublished)
        )
        run_concurrently(
            lake.spark,
            lambda: overwrite_periods(
                adjustments, "order_date", affected_days, orders.filter("is_late")
            ),
            lambda: overwrite_periods(
                totals,
                "order_date",
                affected_days | collect_distinct_periods(to_publish, "order_date"),
                _aggregate_daily_totals(to_publish),
            ),
        )

    empty_bookings = _build_bookings(
        lake.spark.createDataFrame([], order_updates.schema), grace_period
    )
    for table in (bookings, adjustments):
        table.recover().create(empty_bookings.schema, lake.period_layout("order_date"))
    totals.recover().create(_aggregate_daily_totals(empty_bookings).schema)
    return process_stream(
        order_updates, lake.checkpoint(totals), process_batch, interval
    )


def _get_earliest_messages(messages: DataFrame) -> DataFrame:
    """Return each order's ``earliest`` message and the distinct order dates in its messages.

    ``claimed_days`` lists the dates that may hold a superseded booking. Every message is also added
    to the null-key group, which makes the global ``clock`` available in each batch.
    """
    decoded = decode_messages(
        messages,
        keep=MESSAGE_ORDER,
        columns=("orderid", "region", "salesamount", "ordertime"),
    ).withColumn("order_date", day_of(parse_timestamp("ordertime")))
    message = struct(*MESSAGE_ORDER, "region", "salesamount", "order_date")
    order_key = when(col("order_date").isNotNull(), col("orderid"))
    return (
        decoded.withColumn("orderid", explode(array(order_key, lit(None))))
        .groupBy("orderid")
        .agg(
            F.min(message).alias("earliest"),
            collect_set("order_date").alias("claimed_days"),
            F.max("enqueued_at").alias("clock"),
        )
    )


def _first_open_day(timestamp: Column, grace_period: timedelta) -> Column:
    return day_of(timestamp - grace_period)


def _get_max_date(df: DataFrame, date_col: Column) -> str | None:
    return df.agg(F.max(date_col).cast("string")).first()[0]


def _build_bookings(order_updates: DataFrame, grace_period: timedelta) -> DataFrame:
    orders = order_updates.filter("orderid IS NOT NULL").select("orderid", "earliest.*")
    is_late = col("order_date") < _first_open_day(col("enqueued_at"), grace_period)
    return orders.withColumn("is_late", is_late)


def _aggregate_daily_totals(orders: DataFrame) -> DataFrame:
    def build_measures(prefix: str, condition: Column) -> list[Column]:
        sales = zero_if_null(
            F.sum(when(condition, to_decimal_amount("salesamount")))
        ).cast("double")
        return [
            count_if(condition).alias(f"{prefix}_orders"),
            sales.alias(f"{prefix}_sales"),
        ]

    is_late = col("is_late")
    return orders.groupBy("order_date", "region").agg(
        *build_measures("on_time", ~is_late), *build_measures("late", is_late)
    )


def stream_closed_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the broker messages in ``data_dir`` and return the totals for all closed days."""
    lake = Lake.for_one_run(spark, partition_by_period=True)
    close_days(lake, stream_dataset(spark, data_dir, "sales_messages"))
    return lake.gold(CLOSED_DAYS_TABLE).read()
