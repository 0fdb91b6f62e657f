"""Delivery health checks for the message broker. Redelivered messages are counted once."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright

from storelake.functions.columns import first_match, safe_divide
from storelake.functions.parsing import parse_timestamp
from storelake.functions.times import day_of, interval_seconds
from storelake.operators.sequences import with_lag_and_lead
from storelake.schemas import MESSAGE_ORDER
from storelake.sources.datasets import read_dataset
from storelake.sources.messages import decode_messages

# Exclusive upper bound on the delay for each lateness band.
LATENESS_BANDS = {
    "early": timedelta(0),
    "under_minute": timedelta(minutes=1),
    "under_hour": timedelta(hours=1),
    "under_day": timedelta(days=1),
}

_SEQUENCE_BUCKET_BITS = 16


def compute_daily_lateness(messages: DataFrame) -> DataFrame:
    """Summarize the delay from order time to enqueue time, per enqueue date and lateness band."""
    decoded = decode_messages(messages, keep=MESSAGE_ORDER, columns=["ordertime"])
    delays = decoded.select(
        *MESSAGE_ORDER,
        (col("enqueued_at") - parse_timestamp("ordertime")).alias("delay")
    ).distinct()
    delay = col("delay")
    band_conditions = {
        name: delay < upper_bound for name, upper_bound in LATENESS_BANDS.items()
    }
    band = first_match({"unknown": delay.isNull(), **band_conditions}, "day_or_more")
    band_stats = delays.groupBy(
        day_of("enqueued_at").alias("enqueued_date"), band.alias("band")
    ).agg(count("*").alias("messages"), F.max(delay).alias("longest"))
    daily_total = F.sum("messages").over(Window.partitionBy("enqueued_date"))
    return band_stats.select(
        "enqueued_date",
        "band",
        "messages",
        safe_divide("messages", daily_total).alias("day_share"),
        interval_seconds("longest").cast("double").alias("max_delay_seconds"),
    )


def find_sequence_gaps(messages: DataFrame) -> DataFrame:
    """Find the ranges of sequence numbers missing between messages in each broker partition."""
    with_neighbors = with_lag_and_lead(
        messages.select(*MESSAGE_ORDER).distinct(),
        keys=["partition_id"],
        order="sequence_no",
        slot=shiftright("sequence_no", _SEQUENCE_BUCKET_BITS),
        columns=["sequence_no", "enqueued_at"],
    )
    current_seq = col("sequence_no")
    next_seq = col("following.sequence_no")
    return with_neighbors.filter(next_seq - 1 > current_seq).select(
        "partition_id",
        (current_seq + 1).alias("first_missing"),
        (next_seq - 1).alias("last_missing"),
        (next_seq - 1 - current_seq).alias("missing_count"),
        col("enqueued_at").alias("before_enqueued_at"),
        col("following.enqueued_at").alias("after_enqueued_at"),
    )


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lateness of a data directory's broker messages."""
    return compute_daily_lateness(read_dataset(spark, data_dir, "sales_messages"))


def broker_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sequence gaps in a data directory's broker partitions."""
    return find_sequence_gaps(read_dataset(spark, data_dir, "sales_messages"))
