"""Streaming device aggregates: a status board and sliding-window anomaly alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, window
from pyspark.sql.streaming import StreamingQuery

from storelake.functions.columns import safe_divide
from storelake.functions.retail import UNKNOWN_STATUS
from storelake.functions.times import day_of, since_epoch
from storelake.lake import Lake
from storelake.plans.cleaning import parse_readings
from storelake.schemas import DEVICE_KEY
from storelake.sources.datasets import stream_dataset
from storelake.streaming.sinks import upsert_stream

STATUS_BOARD_TABLE = "device_status_board"
ALERTS_TABLE = "store_anomaly_alerts"


def track_device_status(
    lake: Lake, readings: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain one row per device with its latest status and anomaly by event time."""
    parsed_readings = parse_readings(
        readings,
        required=(*DEVICE_KEY, "reading_time"),
        optional=("devicestatus", "flag"),
    )
    status_by_recency = struct(
        (-since_epoch("reading_time")).alias("age"),
        coalesce("devicestatus", lit(UNKNOWN_STATUS)).alias("status"),
    )
    device_status = parsed_readings.groupBy(*DEVICE_KEY).agg(
        F.max("reading_time").alias("last_seen_at"),
        F.min(status_by_recency)["status"].alias("devicestatus"),
        F.max(when(col("flag") == 1, col("reading_time"))).alias("last_anomaly_at"),
        count("*").alias("readings"),
    )
    table = lake.gold(STATUS_BOARD_TABLE)
    return upsert_stream(
        device_status, table, lake.checkpoint(table), DEVICE_KEY, interval=interval
    )


def track_anomaly_windows(
    lake: Lake,
    readings: DataFrame,
    interval: str | None = None,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Maintain one alert per store and sliding window that contains an anomalous reading."""
    parsed_readings = parse_readings(
        readings, required=("storeid", "reading_time"), optional=("flag",)
    )
    alerts = (
        parsed_readings.groupBy("storeid", window("reading_time", length, slide))
        .agg(count("*").alias("readings"), F.sum("flag").alias("anomalies"))
        .filter("anomalies > 0")
        .select(
            "storeid",
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "readings",
            "anomalies",
            safe_divide("anomalies", "readings").alias("anomaly_rate"),
            day_of("window.start").alias("start_date"),
        )
    )
    table = lake.gold(ALERTS_TABLE)
    keys = ("storeid", "window_start")
    partition_cols = lake.period_layout("start_date")
    return upsert_stream(
        alerts, table, lake.checkpoint(table), keys, partition_cols, interval
    )


def stream_device_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings in ``data_dir`` and return the device status table."""
    lake = Lake.for_one_run(spark)
    track_device_status(lake, stream_dataset(spark, data_dir, "device_readings"))
    return lake.gold(STATUS_BOARD_TABLE).read()


def stream_store_anomaly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings in ``data_dir`` and return the alerts table."""
    lake = Lake.for_one_run(spark, partition_by_period=True)
    track_anomaly_windows(lake, stream_dataset(spark, data_dir, "device_readings"))
    return lake.gold(ALERTS_TABLE).read().drop("start_date")
