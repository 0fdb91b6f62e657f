"""Device temperature baselines, spike detection and drift detection."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    avg,
    col,
    collect_list,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
)

from storelake.functions.columns import indicator, safe_divide
from storelake.functions.times import day_of, time_bucket
from storelake.operators.clipping import sigma_clip
from storelake.operators.ranking import exact_median
from storelake.operators.sequences import with_running_totals
from storelake.plans.cleaning import parse_readings
from storelake.schemas import DEVICE_KEY
from storelake.sources.datasets import read_dataset

# Floating-point tolerance: drift this close to a threshold is treated as equal to it.
_TOLERANCE = 1e-9


def find_spikes(
    readings: DataFrame,
    lookback: timedelta = timedelta(hours=168),
    threshold: float = 8,
) -> DataFrame:
    """Find distinct readings more than ``threshold`` degrees above their device's rolling mean.

    Each reading is added to the device's running totals at its timestamp and subtracted
    ``lookback`` later, so the totals just before a timestamp cover its lookback window. This needs
    a single sort, regardless of the number of readings in the window.
    """
    time = col("reading_time")
    temperature = col("exact_celsius")
    measurements = parse_readings(
        readings, (*DEVICE_KEY, "reading_time", "exact_celsius")
    ).distinct()
    events = measurements.withColumn("count", explode(lit([1, -1]))).withColumns(
        {
            "reading_time": when(col("count") == 1, time).otherwise(time + lookback),
            "sum": temperature * col("count"),
        }
    )
    running_totals = with_running_totals(
        events, DEVICE_KEY, "reading_time", time_bucket(time), ["count", "sum"]
    )
    count = col("count_before")
    total = col("sum_before")
    is_spike = (temperature - Decimal(str(threshold))) * count > total
    return running_totals.filter((col("count") == 1) & (count >= 2) & is_spike).select(
        *DEVICE_KEY,
        "reading_time",
        temperature.cast("double").alias("temperature"),
        count.alias("history_count"),
        safe_divide(total, count).alias("history_mean"),
    )


def compute_clipped_baselines(readings: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute each device's temperature mean and spread after sigma clipping removes outliers."""
    temperatures = parse_readings(readings, (*DEVICE_KEY, "celsius"))
    return sigma_clip(temperatures, DEVICE_KEY, "celsius", sigmas).withColumnRenamed(
        "mean", "baseline"
    )


def detect_drift(
    readings: DataFrame, allowance: float = 1.0, threshold: float = 10.0
) -> DataFrame:
    """Detect upward drift with a CUSUM of each device's daily mean temperature minus its median.

    The sum subtracts ``allowance`` degrees per day and is floored at zero. Exceeding ``threshold``
    triggers an alarm and resets it. The reset makes the calculation sequential, so it is a fold
    over an array with one value per day.
    """
    temperatures = parse_readings(readings, (*DEVICE_KEY, "reading_time", "celsius"))
    daily_series = (
        temperatures.groupBy(*DEVICE_KEY, day_of("reading_time").alias("reading_date"))
        .agg(avg("celsius").alias("mean"))
        .groupBy(*DEVICE_KEY)
        .agg(sort_array(collect_list(struct("reading_date", "mean"))).alias("days"))
    )

    def exceeds_threshold(drift: Column) -> Column:
        return drift > threshold + _TOLERANCE

    def update_cusum(acc: Column, daily_mean: Column) -> Column:
        prev_drift = try_element_at(acc, lit(-1))
        total = (
            when(~exceeds_threshold(prev_drift), prev_drift).otherwise(0.0)
            + daily_mean
            - median
            - allowance
        )
        return array_append(acc, when(total < _TOLERANCE, 0.0).otherwise(total))

    median = col("median")
    return (
        daily_series.hint("merge")
        .join(exact_median(temperatures, DEVICE_KEY, "celsius"), list(DEVICE_KEY))
        .withColumn(
            "drift", aggregate("days.mean", array().cast("array<double>"), update_cusum)
        )
        .select(*DEVICE_KEY, inline(arrays_zip("days", "drift")))
        .select(
            *DEVICE_KEY,
            "days.reading_date",
            col("days.mean").alias("mean_temperature"),
            "drift",
            indicator(exceeds_threshold(col("drift"))).alias("alarm"),
        )
    )


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings in ``data_dir`` over 8 degrees above their device's trailing 7-day mean."""
    return find_spikes(read_dataset(spark, data_dir, "device_readings"))


def temperature_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's baseline temperature from the readings in ``data_dir``."""
    return compute_clipped_baselines(read_dataset(spark, data_dir, "device_readings"))


def temperature_drift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily drift and alarms per device from the readings in ``data_dir``."""
    return detect_drift(read_dataset(spark, data_dir, "device_readings"))
