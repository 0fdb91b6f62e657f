"""Device status periods, outages and reliability. Devices are keyed by store id and device type."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    posexplode,
    when,
)

from storelake.functions.columns import zero_if_null, safe_divide
from storelake.functions.money import to_decimal_amount
from storelake.functions.retail import FAILED_STATUS
from storelake.functions.times import day_of, interval_seconds, time_bucket
from storelake.lake import Lake
from storelake.operators.calendar import get_active_days
from storelake.operators.sequences import (
    collapse_runs,
    with_lag_and_lead,
    with_running_totals,
)
from storelake.plans.cleaning import clean_sales, parse_readings
from storelake.runtime import materialize
from storelake.schemas import DEVICE_KEY, MATCH_KEY
from storelake.sources.datasets import read_landed_feeds, read_dataset

STATUS_HISTORY_TABLE = "device_status_history"

_READING_KEY = ("reading_time", *DEVICE_KEY)


def build_status_periods(readings: DataFrame) -> DataFrame:
    """Build each device's status history as contiguous, non-overlapping periods (SCD Type 2).

    The last period is open-ended. Timestamp ties resolve to the smallest status by code point.
    """
    statuses = (
        parse_readings(readings, required=(*_READING_KEY, "devicestatus"))
        .groupBy(*_READING_KEY)
        .agg(F.min("devicestatus").alias("devicestatus"))
    )
    bucket = time_bucket("reading_time")
    return collapse_runs(
        statuses, DEVICE_KEY, "reading_time", bucket, "devicestatus"
    ).select(
        *DEVICE_KEY,
        col("run_start").alias("valid_from"),
        col("run_end").alias("valid_to"),
        "devicestatus",
        col("run_length").alias("instants"),
    )


def find_outages(readings: DataFrame) -> DataFrame:
    """Return the periods from ``build_status_periods`` in which a device reported a failure."""
    return build_status_periods(readings).filter(col("devicestatus") == FAILED_STATUS)


def find_reporting_gaps(
    readings: DataFrame,
    as_of: datetime | None = None,
    timeout: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Find gaps in each device's readings, since a disconnected device cannot report a failure.

    A gap starts ``timeout`` after a reading and ends at the next one. The gap after a device's last
    reading is open-ended. Only gaps that start before ``as_of`` (UTC) are returned. ``as_of``
    defaults to the latest reading time on the feed's active days (see ``get_active_days``).
    """
    reading_times = parse_readings(readings, required=_READING_KEY).distinct()
    bucket = time_bucket("reading_time")
    if as_of:
        cutoff_time = lit(as_of.isoformat()).cast("timestamp_ntz")
    else:
        daily = reading_times.groupBy(day_of("reading_time").alias("day"))
        daily = materialize(daily.agg(F.max("reading_time").alias("last")))
        cutoff_time = (
            daily.join(get_active_days(daily, "day"), "day").agg(F.max("last")).scalar()
        )
    gaps = with_lag_and_lead(
        reading_times, DEVICE_KEY, "reading_time", bucket, ["reading_time"]
    ).select(
        *DEVICE_KEY,
        (col("reading_time") + timeout).alias("valid_from"),
        col("following.reading_time").alias("valid_to"),
    )
    return gaps.filter(col("valid_from") < least("valid_to", cutoff_time))


def reliability(
    readings: DataFrame, timeout: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compute failure count, downtime, mean time to repair (MTTR) and availability per device.

    A reported status is valid until the device's next reading, for at most ``timeout``.
    """
    statuses = (
        parse_readings(readings, required=(*_READING_KEY, "devicestatus"))
        .groupBy(*_READING_KEY)
        .agg(bool_or(col("devicestatus") == FAILED_STATUS).alias("down"))
    )
    with_neighbors = with_lag_and_lead(
        statuses,
        DEVICE_KEY,
        "reading_time",
        time_bucket("reading_time"),
        ["reading_time", "down"],
    )
    is_down = col("down")
    end_time = coalesce("following.reading_time", "reading_time")
    duration = interval_seconds(least(end_time - col("reading_time"), lit(timeout)))
    totals = with_neighbors.groupBy(*DEVICE_KEY).agg(
        count_if(is_down & ~col("previous.down").eqNullSafe(True)).alias("failures"),
        F.sum(duration).alias("observed"),
        zero_if_null(F.sum(when(is_down, duration))).alias("downtime"),
    )
    return totals.select(
        *DEVICE_KEY,
        "failures",
        col("observed").cast("double").alias("observed_seconds"),
        col("downtime").cast("double").alias("down_seconds"),
        safe_divide("downtime", "failures").alias("mean_repair_seconds"),
        safe_divide(col("observed") - col("downtime"), "observed").alias(
            "availability"
        ),
    )


def aggregate_sales_in_periods(sales: DataFrame, periods: DataFrame) -> DataFrame:
    """Aggregate a store's order count and revenue during each of its devices' ``periods``.

    To avoid a range join, sales and period boundaries are unioned into one timeline per store. A
    period's totals are the store's running totals at its end minus those at its start.
    """
    period_keys = [*DEVICE_KEY, "valid_from", "valid_to"]
    sales_totals = (
        clean_sales(sales, (*MATCH_KEY, "salesamount"))
        .dropna(subset=MATCH_KEY)
        .groupBy(*MATCH_KEY)
        .agg(
            count("*").alias("orders"),
            F.sum(to_decimal_amount("salesamount")).alias("sales"),
        )
    )
    boundary_cols = posexplode(array("valid_from", "valid_to")).alias(
        "is_end", "ordertime"
    )
    boundaries = periods.select(*period_keys, boundary_cols)
    timeline = materialize(
        sales_totals.unionByName(boundaries, allowMissingColumns=True)
    )
    running_totals = with_running_totals(
        timeline,
        ["storeid"],
        "ordertime",
        time_bucket("ordertime"),
        ["orders", "sales"],
    )

    def sum_in_period(measure: str) -> Column:
        prior_total = col(f"{measure}_before")
        end_total = when(col("valid_to").isNull(), col(f"{measure}_overall")).otherwise(
            prior_total
        )
        return F.sum(when(col("is_end") == 1, end_total).otherwise(-prior_total))

    return (
        running_totals.filter("is_end IS NOT NULL")
        .groupBy(*period_keys)
        .agg(
            sum_in_period("orders").alias("order_count"),
            sum_in_period("sales").cast("double").alias("total_sales"),
        )
    )


def device_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the status history table from the readings in ``data_dir`` and return its contents."""
    periods = build_status_periods(read_dataset(spark, data_dir, "device_readings"))
    return (
        Lake.for_one_run(spark).silver(STATUS_HISTORY_TABLE).overwrite(periods).read()
    )


def device_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reliability metrics per device from the readings in ``data_dir``."""
    return reliability(read_dataset(spark, data_dir, "device_readings"))


def sales_during_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate store sales during each device outage from the feeds in ``data_dir``."""
    sales, readings = read_landed_feeds(spark, data_dir)
    return aggregate_sales_in_periods(sales, find_outages(readings))


def sales_during_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate store sales in ``data_dir`` while a device had not reported for over 24 hours."""
    sales, readings = read_landed_feeds(spark, data_dir)
    return aggregate_sales_in_periods(sales, find_reporting_gaps(readings))
