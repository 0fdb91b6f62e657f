"""Detect anomalous device-days that have no flagged readings.

Each day has five symptom features: high temperature, low temperature, warning or failure rate,
excess reading volume, and an unusually long gap since the previous report. Baselines are computed
per device type from unflagged days, and a day's score is the Euclidean norm of its positive
z-scores. Flags are never used as a feature.
"""

import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lag,
    lit,
    log2,
    sqrt,
    stddev_pop,
)

from storelake.functions.columns import first_match, indicator, safe_divide
from storelake.functions.retail import FAILED_STATUS, WARNING_STATUS
from storelake.functions.times import day_of
from storelake.models.features import normalize_label, with_temperature_deviation
from storelake.operators.joins import join_on
from storelake.operators.ranking import with_rank
from storelake.plans.cleaning import parse_readings
from storelake.runtime import materialize
from storelake.schemas import DEVICE_KEY
from storelake.sources.datasets import read_dataset

# Minimum standard deviation per symptom, so a low-variance history does not inflate small changes.
_MIN_SPREADS = {
    "heat": 0.5,
    "chill": 0.5,
    "trouble_share": 0.05,
    "chatter": 1.0,
    "silence": 1.0,
}


def compute_daily_symptoms(readings: DataFrame) -> DataFrame:
    """Return one row per device-day with its symptoms and whether any reading was ``flagged``."""
    parsed = parse_readings(
        readings, (*DEVICE_KEY, "reading_time"), ("devicestatus", "celsius", "flag")
    )
    is_unhealthy = normalize_label("devicestatus").isin(WARNING_STATUS, FAILED_STATUS)
    device_days = (
        with_temperature_deviation(parsed, history=parsed)
        .groupBy(*DEVICE_KEY, day_of("reading_time").alias("reading_date"))
        .agg(
            count("*").alias("readings"),
            (count_if(col("flag") == 1) > 0).alias("flagged"),
            F.max("warmth").alias("heat"),
            (-F.min("warmth")).alias("chill"),
            avg(indicator(is_unhealthy)).alias("trouble_share"),
        )
    )
    device_window = Window.partitionBy(*DEVICE_KEY)
    previous_date = lag("reading_date").over(device_window.orderBy("reading_date"))
    avg_readings = avg("readings").over(device_window)
    return device_days.withColumn(
        "gap", datediff("reading_date", previous_date)
    ).select(
        *device_days.columns,
        ((col("readings") - avg_readings) / sqrt(avg_readings)).alias("chatter"),
        log2(safe_divide("gap", avg("gap").over(device_window))).alias("silence"),
    )


def rank_suspect_days(readings: DataFrame) -> DataFrame:
    """Return unflagged device-days with ``fault_score``, ``main_symptom`` and ``fault_rank``."""
    unflagged = compute_daily_symptoms(readings).filter("NOT flagged").drop("flagged")
    device_days = materialize(unflagged).withColumn(
        "kind", normalize_label("devicetype")
    )
    baselines = device_days.groupBy("kind").agg(
        *[avg(name).alias(f"{name}_mean") for name in _MIN_SPREADS],
        *[stddev_pop(name).alias(f"{name}_spread") for name in _MIN_SPREADS],
    )

    def clipped_z_score(name: str) -> Column:
        stddev = greatest(f"{name}_spread", lit(_MIN_SPREADS[name]))
        return greatest((col(name) - col(f"{name}_mean")) / stddev, lit(0.0))

    z_scores = {name: clipped_z_score(name) for name in _MIN_SPREADS}
    max_z_score = greatest(*z_scores.values())
    is_main_symptom = {
        name: (z == max_z_score) & (max_z_score > 0) for name, z in z_scores.items()
    }
    distance = sqrt(functools.reduce(operator.add, [z**2 for z in z_scores.values()]))
    scored = join_on(device_days, baselines, ["kind"]).select(
        *unflagged.columns,
        first_match(is_main_symptom).alias("main_symptom"),
        F.round(distance, 4).alias("fault_score"),
    )
    ranked = with_rank(materialize(scored), [], "fault_score")
    return ranked.select(*scored.columns, col("rank").alias("fault_rank"))


def unlabelled_fault_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank unflagged device-days by fault score for the readings in ``data_dir``."""
    return rank_suspect_days(read_dataset(spark, data_dir, "device_readings"))
