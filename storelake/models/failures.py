"""Predict which working devices are about to fail."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    log2,
    struct,
    unix_date,
    when,
)

from storelake.functions.columns import indicator, safe_divide
from storelake.functions.retail import FAILED_STATUS, WARNING_STATUS
from storelake.functions.times import day_of
from storelake.models.features import (
    normalize_label,
    round_to_step,
    quantized_celsius,
    with_rolling_baseline,
)
from storelake.models.forest import label_probability, with_class_probabilities
from storelake.models.readings import CUTOFF
from storelake.plans.cleaning import parse_readings
from storelake.runtime import materialize
from storelake.schemas import DEVICE_KEY
from storelake.sources.datasets import read_dataset

# Quantization step for each model feature.
_FEATURE_STEPS = {
    "log_readings": 1.0,
    "mean_warmth": 1.0,
    "last_warmth": 1.0,
    "recent_warmth": 1.0,
    "warning_share": 0.25,
    "recent_warning_share": 0.25,
    "active_days": 2.0,
}


def build_device_day_examples(readings: DataFrame, horizon_days: int) -> DataFrame:
    """Build an example per failure-free device-day, labelled by failure within ``horizon_days``.

    Features, including baseline temperatures, use only data up to and including that day.
    """
    parsed = parse_readings(
        readings, (*DEVICE_KEY, "reading_time"), ("devicestatus", "celsius")
    )
    celsius = quantized_celsius().alias("level")
    timestamped_celsius = when(celsius.isNotNull(), struct("reading_time", celsius))
    daily_stats = parsed.groupBy(
        day_of("reading_time").alias("reading_date"), *DEVICE_KEY
    ).agg(
        count("*").alias("readings"),
        count_if(col("devicestatus") == FAILED_STATUS).alias("failures"),
        count_if(normalize_label("devicestatus") == WARNING_STATUS).alias("warnings"),
        count(celsius).alias("measured"),
        avg(celsius).alias("mean_celsius"),
        F.max(timestamped_celsius)["level"].alias("last_celsius"),
    )
    baseline = col("usual_celsius")
    device_days = with_rolling_baseline(materialize(daily_stats)).withColumns(
        {
            "mean_warmth": col("mean_celsius") - baseline,
            "last_warmth": col("last_celsius") - baseline,
        }
    )
    device_window = Window.partitionBy(*DEVICE_KEY).orderBy(unix_date("reading_date"))
    recent_window = device_window.rangeBetween(-2, 0)
    label_window = device_window.rangeBetween(1, horizon_days)
    return device_days.withColumns(
        {
            "label": indicator(F.sum("failures").over(label_window) > 0),
            "log_readings": log2("readings"),
            "warning_share": safe_divide("warnings", "readings"),
            "recent_warmth": avg("mean_warmth").over(recent_window),
            "recent_warning_share": avg(safe_divide("warnings", "readings")).over(
                recent_window
            ),
            "active_days": count("*").over(device_window.rangeBetween(-13, 0)),
        }
    ).filter("failures = 0")


def predict_failure_risk(
    readings: DataFrame, cutoff: date, horizon_days: int = 2
) -> DataFrame:
    """Predict failure probability within the horizon for working device-days from ``cutoff`` on.

    Training data ends ``horizon_days`` before the cutoff so that labels do not leak later data.
    """
    features = {
        name: round_to_step(name, step) for name, step in _FEATURE_STEPS.items()
    }
    examples = materialize(
        build_device_day_examples(readings, horizon_days).withColumns(features)
    )
    reading_date = col("reading_date")
    train_df = examples.filter(reading_date < cutoff - timedelta(days=horizon_days))
    scored = with_class_probabilities(
        train_df, examples.filter(reading_date >= cutoff), list(features)
    )
    return scored.select(
        *DEVICE_KEY, "reading_date", "label", label_probability(1).alias("risk")
    )


def device_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict two-day failure risk from May 2024 onward for the readings in ``data_dir``."""
    return predict_failure_risk(
        read_dataset(spark, data_dir, "device_readings"), CUTOFF
    )
