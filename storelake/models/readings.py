"""Classifiers that predict whether a device reading is anomalous and its anomaly type.

Both train on the labelled readings before a cutoff and score all other readings. Features come
only from the device, its status and its temperature, never from the flag or the anomaly type.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, substring_index

from storelake.functions.times import day_of
from storelake.models.features import normalize_label, with_temperature_deviation
from storelake.models.forest import (
    label_probability,
    predicted_label,
    with_class_probabilities,
)
from storelake.plans.cleaning import parse_readings
from storelake.schemas import DEVICE_KEY
from storelake.sources.datasets import read_dataset

CUTOFF = date(2024, 5, 1)

_OUTPUT_COLUMNS = (*DEVICE_KEY, "reading_time", "devicestatus", "temperature", "label")


def score_anomalies(readings: DataFrame, cutoff: date) -> DataFrame:
    """Predict anomaly probabilities for readings on or after ``cutoff`` or with no valid flag."""
    scored = _classify(readings, cutoff, label=col("flag"), relevant=lit(True))
    return scored.select(*_OUTPUT_COLUMNS, label_probability(1).alias("probability"))


def predict_anomaly_types(readings: DataFrame, cutoff: date) -> DataFrame:
    """Predict the most likely type for anomalies on or after ``cutoff`` or with no type."""
    label = nullif(substring_index("anomalytype", ":", 1), lit(""))
    scored = _classify(readings, cutoff, label, relevant=col("flag") == 1)
    return scored.select(*_OUTPUT_COLUMNS, predicted_label().alias("predicted_type"))


def _classify(
    readings: DataFrame, cutoff: date, label: Column, relevant: Column
) -> DataFrame:
    columns = (
        *DEVICE_KEY,
        "devicestatus",
        "temperature",
        "celsius",
        "flag",
        "anomalytype",
    )
    parsed = parse_readings(readings, required=["reading_time"], optional=columns)
    before_cutoff = day_of("reading_time") < cutoff
    features = with_temperature_deviation(
        parsed.filter(relevant), history=parsed.filter(before_cutoff)
    ).withColumns(
        {
            "label": label,
            "unmeasured": col("warmth").isNull(),
            "kind": normalize_label("devicetype"),
            "status": normalize_label("devicestatus"),
        }
    )
    is_training = before_cutoff & col("label").isNotNull()
    return with_class_probabilities(
        features.filter(is_training),
        features.filter(~is_training),
        ["warmth", "unmeasured"],
        ["kind", "status"],
    )


def reading_anomaly_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the readings in ``data_dir`` for anomalies, training on those before May 2024."""
    return score_anomalies(read_dataset(spark, data_dir, "device_readings"), CUTOFF)


def anomaly_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict types for the anomalies in ``data_dir``, training on those before May 2024."""
    return predict_anomaly_types(
        read_dataset(spark, data_dir, "device_readings"), CUTOFF
    )
