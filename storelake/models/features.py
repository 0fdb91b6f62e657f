"""Features shared by the device models. Baselines are computed only from the supplied history."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    percentile,
    trim,
    unix_date,
    upper,
    when,
)

from storelake.functions.columns import ColumnOrName, as_column, zero_if_null
from storelake.operators.joins import join_on
from storelake.runtime import materialize
from storelake.schemas import DEVICE_KEY

# Temperatures outside this range are treated as sensor errors.
PLAUSIBLE_CELSIUS = (-40.0, 125.0)

# Quantization step for temperatures. It limits a device to a few hundred distinct values, and its
# multiples sum without floating-point error in any order.
CELSIUS_STEP = 0.5

# Number of readings at which a device's median has the same weight as its device type's median.
_PRIOR_READINGS = 5


def round_to_step(value: ColumnOrName, step: float) -> Column:
    """Round a number to the nearest multiple of ``step``."""
    return floor(as_column(value) / step + 0.5) * step


def normalize_label(text: ColumnOrName) -> Column:
    """Trim and uppercase a label."""
    return upper(trim(text))


def quantized_celsius() -> Column:
    """Return ``celsius`` rounded to ``CELSIUS_STEP``, or null if outside the plausible range."""
    return when(
        col("celsius").between(*PLAUSIBLE_CELSIUS),
        round_to_step("celsius", CELSIUS_STEP),
    )


def with_temperature_deviation(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``warmth``: a reading's temperature minus its device's baseline in ``history``.

    The baseline of a device with few readings is shrunk toward the median of its device type, and
    an unseen device falls back to that median. Out-of-range readings get null.
    """
    celsius = quantized_celsius()
    device_type = normalize_label("devicetype").alias("_kind")
    histogram = (
        history.groupBy(*DEVICE_KEY, celsius.alias("level"))
        .count()
        .dropna(subset="level")
    )
    device_medians = materialize(
        histogram.groupBy(*DEVICE_KEY).agg(
            percentile("level", 0.5, col("count")).alias("_own"),
            F.sum("count").alias("_seen"),
        )
    )
    type_medians = device_medians.groupBy(device_type).agg(
        percentile("_own", 0.5, col("_seen")).alias("_usual")
    )
    with_type_median = join_on(
        readings.select("*", device_type), type_medians, ["_kind"], "left"
    )
    return join_on(with_type_median, device_medians, DEVICE_KEY, "left").select(
        *readings.columns, (celsius - _baseline_celsius()).alias("warmth")
    )


def with_rolling_baseline(device_days: DataFrame, window_days: int = 60) -> DataFrame:
    """Add the baseline ``usual_celsius``, computed over each day and the previous ``window_days``.

    ``device_days`` needs ``reading_date``, ``mean_celsius`` and the measurement count ``measured``.
    """

    def trailing_window(*keys: str) -> WindowSpec:
        window = Window.partitionBy(*keys).orderBy(unix_date("reading_date"))
        return window.rangeBetween(-window_days, 0)

    median = percentile(
        round_to_step("mean_celsius", CELSIUS_STEP), 0.5, col("measured")
    )
    with_type = device_days.withColumn("_kind", normalize_label("devicetype"))
    type_medians = (
        with_type.groupBy("_kind", "reading_date")
        .agg(median.alias("mean_celsius"), F.sum("measured").alias("measured"))
        .select(
            "_kind",
            "reading_date",
            median.over(trailing_window("_kind")).alias("_usual"),
        )
    )
    device_window = trailing_window(*DEVICE_KEY)
    device_medians = with_type.withColumns(
        {
            "_own": median.over(device_window),
            "_seen": F.sum("measured").over(device_window),
        }
    )
    with_type_median = join_on(device_medians, type_medians, ["_kind", "reading_date"])
    return with_type_median.select(
        *device_days.columns, _baseline_celsius().alias("usual_celsius")
    )


def _baseline_celsius() -> Column:
    """Blend device median ``_own`` and type median ``_usual``, weighted by the count ``_seen``."""
    device_weight = col("_seen") / (col("_seen") + _PRIOR_READINGS)
    baseline = col("_usual") + zero_if_null(
        device_weight * (col("_own") - col("_usual"))
    )
    return round_to_step(baseline, CELSIUS_STEP)


def feature_vector(features: Sequence[ColumnOrName]) -> Column:
    """Assemble numeric and boolean columns into an MLlib vector, replacing nulls with 0."""
    return array_to_vector(
        array(
            *[zero_if_null(as_column(feature).cast("double")) for feature in features]
        )
    )
