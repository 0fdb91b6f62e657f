"""Sigma clipping: iteratively remove each group's outliers until none remain.

Rows are pre-aggregated into value counts, which leaves few rows per sensor. Each iteration uses
aggregations, so no group has to fit in one task, and only unconverged groups are processed again.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, least, lit, log2, max_by, sqrt

from storelake.operators.joins import join_on
from storelake.runtime import ScratchDir

# Prevents floating-point error from clipping a value that is exactly on a bound.
_TOLERANCE = 1e-9

# Scale factor that prevents overflow when summing doubles. Scaling by a power of two is exact.
_HEADROOM = 2.0**64


def sigma_clip(
    df: DataFrame, by: Sequence[str], value_column: str, sigmas: float = 3.0
) -> DataFrame:
    """Remove outliers beyond ``sigmas`` population standard deviations from each group's mean.

    ``value_column`` must be finite. Returns ``value_count``, ``kept_count``, ``rounds`` (the number
    of iterations that removed values), and the final ``mean`` and ``spread`` (standard deviation).
    """
    if sigmas <= 1:
        raise ValueError(
            "clipping at one standard deviation or less may discard every value"
        )
    results_dir = ScratchDir(df.sparkSession)
    iteration_stats = []
    with ScratchDir(df.sparkSession) as scratch:
        value_counts = scratch.advance(
            df.groupBy(*by, col(value_column).alias("value")).count()
        )
        for iteration in count():
            moments = results_dir.save(_compute_moments(value_counts, by, sigmas))
            iteration_stats.append(moments.withColumn("rounds", lit(iteration)))
            unconverged = moments.filter("least < low OR greatest > high").select(
                *by, "low", "high"
            )
            if unconverged.isEmpty():
                break
            inliers = join_on(value_counts, unconverged, by).filter(
                "value BETWEEN low AND high"
            )
            value_counts = scratch.advance(inliers.drop("low", "high"))
    final_stats = [
        max_by(name, "rounds").alias(name) for name in ("rounds", "mean", "spread")
    ]
    counts = [F.max("size").alias("value_count"), F.min("size").alias("kept_count")]
    return (
        reduce(DataFrame.union, iteration_stats).groupBy(*by).agg(*counts, *final_stats)
    )


def _compute_moments(
    value_counts: DataFrame, by: Sequence[str], sigmas: float
) -> DataFrame:
    value = col("value")
    frequency = col("count")
    mean = col("mean")
    weighted_mean = F.sum(value / _HEADROOM * frequency) / F.sum(frequency) * _HEADROOM
    exponent = least(floor(log2(F.max(F.abs(value)))), lit(1023))
    group_means = value_counts.groupBy(*by).agg(
        # Clamp the mean so that rounding error cannot shift it when all values are equal.
        least(greatest(weighted_mean, F.min(value)), F.max(value)).alias("mean"),
        F.pow(lit(2.0), exponent).alias("scale"),
    )
    # Scale deviations by the group's largest magnitude before squaring to avoid overflow.
    sum_squares = F.sum(
        frequency * F.pow(value / col("scale") - mean / col("scale"), 2)
    )
    moments = (
        join_on(value_counts, group_means, by)
        .groupBy(*by, "mean", "scale")
        .agg(
            F.sum(frequency).alias("size"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
            (sqrt(sum_squares / F.sum(frequency)) * col("scale")).alias("spread"),
        )
    )
    max_deviation = sigmas * col("spread") + _TOLERANCE
    return moments.withColumns(
        {"low": mean - max_deviation, "high": mean + max_deviation}
    )
