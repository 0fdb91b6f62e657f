"""Exact ranks, medians and min-max scores within groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, log2, signum, when

from storelake.functions.columns import (
    ColumnOrName,
    as_column,
    first_match,
    zero_if_null,
    safe_divide,
)
from storelake.operators.joins import join_on
from storelake.operators.sequences import with_running_totals

_BUCKETS_PER_DOUBLING = 64


def log_bucket(value: ColumnOrName) -> Column:
    """Return an order-preserving logarithmic bucket about 1% wide, without scanning the data.

    The full range of doubles maps to about 130,000 buckets, which bounds each group's summary size.
    """
    value = as_column(value).cast("double")
    return floor(signum(value) * log2(F.abs(value) + 1) * _BUCKETS_PER_DOUBLING)


def _cumulative_value_counts(
    df: DataFrame, by: Sequence[str], measure: str
) -> DataFrame:
    """Count the rows equal to and the rows below each distinct value per group, nulls first."""
    counts = df.groupBy(*by, measure).agg(count("*").alias("rows"))
    return with_running_totals(counts, by, measure, log_bucket(measure), ["rows"])


def with_rank(df: DataFrame, by: Sequence[str], measure: str) -> DataFrame:
    """Add ``rank`` and ``percent_rank`` within each group, by descending ``measure``, nulls last.

    Both match the corresponding Spark window functions, without sorting a whole group in one task.
    """
    n_greater = col("rows_overall") - col("rows_before") - col("rows")
    ranks = _cumulative_value_counts(df, by, measure).select(
        *by,
        measure,
        (n_greater + 1).alias("rank"),
        zero_if_null(safe_divide(n_greater, col("rows_overall") - 1)).alias(
            "percent_rank"
        ),
    )
    return join_on(df, ranks, [*by, measure], "left")


def exact_median(df: DataFrame, by: Sequence[str], measure: str) -> DataFrame:
    """Compute each group's ``median`` of a non-null measure without holding the group in memory."""
    midpoint = col("rows_overall") / 2
    spans_midpoint = midpoint.between(
        col("rows_before"), col("rows_before") + col("rows")
    )
    middle_values = _cumulative_value_counts(df, by, measure).filter(spans_midpoint)
    return middle_values.groupBy(*by).agg(avg(measure).alias("median"))


def assign_tier(
    percent_rank: ColumnOrName, thresholds: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the first threshold at or above the rank, or else the last label."""
    rank = as_column(percent_rank)
    conditions = {
        label: rank <= threshold
        for threshold, label in zip(thresholds, labels[:-1], strict=True)
    }
    return first_match(conditions, labels[-1])


def with_min_max_norms(
    df: DataFrame, by: Sequence[str], if_constant: Mapping[str, float]
) -> DataFrame:
    """Add ``min_<m>``, ``max_<m>`` and ``<m>_norm`` (scaled to [0, 1]) for each measure ``m``.

    ``if_constant`` maps each measure to the normalised value to use when a group's minimum equals
    its maximum.
    """
    bounds = df.groupBy(*by).agg(
        *[F.min(measure).alias(f"min_{measure}") for measure in if_constant],
        *[F.max(measure).alias(f"max_{measure}") for measure in if_constant],
    )

    def normalize(measure: str) -> Column:
        low = col(f"min_{measure}")
        high = col(f"max_{measure}")
        scaled = safe_divide(col(measure) - low, high - low)
        return when(low == high, if_constant[measure]).otherwise(scaled)

    normalized = {f"{measure}_norm": normalize(measure) for measure in if_constant}
    return join_on(df, bounds, by, "left").withColumns(normalized)
