"""Cluster stores by their sales and anomaly patterns using k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stddev_pop, struct, weekday

from storelake.functions.columns import indicator, zero_if_null
from storelake.models.features import feature_vector
from storelake.plans.facts import archived_facts
from storelake.runtime import materialize, run_concurrently

_SATURDAY = 5


def build_store_profiles(facts: DataFrame, min_rows: int = 10) -> DataFrame:
    """Compute four clustering features for each store with at least ``min_rows`` fact rows."""
    features = {
        "weekend_share": indicator(weekday("order_date") >= _SATURDAY),
        "electronics_share": indicator(col("productcategory") == "Electronics"),
        "anomaly_share": indicator(col("anomalyflag_sales") == 1),
        "mean_quantity": zero_if_null("quantity"),
    }
    return (
        facts.filter("storeid IS NOT NULL")
        .groupBy("storeid")
        .agg(
            count("*").alias("rows"),
            *[avg(expr).alias(name) for name, expr in features.items()]
        )
        .filter(col("rows") >= min_rows)
        .drop("rows")
    )


def segment_stores(
    profiles: DataFrame, n_segments: int = 4, n_restarts: int = 3
) -> DataFrame:
    """Assign a ``segment`` to each store, standardising features so they have equal weight.

    Runs k-means to convergence from several seeds and keeps the model with the lowest cost.
    """
    profiles = materialize(profiles)
    feature_columns = [name for name in profiles.columns if name != "storeid"]
    stats = profiles.agg(
        *[
            struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
            for name in feature_columns
        ]
    ).first()
    scaled = [
        (col(name) - mean) / stddev
        for name, (mean, stddev, has_variance) in zip(
            feature_columns, stats, strict=True
        )
        if has_variance
    ]
    if not scaled:
        return profiles.withColumn("segment", lit(0))
    features = profiles.withColumn("features", feature_vector(scaled))

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=n_segments, seed=seed, tol=0.0, maxIter=300, predictionCol="segment"
        )
        return kmeans.fit(features)

    models = run_concurrently(
        profiles.sparkSession, *[partial(fit, seed) for seed in range(n_restarts)]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("features")


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four segments using the fact archive in ``data_dir``."""
    return segment_stores(build_store_profiles(archived_facts(spark, data_dir)))
