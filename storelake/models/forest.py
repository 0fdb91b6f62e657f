"""Random forest classification on deduplicated, count-weighted examples.

Features are coarsely quantized, so duplicate examples are common. They are aggregated in one pass
and their counts are used as sample weights: every row contributes, but training cost depends only
on the number of distinct examples. The model is independent of input row order.
"""

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_repeat,
    bit_get,
    col,
    desc,
    get,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    try_element_at,
    xxhash64,
)

from storelake.functions.columns import zero_if_null
from storelake.models.features import feature_vector
from storelake.runtime import ScratchDir

# A categorical feature is encoded as this many bits of its hash, which distinguishes values even
# at high cardinality.
_BITS_PER_CATEGORY = 32

# Tree depth and bin count scale with the number of classes.
_MIN_DEPTH, _MAX_DEPTH = 6, 30
_MIN_BINS = 32
_MIN_LEAF_ROWS = 5

# MLlib samples per partition to choose split points, so fix the partitioning for reproducibility.
_TRAINING_PARTITIONS = 8


def with_class_probabilities(
    train_df: DataFrame,
    predict_df: DataFrame,
    numeric_cols: Sequence[str],
    categories: Sequence[str] = (),
    seed: int = 0,
    max_classes: int = 1000,
) -> DataFrame:
    """Train on ``train_df`` and add ``chances``, a label-to-probability map, to ``predict_df``.

    ``numeric_cols`` and ``categories`` name the feature columns. Each distinct ``label`` is a
    class; the map is empty if there are none. More than ``max_classes`` labels raises
    ``ValueError`` instead of dropping classes.
    """
    with ScratchDir(train_df.sparkSession) as scratch:
        example_counts = scratch.save(
            train_df.groupBy("label", *numeric_cols, *categories).count()
        )
        totals = (
            example_counts.groupBy("label").agg(F.sum("count").alias("count")).dropna()
        )
        label_counts = dict(
            totals.orderBy(desc("count"), "label").limit(max_classes + 1).collect()
        )
        if len(label_counts) > max_classes:
            raise ValueError(
                f"over {max_classes} labels; is the label column free text?"
            )
        classes = lit(list(label_counts)).cast(
            f"array<{dict(train_df.dtypes)['label']}>"
        )
        if len(label_counts) < 2:
            constant_probabilities = array_repeat(lit(1.0), len(label_counts))
            return predict_df.withColumn(
                "chances", map_from_arrays(classes, constant_probabilities)
            )

        bits = range(_BITS_PER_CATEGORY)
        hash_bits = [
            bit_get(xxhash64(name), lit(bit)) for name in categories for bit in bits
        ]
        # Each split samples half the features. Repeat numeric ones so hash bits don't dominate.
        n_copies = _BITS_PER_CATEGORY // 8 if categories else 1
        features = feature_vector([*numeric_cols] * n_copies + hash_bits).alias(
            "features"
        )
        # Set the class count in the metadata, since MLlib infers at most 100 classes.
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(label_counts)}}
        label_index = (array_position(classes, col("label")) - 1).alias(
            "index", metadata=label_metadata
        )
        examples = (
            example_counts.repartition(_TRAINING_PARTITIONS, *example_counts.columns)
            .sortWithinPartitions(*example_counts.columns)
            .select(features, "count", label_index)
        )
        model = RandomForestClassifier(
            labelCol="index",
            weightCol="count",
            numTrees=20,
            maxDepth=min(
                max(_MIN_DEPTH, 2 * len(label_counts).bit_length()), _MAX_DEPTH
            ),
            maxBins=max(_MIN_BINS, 2 * len(label_counts)),
            impurity="entropy",
            minWeightFractionPerNode=min(
                _MIN_LEAF_ROWS / sum(label_counts.values()), 0.25
            ),
            featureSubsetStrategy="0.5",
            bootstrap=False,
            seed=seed,
        ).fit(examples.filter("index >= 0"))
    probabilities = map_from_arrays(classes, vector_to_array(col("probability")))
    scored = model.transform(predict_df.select("*", features))
    return scored.select(*predict_df.columns, probabilities.alias("chances"))


def label_probability(label: int | str) -> Column:
    """Return the probability of ``label`` from ``chances``, or 0 if it was unseen in training."""
    return zero_if_null(try_element_at("chances", lit(label)))


def predicted_label() -> Column:
    """Return the most probable label in ``chances``; ties go to the more frequent label."""
    probabilities = map_values("chances")
    max_position = array_position(probabilities, array_max(probabilities)).cast("int")
    return get(map_keys("chances"), max_position - 1)
