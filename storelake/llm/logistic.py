"""Logistic regression on hashed n-grams, for one or more binary targets.

Training uses parallel stochastic gradient descent (Zinkevich et al., 2010): examples are split
into fixed-size shards, each task fits its shard with AdaGrad, and Spark averages the weights.
Sharding and example order are hash-based, so task retries are deterministic.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    lit,
    octet_length,
    pmod,
    posexplode,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from storelake.llm.batches import with_mapped_columns
from storelake.llm.ngrams import Features, HashedNgrams
from storelake.runtime import ScratchDir

MAX_LABELS = 1000
HELD_OUT_EVERY = 4

_SHARD_BYTES = 4 << 20
_MIN_EPOCHS, _MIN_STEPS = 4, 4000
_LEARNING_RATE = 0.5
# AdaGrad's initial sum of squared gradients. Keeps rare n-grams from overfitting to one example.
_INITIAL_ACCUMULATOR = 0.01


@dataclass(frozen=True)
class LogisticModel:
    """Fitted model. ``weights`` has a column per target and a row per bucket, then intercepts."""

    ngrams: HashedNgrams
    weights: np.ndarray

    def margins(self, text: str) -> np.ndarray:
        """Return the log odds of each target."""
        buckets, values = self.ngrams.of(text)
        values = values.astype(np.float32)
        return (values @ self.weights.take(buckets, axis=0) + self.weights[-1]).astype(
            float
        )


class HeldOutMargins(NamedTuple):
    """A model's margins on the held-out set, one row per example."""

    labels: list
    margins: np.ndarray


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray | float:
    """Convert log odds to a probability."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


class LabelledSample:
    """A stratified sample of at most ``rows_per_label`` texts per label, selected by id hash.

    ``labels`` has the columns ``id`` and ``label``, and ``texts`` has a ``text`` for each ``id``.
    Neither may contain nulls. Rows are deduplicated by id and label. Sampling uses only the ids, so
    only sampled texts are shuffled. Every fourth sampled row of each label is held out.
    """

    def __init__(
        self,
        labels: DataFrame,
        texts: DataFrame,
        rows_per_label: int,
        scratch: ScratchDir,
    ):
        labels = scratch.save(labels.distinct())
        label_counts = scratch.save(
            labels.groupBy("label").agg(count("*").alias("rows"))
        )
        self.rows_by_label = dict(
            label_counts.orderBy("label").limit(MAX_LABELS + 1).collect()
        )
        if len(self.rows_by_label) > MAX_LABELS:
            raise ValueError(f"the label column has over {MAX_LABELS} different values")

        # Prefilter each label to about twice its sample size to limit the ids one task collects.
        sample_key = shiftrightunsigned(xxhash64("id"), 11) / float(1 << 53)
        sorted_candidates = sort_array(
            collect_list(struct(sample_key.alias("draw"), "id"))
        )
        sampled_ids = (
            labels.join(broadcast(label_counts), "label")
            .filter(sample_key * col("rows") < 2 * rows_per_label + 100)
            .groupBy("label")
            .agg(F.slice(sorted_candidates, 1, rows_per_label).alias("drawn"))
            .select("label", posexplode("drawn.id").alias("rank", "id"))
        )
        self._rows = scratch.save(
            texts.join(broadcast(sampled_ids), "id")
            .groupBy("label", "rank")
            .agg(F.min("text").alias("text"))
        )
        self._is_held_out = col("rank") % HELD_OUT_EVERY == HELD_OUT_EVERY - 1

    def fit(
        self, targets: Mapping[object, Sequence[int]], ngrams: HashedNgrams
    ) -> LogisticModel:
        """Fit a model on the training split. ``targets`` maps each label to a 0/1 vector."""
        training = self._rows.filter(~self._is_held_out)
        n_rows, n_bytes = training.agg(count("*"), F.sum(octet_length("text"))).first()
        n_shards = n_bytes // _SHARD_BYTES + 1

        def fit_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("order")
            examples = [ngrams.of(text) for text in shard["text"].to_pylist()]
            y_true = np.array(
                [targets[label] for label in shard["label"].to_pylist()], np.float32
            )
            weights = _run_gradient_descent(examples, y_true, ngrams.n_buckets).ravel()
            nonzero = np.flatnonzero(weights)
            return pa.table(
                {"cell": nonzero, "share": weights[nonzero] * (len(shard) / n_rows)}
            )

        averaged = (
            training.withColumn("order", xxhash64("label", "rank"))
            .groupBy(pmod("order", lit(n_shards)).alias("shard"))
            .applyInArrow(fit_shard, "cell long, share float")
            .groupBy("cell")
            .agg(F.sum("share").cast("float").alias("weight"))
            .toArrow()
        )
        n_targets = len(next(iter(targets.values())))
        weights = np.zeros((ngrams.n_buckets + 1, n_targets), np.float32)
        weights.flat[averaged["cell"].to_numpy()] = averaged["weight"].to_numpy()
        return LogisticModel(ngrams, weights)

    def held_out(self, model: LogisticModel) -> HeldOutMargins:
        """Score the held-out examples."""
        scored = with_mapped_columns(
            self._rows.filter(self._is_held_out),
            [col("text")],
            "margins array<double>",
            lambda text: (model.margins(text),),
        )
        rows = sorted(scored.select("label", "rank", "margins").collect())
        margins = np.array([row.margins for row in rows]).reshape(
            -1, model.weights.shape[1]
        )
        return HeldOutMargins([row.label for row in rows], margins)


def _run_gradient_descent(
    examples: Sequence[Features], y_true: np.ndarray, n_buckets: int
) -> np.ndarray:
    weights = np.zeros((n_buckets + 1, y_true.shape[1]), np.float32)
    accumulator = np.full_like(weights, _INITIAL_ACCUMULATOR)
    for _ in range(max(_MIN_EPOCHS, math.ceil(_MIN_STEPS / len(examples)))):
        for features, target in zip(examples, y_true, strict=True):
            rows = np.append(features.buckets, n_buckets)
            values = np.append(features.values, 1).astype(np.float32)
            active_weights = weights.take(rows, axis=0)
            gradient = np.outer(values, sigmoid(values @ active_weights) - target)
            accumulator[rows] = sum_squares = (
                accumulator.take(rows, axis=0) + gradient**2
            )
            weights[rows] = active_weights - _LEARNING_RATE * gradient / np.sqrt(
                sum_squares
            )
    return weights
