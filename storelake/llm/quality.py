"""Quality filtering with word-count heuristics followed by a trained, calibrated classifier."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from storelake.llm.batches import to_valid_utf8, with_mapped_columns
from storelake.llm.logistic import (
    HeldOutMargins,
    LabelledSample,
    LogisticModel,
    sigmoid,
)
from storelake.llm.ngrams import HashedNgrams
from storelake.runtime import ScratchDir

# Characters that indicate tables, markup or spam rather than prose.
SYMBOLS = b"#*$%&|<>"

_BAD, _GOOD = 0, 1
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeated_percent: int = 50
    min_probability: float = 0.5


class TextMetrics(NamedTuple):
    """Quality metrics for a text, with words split on ASCII whitespace."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    """Number of non-blank lines that duplicate an earlier line."""
    n_repeat_words: int
    """Number of words covered by a repeated trigram."""


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier: ``slope * margin + offset`` is the log odds of a good document."""

    classifier: LogisticModel
    slope: float
    offset: float

    def probability(self, text: str) -> float:
        return float(
            sigmoid(self.slope * self.classifier.margins(text)[0] + self.offset)
        )


def measure_text(text: str) -> TextMetrics:
    """Compute the text metrics for the heuristic rules."""
    data = text.encode()
    words = data.split()
    n_whitespace = len(data) - sum(map(len, words))
    n_symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip()]

    first_seen, repeated = {}, set()
    for pos, trigram in enumerate(zip(words, words[1:], words[2:], strict=False)):
        if (first_pos := first_seen.setdefault(trigram, pos)) != pos:
            repeated.update(
                (first_pos, first_pos + 1, first_pos + 2, pos, pos + 1, pos + 2)
            )
    return TextMetrics(
        len(words),
        len(text) - n_whitespace,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    rows_per_label: int = 4000,
    ngrams: HashedNgrams = HashedNgrams(),
) -> QualityModel | None:
    """Train on at most ``rows_per_label`` documents for each label, 1 (good) and 0 (bad).

    A quarter of the sample is held out for probability calibration. Other label values, and labels
    with no matching document, are ignored. Return None unless both classes are present.
    """
    texts_df = docs.select(id_col, coalesce(to_valid_utf8(text_col), lit(""))).toDF(
        "id", "text"
    )
    targets_df = labels.select(id_col, col(label_col).try_cast("int")).toDF(
        "id", "label"
    )
    targets_df = targets_df.filter(col("label").isin(_BAD, _GOOD)).join(
        texts_df, "id", "semi"
    )
    with ScratchDir(docs.sparkSession) as scratch:
        sample = LabelledSample(targets_df, texts_df, rows_per_label, scratch)
        if len(sample.rows_by_label) < 2:
            return None
        classifier = sample.fit({_BAD: [0], _GOOD: [1]}, ngrams)
        slope, offset = _calibrate(sample.held_out(classifier), sample.rows_by_label)
    return QualityModel(classifier, slope, offset)


def score_quality(
    docs: DataFrame,
    model: QualityModel | None,
    text_col: str = "text",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the ``TextMetrics``, ``probability``, ``base_failed`` and ``kept``, with no shuffle.

    Null text is treated as empty, so it has no words and fails the heuristic rules. Without a
    model, ``probability`` is null and only the rules determine ``kept``.
    """

    def score_text(text: str | None) -> tuple:
        return *measure_text(text or ""), (
            model.probability(text or "") if model else None
        )

    schema = ", ".join(
        [*[f"{name} long" for name in TextMetrics._fields], "probability double"]
    )
    too_short = col("n_words") < thresholds.min_words
    repetitive = 100 * col("n_repeat_words") > thresholds.max_repeated_percent * col(
        "n_words"
    )
    passes_classifier = coalesce(
        col("probability") >= thresholds.min_probability, lit(True)
    )
    return (
        with_mapped_columns(docs, [to_valid_utf8(text_col)], schema, score_text)
        .withColumn("base_failed", too_short | repetitive)
        .withColumn("kept", ~col("base_failed") & passes_classifier)
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel | None,
    text_col: str = "text",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``score_quality``, with all columns unchanged."""
    packed_df = docs.select(struct("*").alias("row"), col(text_col).alias("text"))
    return (
        score_quality(packed_df, model, "text", thresholds)
        .filter("kept")
        .select("row.*")
    )


def _calibrate(
    held_out: HeldOutMargins, rows_by_label: Mapping[int, int]
) -> tuple[float, float]:
    """Fit the slope and offset that map margins to probabilities, using Platt scaling (1999).

    Sampling balances the classes, so rows are reweighted to the original class distribution.
    """
    is_good = np.array(held_out.labels) == _GOOD
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    if not n_good or not n_bad:
        return 1.0, 0.0
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    weights = np.where(
        is_good, rows_by_label[_GOOD] / n_good, rows_by_label[_BAD] / n_bad
    )
    weights /= weights.sum()
    features = np.column_stack([held_out.margins, np.ones(len(is_good))])

    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        predictions = sigmoid(features @ coefficients)
        hessian = features.T * (weights * predictions * (1 - predictions)) @ features
        coefficients -= np.linalg.lstsq(
            hessian, features.T @ (weights * (predictions - targets))
        )[0]
    return float(coefficients[0]), float(coefficients[1])
