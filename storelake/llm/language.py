"""Language identification using error-correcting output codes.

Each language has a codeword, and one binary n-gram classifier predicts each bit (Dietterich and
Bakiri, 1995). Codewords differ in half their bits, so decoding tolerates a few classifier errors.
Decoding is loss-weighted (Escalera, Pujol and Radeva, 2010): for each language, a bit is weighted
by its classifier's accuracy on that language's held-out texts.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from storelake.llm.batches import document_key, to_valid_utf8, with_mapped_columns
from storelake.llm.logistic import HeldOutMargins, LabelledSample, LogisticModel
from storelake.llm.ngrams import HashedNgrams
from storelake.runtime import ScratchDir

UNDETERMINED = "und"
LANGUAGE_NGRAMS = HashedNgrams(max_words=1, max_chars=3, bits=16, words_only=True)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``codewords`` (-1 or 1) and ``reliability`` are languages x bits."""

    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    classifiers: LogisticModel

    def chances(self, margins: np.ndarray) -> np.ndarray:
        """Return each language's probability, which decreases with its codeword's weighted loss."""
        losses = (self.reliability * np.logaddexp(0, -self.codewords * margins)).sum(
            axis=1
        )
        # Two codewords differ in half their bits, so twice the gap in mean loss is one mean margin.
        odds = np.exp(2 * (losses.min() - losses))
        return odds / odds.sum()


def build_codewords(n_languages: int) -> np.ndarray:
    """Build Hadamard codewords of -1 and 1 such that every column splits the languages.

    Up to five languages, every possible split is used. Beyond that, the number of bits is roughly
    the number of languages.
    """
    dimensions = max(min(n_languages - 1, max(4, (n_languages - 1).bit_length())), 1)
    rows = sorted(range(1 << dimensions), key=int.bit_count)[:n_languages]
    columns = range(1, 1 << dimensions)
    return np.array(
        [[(-1) ** (row & column).bit_count() for column in columns] for row in rows]
    )


def fit_language_model(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    rows_per_language: int = 2000,
    ngrams: HashedNgrams = LANGUAGE_NGRAMS,
) -> LanguageModel | None:
    """Fit a model on a sample of at most ``rows_per_language`` documents per language.

    Only labelled documents containing a letter are eligible; returns None if there are none. The id
    is used only for sampling.
    """
    labelled = docs.filter(
        col(lang_col).isNotNull() & col(text_col).rlike(r"\p{L}")
    ).select(
        document_key(id_col, text_col).alias("id"),
        col(lang_col).cast("string").alias("label"),
        to_valid_utf8(text_col).alias("text"),
    )
    with ScratchDir(docs.sparkSession) as scratch:
        sample = LabelledSample(
            labelled.drop("text"), labelled.drop("label"), rows_per_language, scratch
        )
        languages = list(sample.rows_by_label)
        if not languages:
            return None
        codewords = build_codewords(len(languages))
        classifiers = sample.fit(
            dict(zip(languages, codewords > 0, strict=True)), ngrams
        )
        reliability = _estimate_bit_reliability(
            sample.held_out(classifiers), languages, codewords
        )
    return LanguageModel(languages, codewords, reliability, classifiers)


def identify_language(
    docs: DataFrame,
    model: LanguageModel | None,
    text_col: str = "text",
    min_lead: float = 0.5,
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and ``ambiguous``, without a shuffle.

    A prediction is ambiguous when the top two scores differ by less than ``min_lead``. Ties go to
    the first language in sort order. If the text is null or has no letters, or ``model`` is None,
    the prediction is ``und`` with a score of 0 and is flagged as ambiguous.
    """

    def predict_language(text: str | None) -> tuple:
        if model is None or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0, True
        probabilities = model.chances(model.classifiers.margins(text))
        *_, second_best, best = 0.0, *sorted(probabilities.tolist())
        return (
            model.languages[probabilities.argmax()],
            best,
            best - second_best < min_lead,
        )

    schema = "lang_pred string, score double, ambiguous boolean"
    return with_mapped_columns(
        docs, [to_valid_utf8(text_col)], schema, predict_language
    )


def _estimate_bit_reliability(
    held_out: HeldOutMargins, languages: list[str], codewords: np.ndarray
) -> np.ndarray:
    """Return each bit's smoothed held-out accuracy, normalized to sum to 1 per language."""
    language_indices = np.array(
        [languages.index(label) for label in held_out.labels], int
    )
    n_correct = np.ones(codewords.shape)
    np.add.at(
        n_correct, language_indices, codewords[language_indices] * held_out.margins > 0
    )
    return n_correct / n_correct.sum(axis=1, keepdims=True)
