"""Tests for the quality and language classifiers, evaluated on held-out documents."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from storelake.llm.language import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    identify_language,
)
from storelake.llm.logistic import LabelledSample
from storelake.llm.ngrams import HashedNgrams
from storelake.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    measure_text,
    score_quality,
)
from storelake.llm.reports import predicted_languages
from storelake.runtime import ScratchDir
from storelake.sources.datasets import read_dataset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_extra_columns,
    write_folder,
)
from tests.support import assert_rows_equal, create_df, get_sample_folder

SYLLABLES_BY_LANGUAGE = {
    "aa": "ba ko ri mu sel".split(),
    "bb": "sch ung ei keit ö".split(),
    "cc": "eau oi é que ment".split(),
    "dd": "ción ña os do ez".split(),
    "ee": "да ни ко ст ра".split(),
    "ff": "の は 日 本 語".split(),
}


def generate_multilingual_docs(doc_ids):
    languages = {
        doc_id: list(SYLLABLES_BY_LANGUAGE)[doc_id % len(SYLLABLES_BY_LANGUAGE)]
        for doc_id in doc_ids
    }
    return [
        (n, generate_text(n, 40, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for n, lang in languages.items()
    ]


def test_features_have_unit_norm_and_include_end_of_long_text():
    ngrams = HashedNgrams()
    long_text = generate_text(1, 5000)
    assert np.linalg.norm(ngrams.of(long_text).values) == pytest.approx(1)
    assert len(ngrams.of(long_text + " ζζζ").buckets) > len(
        ngrams.of(long_text).buckets
    )
    assert len(ngrams.of("").buckets) == 0


def test_training_sample_is_capped_per_label(spark):
    df = spark.range(3000).selectExpr("id", "id < 8 AS label", "'a' AS text")
    duplicated_df = df.union(df)
    with ScratchDir(spark) as scratch:
        sample = LabelledSample(
            duplicated_df.drop("text"), duplicated_df.drop("label"), 40, scratch
        )
        held_out = sample.held_out(
            sample.fit({False: [0], True: [1]}, HashedNgrams(bits=8))
        )
    assert sample.rows_by_label == {False: 2992, True: 8}
    assert held_out.labels == [False] * 10 + [True] * 2


def test_text_metrics_match_hand_computed_values():
    assert measure_text("a b c é\n \na b c é\n \n#1 <x> y") == (10, 15, 3, 1, 8)
    assert measure_text("go go go go") == (4, 8, 0, 0, 4)
    assert measure_text("") == (0, 0, 0, 0, 0)


def test_quality_model_is_accurate_and_calibrated_on_held_out_labels(spark):
    docs = read_dataset(spark, get_sample_folder("sf0.1"), "documents")
    labels = read_dataset(spark, get_sample_folder("sf0.1"), "labels")
    model = fit_quality_model(docs, labels.where("doc_id % 2 = 0"), rows_per_label=400)
    scored_df = score_quality(
        docs.join(labels.where("doc_id % 2 = 1"), "doc_id"), model
    )
    scores = scored_df.select(
        "quality", "probability", "base_failed", "kept"
    ).toPandas()
    passed_rules = scores[~scores.base_failed]
    assert (passed_rules.kept == passed_rules.quality).mean() > 0.98
    assert not scores[scores.base_failed].kept.any()
    assert abs(scores.probability.mean() - scores.quality.mean()) < 0.02
    assert ((scores.probability - scores.quality) ** 2).mean() < 0.03


def test_quality_filter_falls_back_to_rules_for_single_class_labels(spark):
    docs = with_extra_columns(
        documents(spark, [generate_text(1), *EDGE_CASE_TEXTS]),
        "kept",
        "n_words",
        "quality",
    )
    invalid_labels = [(99, 0), (3, None), (None, 0), (4, 7)]
    labels = create_df(spark, "doc_id long, quality int", [(0, 1), *invalid_labels])
    assert fit_quality_model(docs, labels) is None
    assert_rows_equal(drop_low_quality(docs, None), docs.where("doc_id = 0").collect())


@pytest.mark.parametrize("n_languages", [2, 3, 4, 5, 6, 17, 100])
def test_codeword_hamming_distance_is_half_the_code_length(n_languages):
    codewords = build_codewords(n_languages)
    distances = {(left != right).sum() for left, right in combinations(codewords, 2)}
    assert distances == {(codewords.shape[1] + 1) // 2}
    assert (abs(codewords.sum(axis=0)) < n_languages).all()


def test_decoding_corrects_bit_errors_and_downweights_unreliable_bits():
    codewords = build_codewords(5)
    uniform_model = LanguageModel(
        list("abcde"), codewords, np.full((5, 15), 1 / 15), None
    )
    for flipped_bits in combinations(range(15), 3):
        margins = 4.0 * codewords[2]
        margins[list(flipped_bits)] *= -1
        assert uniform_model.chances(margins).argmax() == 2

    unreliable_bits = np.flatnonzero(codewords[0] != codewords[2])[:5]
    margins = 4.0 * codewords[2]
    reliability = np.full((5, 15), 0.1)
    margins[unreliable_bits] *= -1
    reliability[:, unreliable_bits] = 0
    assert uniform_model.chances(margins).argmax() == 0
    assert (
        LanguageModel(list("abcde"), codewords, reliability, None)
        .chances(margins)
        .argmax()
        == 2
    )


def test_identifies_six_languages_and_flags_mixed_text_as_ambiguous(spark):
    schema = "doc_id long, text string, lang string"
    training_rows = [
        *generate_multilingual_docs(range(90)),
        (90, "123", "digits"),
        (91, None, "none"),
        (None, "x", None),
    ]
    model = fit_language_model(
        with_extra_columns(create_df(spark, schema, training_rows), "label")
    )
    assert model.languages == sorted(SYLLABLES_BY_LANGUAGE)

    predictions_df = identify_language(
        create_df(spark, schema, generate_multilingual_docs(range(100, 160))), model
    )
    assert all(
        row.lang_pred == row.lang and not row.ambiguous
        for row in predictions_df.collect()
    )

    mixed_text = " ".join(
        text for _, text, _ in generate_multilingual_docs(range(200, 206))
    )
    edge_case_docs = with_extra_columns(
        documents(spark, [mixed_text, "12 + 3", *EDGE_CASE_TEXTS]), "score"
    )
    rows = identify_language(edge_case_docs, model).orderBy("doc_id").collect()
    assert rows[0].ambiguous
    assert [(row.lang_pred, row.score) for row in rows[1:5]] == [("und", 0.0)] * 4
    assert all(
        row.lang_pred in SYLLABLES_BY_LANGUAGE and 0 < row.score <= 1
        for row in rows[5:]
    )


def test_language_predictions_are_accurate_on_held_out_documents(spark):
    folder = get_sample_folder("sf0.01")
    docs = read_dataset(spark, folder, "documents")
    predictions_df = predicted_languages(spark, folder).join(docs, "doc_id")
    is_correct = (col("lang_pred") == col("lang")).cast("int")
    assert predictions_df.where("held_out").agg(avg(is_correct)).first()[0] > 0.97


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    held_out = dict(
        spark.sql("SELECT id, crc32(string(id)) % 3 = 1 FROM range(30)").collect()
    )
    rows = [
        (n, generate_text(n), "secret" if held_out[n] else "open", "s", 1)
        for n in range(30)
    ]
    predictions_df = predicted_languages(spark, write_folder(tmp_path, documents=rows))
    assert collect_by_doc_id(predictions_df, "held_out") == held_out
    assert set(collect_by_doc_id(predictions_df, "lang_pred").values()) == {"open"}
