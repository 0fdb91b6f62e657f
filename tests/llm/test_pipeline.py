"""End-to-end tests for the corpus pipeline and reports. All documents are synthetic."""

import pytest

import corpus_pipeline
from storelake.llm import pieces, reports
from storelake.llm.vocabularies import PIECE_MODEL
from storelake.runtime import materialize
from storelake.sources.datasets import read_dataset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    collect_by_doc_id,
    generate_text,
    with_extra_columns,
    write_folder,
)

REPORTS = [
    reports.piece_encodings,
    reports.personal_data_spans,
    reports.secret_spans,
    reports.sentence_token_counts,
    reports.quality_verdicts,
    reports.page_texts,
    reports.near_duplicates,
    reports.predicted_languages,
    reports.shard_plan,
    reports.benchmark_overlap,
]


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    passage = generate_text(500, 12)
    texts = {n: generate_text(n) for n in range(40)}
    texts |= {n: generate_text(n).upper().replace(" ", "!! ") for n in range(40, 60)}
    texts |= {60: None, 61: "Too short.", 62: "buy this now " * 30}
    texts |= {70: texts[1], 71: texts[2].replace(". ", ".\n")}
    texts |= {
        80: f"{generate_text(80)} {passage}",
        90: f"{generate_text(90)} kim@example.org",
    }
    docs = [(n, text, "en", None, text and len(text)) for n, text in texts.items()]
    labels = [(n, int(n < 40)) for n in range(10, 55)]
    docs.append(docs[0])
    folder = write_folder(
        tmp_path, documents=docs, labels=labels, benchmark=[(1, passage)]
    )

    df, ids_by_stage = read_dataset(spark, folder, "documents"), []
    for _, stage in corpus_pipeline.STAGES:
        assert df.columns == SCHEMAS["documents"].names
        df = materialize(stage(spark, df, folder))
        ids_by_stage.append(sorted(row.doc_id for row in df.select("doc_id").collect()))
    clean_ids = list(range(40))
    assert ids_by_stage == [
        [0, *clean_ids, 70, 71, 80, 90],
        [*clean_ids, 80, 90],
        *[[*clean_ids, 90]] * 3,
    ]

    expected = {n: texts[n] for n in clean_ids} | {90: f"{generate_text(90)} <EMAIL>"}
    assert (
        collect_by_doc_id(pieces.decode(df, pieces.load_model(PIECE_MODEL)), "decoded")
        == expected
    )
    assert collect_by_doc_id(df, "n_chars") == {
        n: len(text) for n, text in expected.items()
    }


@pytest.mark.parametrize(
    ("stage", "n_kept"),
    [
        (corpus_pipeline.filter_quality, 3),
        (corpus_pipeline.deduplicate, 9),
        (corpus_pipeline.decontaminate, 12),
        (corpus_pipeline.redact, 13),
        (corpus_pipeline.tokenize, 13),
    ],
)
def test_each_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, tmp_path, stage, n_kept
):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(doc_id, generate_text(1), None, None, None) for doc_id in (50, 50, None)]
    benchmark_rows = [(None, None), (1, "two words")]
    folder = write_folder(
        tmp_path, documents=rows, labels=[(None, None)], benchmark=benchmark_rows
    )
    docs = with_extra_columns(
        read_dataset(spark, folder, "documents"), "kept", "fingerprint", "quality"
    )
    result_df = stage(spark, docs, folder)
    assert result_df.columns[: len(docs.columns)] == docs.columns
    assert [row.kept for row in result_df.collect()] == ["clutter"] * n_kept


@pytest.mark.parametrize("job", [*REPORTS, corpus_pipeline.run])
def test_empty_tables_produce_empty_results(spark, tmp_path, job):
    assert job(spark, write_folder(tmp_path)).collect() == []
