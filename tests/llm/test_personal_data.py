"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from storelake.llm.mentions import extract_mentions, find_seed_spans
from storelake.llm.personal_data import find_personal_data, redact_personal_data
from storelake.llm.reports import personal_data_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_extra_columns,
    write_folder,
)
from tests.support import assert_rows_equal, create_df

FRAGMENTS = [
    *"a Z @ . - _ + % ( ) 0 1 25 256 007 😀 ٣ @b.c 1.2.3 +49 555-0100".split(),
    *[" ", "\n", "4111 1111 1111 1111", "123456789"],
]
TEXTS_WITH_EMAILS = [
    f"{generate_text(n, 5)} Write to me@host{n}.example.org {generate_text(-n, 5)}"
    for n in range(1, 21)
]


def passes_luhn(digits):
    weighted = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(w - 9 * (w > 9) for w in weighted) % 10 == 0


def find_reference_seeds(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, _: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            "[0-9]([ -]?[0-9])+",
            lambda _, d: 12 <= len(d) <= 19 and passes_luhn(d),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_seed_spans_match_reference_regexes(text):
    assert find_seed_spans(text) == find_reference_seeds(text)
    assert sorted(m[:3] for m in extract_mentions(text) if m[0]) == sorted(
        find_reference_seeds(text)
    )


def test_mention_extraction_takes_linear_time_on_long_words():
    start_time = time.process_time()
    for fragment in (
        "a",
        "1",
        "1.",
        "a.",
        "1 ",
        "+1",
        "a@",
        "(",
        "é_",
        "1-(",
        "a%",
        "(1",
        "1.1 ",
    ):
        extract_mentions(fragment * 50_000 + "a @")
    assert time.process_time() - start_time < 10


def test_patterns_discover_identifiers_over_multiple_rounds(spark):
    handles = [
        "kim_71",
        "lee (at) post (dot) org",
        "@robin",
        "s.ash9",
        "pat47x",
        "jo_jo",
        "a1b2c",
    ]
    write_to_texts = [f"Please write to {handle}" for handle in handles]
    chat_texts = [f"Chat handle: {handle}" for handle in [*handles, "NEW_user5"]]
    unrelated_texts = [
        "Version 2.0.1 of part AB-1234 costs 1 000 000",
        "Write to them soon",
    ]
    texts = [
        *write_to_texts,
        *chat_texts,
        "As NEW_USER5 said",
        *unrelated_texts,
        *TEXTS_WITH_EMAILS,
    ]
    spans_by_doc = collect_by_doc_id(
        find_personal_data(with_extra_columns(documents(spark, texts), "spans")),
        "spans",
    )

    detections = [
        [
            (span.kind, text[span.start : span.end], span.round)
            for span in spans_by_doc[doc_id]
        ]
        for doc_id, text in enumerate(texts)
    ]
    assert detections[:14] == [[("email", handle, 1)] for handle in handles * 2]
    assert detections[14:18] == [
        [("email", "NEW_user5", 2)],
        [("email", "NEW_USER5", 2)],
        [],
        [],
    ]
    assert all(len(spans) == 1 and spans[0][2] == 0 for spans in detections[18:])
    assert 1 > spans_by_doc[0][0].confidence > spans_by_doc[14][0].confidence >= 0.7


def test_common_words_duplicates_and_failed_checksums_yield_no_discoveries(spark):
    common_word_texts = [
        f"{'the word ' * 20} the x{n}@example.org" for n in range(9)
    ] + ["the code_42"]
    duplicate_texts = ["Mail: only@example.org"] * 50 + ["Mail: box_17"]
    cards = [
        number for n in range(200) if passes_luhn(number := f"4000000000000{n:03}")
    ]
    texts = [*common_word_texts, *duplicate_texts, *cards, "4111111111111112"]
    spans_by_doc = collect_by_doc_id(
        find_personal_data(documents(spark, texts)), "spans"
    )
    assert {span.round for spans in spans_by_doc.values() for span in spans} == {0}


def test_adjacent_numbers_are_detected_by_shape_patterns(spark):
    cards = [number for n in range(60) if passes_luhn(number := f"4000000000000{n:03}")]
    phones = [f"+1 (555) 010-010{n}" for n in range(6)]
    adjacent_numbers = [
        "+1 (555) 010-0199 4111111111111111",
        "4111111111111111 10.0.0.1",
    ]
    assert [
        span.kind for text in adjacent_numbers for span in find_seed_spans(text)
    ] == ["ip"]
    redacted = collect_by_doc_id(
        redact_personal_data(documents(spark, [*adjacent_numbers, *cards, *phones])),
        "text",
    )
    assert (redacted[0], redacted[1]) == ("<PHONE> <CARD>", "<CARD> <IP>")


def test_redaction_masks_all_spans_and_preserves_other_text(spark):
    redactions = {
        "😀 from 10.0.0.1 by +1 (555) 010-0199.": "😀 from <IP> by <PHONE>.",
        "root@10.0.0.1 pays 4111-1111-1111-1111": "<EMAIL> pays <CARD>",
        "Write to kim_71!": "Write to <EMAIL>!",
    }
    rows = [
        (None, text) for text in [*redactions, *redactions, *EDGE_CASE_TEXTS]
    ] + list(enumerate(TEXTS_WITH_EMAILS))
    docs = with_extra_columns(
        create_df(spark, "doc_id long, text string", rows), "discovered", "mentions"
    )
    redacted_df = redact_personal_data(docs)
    assert redacted_df.columns == docs.columns
    expected = [*redactions.values(), *redactions.values(), *EDGE_CASE_TEXTS]
    assert_rows_equal(
        redacted_df.filter("doc_id IS NULL").select("text"), zip(expected)
    )


def test_report_hashes_seed_spans_and_includes_discovered_spans(spark, tmp_path):
    texts = ["😀 1.2.3.4@a.b write to kim_71", None, *TEXTS_WITH_EMAILS]
    docs = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    report = personal_data_spans(spark, write_folder(tmp_path, documents=docs))
    seed_spans = "email:2:13,ip:2:9"
    assert_rows_equal(
        report.filter("doc_id < 2"),
        [
            (
                0,
                1,
                1,
                0,
                0,
                hashlib.sha256(seed_spans.encode()).hexdigest(),
                f"{seed_spans},email:23:29",
                1,
            ),
            (1, 0, 0, 0, 0, hashlib.sha256().hexdigest(), "", 0),
        ],
    )
