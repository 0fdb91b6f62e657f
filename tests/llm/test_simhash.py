"""Tests for SimHash fingerprints, anchors and near-duplicate groups against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from storelake.llm.reports import near_duplicates
from storelake.llm.simhash import (
    Anchors,
    find_similar_pairs,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_extra_columns,
    write_folder,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    temporary_conf,
)


def compute_reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_anchors_include_nearest_anchor_of_fingerprint_and_its_neighbours():
    fingerprints = np.random.default_rng(2).integers(-(2**63), 2**63, 20)
    flip_masks = np.array(
        [1 << a | 1 << b for a in range(64) for b in range(64)], np.uint64
    )
    nearest_lookup = Anchors(1)
    for batch, batch_anchors in Anchors(3).around(fingerprints):
        for fingerprint, anchors in zip(
            batch.tolist(), batch_anchors.tolist(), strict=True
        ):
            assert hamming_distance(fingerprint, anchors[0]) <= 1
            assert all(hamming_distance(fingerprint, anchor) <= 3 for anchor in anchors)
            for _, neighbour_anchors in nearest_lookup.around(
                fingerprint ^ flip_masks.view(np.int64)
            ):
                assert set(neighbour_anchors[:, 0].tolist()) <= set(anchors)


@pytest.mark.parametrize("max_distance", [1, 2, 3])
@pytest.mark.parametrize("halfway", [False, True])
def test_similar_pairs_match_brute_force(spark, max_distance, halfway):
    rng = random.Random(max_distance)
    fingerprints = {0, 1, 2**63, 2**64 - 1}
    for centre in [*fingerprints, *[rng.getrandbits(64) for _ in range(12)]]:
        bits = [0, 63, *rng.sample(range(1, 63), 6)]
        for _ in range(40):
            fingerprints.add(
                centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
            )
    signed = sorted(
        fingerprint - (fingerprint >> 63 << 64) for fingerprint in fingerprints
    )
    pairs_df = find_similar_pairs(
        create_df(spark, "fingerprint long", zip(signed)), max_distance, halfway
    )
    expected = [
        pair
        for pair in combinations(signed, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert sorted(tuple(sorted(pair)) for pair in pairs_df.collect()) == expected


def test_near_duplicate_grouping_is_transitive(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "TWO \n Words", *map(generate_text, range(10))]
    words = generate_text(99, 1500).split()
    for step in range(40):
        words[step * 30] = f"edit{step}"
        texts.append(" ".join(words))
    fingerprints = list(map(compute_reference_fingerprint, texts))
    groups = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if hamming_distance(fingerprints[left], fingerprints[right]) <= 2:
            min_group, max_group = sorted((groups[left], groups[right]))
            groups = [min_group if group == max_group else group for group in groups]
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[group]) > 2
        for doc_id, group in enumerate(groups)
    )

    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    assert_rows_equal(
        near_duplicates(spark, write_folder(tmp_path, documents=rows)),
        [
            (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
            for doc_id in range(len(texts))
        ],
    )


def test_deduplication_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    text_a, text_b, text_c, text_d = map(generate_text, range(4))
    rows = [
        (5, text_a),
        (5, text_a),
        (9, text_a),
        (5, text_b),
        (None, text_c),
        (None, text_d),
        (7, None),
        (8, ""),
    ]
    docs = with_extra_columns(
        create_df(spark, "doc_id long, text string", rows), "fingerprint", "first"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(5, text_a), (5, text_b), (None, text_c), (None, text_d), (7, None)]
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)
    assert_rows_equal(
        group_near_duplicates(docs).drop("fingerprint"),
        [(5, 5), (5, 5), (9, 5), (5, 5), (None, None), (None, None), (7, 7), (8, 7)],
    )


def test_texts_are_shuffled_once(spark):
    docs = create_df(spark, "doc_id long, text string", [(1, "a")])
    with temporary_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        exchanges = re.findall(
            r"\) Exchange\nInput.*", get_physical_plan(drop_near_duplicates(docs))
        )
    assert (
        sum("first#" in exchange or "text#" in exchange for exchange in exchanges) == 1
    )
