"""Test semi and anti joins against stored keys, with and without broadcasting the key hashes."""

import math

import pytest

from storelake.operators import joins
from tests.support import assert_rows_equal, create_df


@pytest.mark.parametrize("limit", [0, 1000])
def test_join_keys_match_exactly_despite_hash_collisions(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_HASHES", limit)
    schema_ddl = "a string, b string, number double"
    keys_df = create_df(
        spark, schema_ddl, [("x", None, 0.0), (None, None, math.nan)] * 2
    )
    matched_rows = [("x", None, 0.0), ("x", None, -0.0), (None, None, math.nan)]
    # The hash skips nulls, so the first of these rows collides with the first key.
    unmatched_rows = [(None, "x", 0.0), (None, None, None), ("y", "y", 1.0)] * 2
    df = create_df(spark, schema_ddl, matched_rows + unmatched_rows)
    assert_rows_equal(joins.semi_join(df, keys_df), matched_rows)
    assert_rows_equal(joins.anti_join(df, keys_df), unmatched_rows)


def test_join_keys_of_narrower_type_match(spark):
    keys_df = create_df(spark, "id int", [(1,)])
    assert_rows_equal(joins.semi_join(spark.range(3), keys_df), [(1,)])
    assert_rows_equal(joins.anti_join(spark.range(3), keys_df), [(0,), (2,)])
