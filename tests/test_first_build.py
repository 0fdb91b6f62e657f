"""Test that the first incremental build deduplicates each feed only once."""

import re

import pytest

from storelake.operators import dedup
from storelake.plans.incremental import update_fact_table
from tests.support import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    capture_write_plans,
)
from tests.test_updates import deliver, read_facts, make_record


def test_first_build_deduplicates_each_feed_once(lake):
    deliver(
        lake,
        0,
        [make_record("A", "02-01"), make_record("A", "02-01", "Z")],
        [make_record("r", "02-01")] * 2,
    )
    with capture_write_plans() as plans:
        update_fact_table(lake)
    assert len(re.findall(r"Window \[row_number", "".join(plans))) == 2
    assert_rows_equal(read_facts(lake), [("A", "M", "02-01")])


@pytest.mark.parametrize(("crowded", "thinned"), [(50, True), (100_000, False)])
def test_range_deduplication_keeps_same_rows_with_or_without_skew_handling(
    spark, monkeypatch, crowded, thinned
):
    monkeypatch.setattr(dedup, "CROWDED_COPIES", crowded)
    rows = [(None, None, number) for number in range(100, 0, -1)]
    rows += [("a", 1, None), ("a", 1, 7), ("b", 1, 2), ("c", None, None)]
    df = create_df(spark, "key string, at int, number int", rows)
    deduplicated_df = dedup.deduplicate_by_range(df, ["key"], along="at")
    assert ("Union" in get_physical_plan(deduplicated_df)) == thinned
    assert_rows_equal(
        deduplicated_df, [(None, None, 1), ("a", 1, 7), ("b", 1, 2), ("c", None, None)]
    )
