"""Test sketch error bounds on inputs large enough to force approximation."""

import bisect
import random
from collections import Counter

import pytest
from pyspark.sql.functions import array, col, explode, lit

from storelake.analytics import estimates
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    create_df,
    get_physical_plan,
    create_input_df,
)

EXACT_DISTINCT_IDS_SQL = """
    SELECT period.grain, period.start, region, count(DISTINCT orderid), count(DISTINCT customerid)
    FROM (
        SELECT *, unnest([
            {'grain': 'day', 'start': ordertime::DATE},
            ('month', date_trunc('month', ordertime)::DATE),
            ('all', NULL)
        ]) AS period
        FROM fact_archive
    )
    GROUP BY ALL
"""


def test_distinct_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    expected = connect_duckdb(awkward_dir).execute(EXACT_DISTINCT_IDS_SQL).fetchall()
    assert_rows_equal(estimates.approx_distinct_orders(spark, awkward_dir), expected)


def test_id_repeated_across_days_is_counted_once(spark, lake):
    facts_df = spark.range(200_000).selectExpr(
        "date_add(DATE '2024-01-30', int(id DIV 50000)) AS order_date",
        "'North' AS region",
        "string(id % 60000) AS orderid",
        "string(NULL) AS customerid",
    )
    actual = estimates.sketch_and_estimate(lake, facts_df).collect()
    assert Counter(row.grain for row in actual) == {"day": 4, "month": 2, "all": 1}
    for row in actual:
        assert row.approx_orders == pytest.approx(
            50_000 if row.grain == "day" else 60_000, 0.05
        )
        assert row.approx_customers == 0


def test_quantiles_are_input_values_within_rank_error_bound(spark):
    rng = random.Random(3)
    temperatures = sorted(rng.gauss(20, 9) for _ in range(30_000))
    groups = {"POS": temperatures, "": [-127.0], None: [1.0, 2.0]}
    readings = [
        {"devicetype": device_type, "temperature": raw_value, "ordertime": "never"}
        for device_type, values in groups.items()
        for raw_value in [*map(str, values), "NaN", None]
    ]
    actual = estimates.estimate_temperature_quantiles(
        create_input_df(spark, "device_readings", readings)
    ).collect()
    assert {row.devicetype: row.value_count for row in actual} == {
        "POS": 30_000,
        "": 1,
        None: 2,
    }
    for row in actual:
        values = groups[row.devicetype]
        for quantile, estimate in {0.5: row.p50, 0.95: row.p95, 0.99: row.p99}.items():
            assert estimate in values
            rank = bisect.bisect_right(values, estimate)
            assert abs(rank - quantile * len(values)) <= 0.002 * len(values) + 1


@pytest.mark.parametrize("frequent_first", [True, False])
def test_frequent_values_are_found_regardless_of_row_order(spark, frequent_first):
    counts = {"": 30_000, "trade": 200, "rare": 99} | {str(i): 1 for i in range(69_701)}
    values = [(value,) for value in Counter(counts).elements()] + [(None,)] * 500
    df = create_df(spark, "id string", values if frequent_first else reversed(values))
    actual = estimates.find_frequent_values(df, "id").collect()
    assert {(row.id, row.total_rows) for row in actual} == {
        ("", 100_000),
        ("trade", 100_000),
    }
    assert all(abs(row.approx_rows - counts[row.id]) <= 100 for row in actual)


def test_estimates_overlap_of_large_small_and_empty_sources(spark):
    id_ranges = {
        "a": range(300_000),
        "b": range(200_000, 400_000),
        "c": range(5),
        "d": range(0),
    }
    sources = {
        name: spark.range(id_range.start, id_range.stop).select(
            explode(array(col("id").cast("string"), lit(None))).alias("orderid")
        )
        for name, id_range in id_ranges.items()
    }
    actual = estimates.estimate_order_overlap(sources).collect()
    assert len(actual) == 6
    for row in actual:
        left = set(id_ranges[row.left_table])
        right = set(id_ranges[row.right_table])
        expected_counts = [len(left), len(right), len(left | right)]
        assert [row.left_orders, row.right_orders, row.either_orders] == pytest.approx(
            expected_counts, 0.03
        )
        assert (
            abs(row.shared_orders - len(left & right)) <= 0.03 * len(left | right) + 2
        )
        assert 0 <= row.shared_orders <= min(row.left_orders, row.right_orders)


def test_sketches_are_partially_merged_before_single_task_merge(spark):
    df = spark.range(0, 10, 1, 2).selectExpr("string(id) AS orderid")
    overlap_df = estimates.estimate_order_overlap({"left": df, "right": df})
    for estimate_df in (overlap_df, estimates.find_frequent_values(df, "orderid")):
        assert "hashpartitioning(_lane" in get_physical_plan(estimate_df)
    assert (
        estimates.find_frequent_values(df.filter("rand() > 2"), "orderid").collect()
        == []
    )
