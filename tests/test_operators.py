"""Test operators against brute-force results on synthetic data with key skew, ties and nulls."""

import itertools
import math
import random
import statistics
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    lag,
    lead,
    lit,
    percent_rank,
    rank,
    spark_partition_id,
    struct,
    when,
)

from storelake.operators.clipping import sigma_clip
from storelake.operators.components import connected_components
from storelake.operators.conform import conform_names, conform_types
from storelake.operators.dedup import deduplicate
from storelake.operators.joins import join_nearest
from storelake.operators.ranking import exact_median, with_min_max_norms, with_rank
from storelake.operators.sampling import stratified_sample
from storelake.operators.sequences import (
    collapse_runs,
    with_lag_and_lead,
    with_running_totals,
)
from storelake.operators.zorder import interleave_bits, zorder
from tests.support import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    temporary_conf,
)

KEYS = ["hot"] * 5 + ["other", "", None]


@pytest.fixture
def rng():
    return random.Random(7)


def group_by_key(rows):
    """Group rows by their first field, mapping each key to sorted tuples of the other fields."""
    return {key: sorted(row[1:] for row in rows if row[0] == key) for key, *_ in rows}


def test_deduplicate_keeps_same_whole_row_regardless_of_partitioning(spark):
    rows = [("a", None, 0.0), ("a", "z", math.nan), ("a", "z", 9.0)]
    rows += [(None, "b", 1.0), (None, "", 2.0)]
    duplicates_df = create_df(spark, "key string, text string, number double", rows * 3)
    for num_partitions in (1, 5):
        deduplicated_df = deduplicate(
            duplicates_df.repartition(num_partitions), ["key"]
        )
        assert_rows_equal(deduplicated_df, [("a", "z", 9.0), (None, "", 2.0)])
    assert_rows_equal(deduplicate(duplicates_df, ["key"], ["number"]), [(9.0,), (2.0,)])


def test_deduplicate_applies_partial_limit_before_shuffle(spark):
    duplicates_df = spark.range(100).withColumn("key", col("id") % 2)
    assert "row_number(), 1, Partial" in get_physical_plan(
        deduplicate(duplicates_df, ["key"])
    )


def test_with_rank_matches_window_functions(spark, rng):
    values = [
        None,
        0.0,
        -0.0,
        1e-12,
        -3.5,
        7.0,
        7.0001,
        1e300,
        -1e300,
        *map(float, range(90, 99)),
    ]
    rows = [(rng.choice(KEYS), rng.choice(values)) for _ in range(200)] + [
        ("alone", 1.0)
    ]
    scores_df = create_df(spark, "key string, value double", rows)
    window = Window.partitionBy("key").orderBy(desc("value"))
    expected_df = scores_df.withColumns(
        {"rank": rank().over(window), "percent_rank": percent_rank().over(window)}
    )
    assert_rows_equal(with_rank(scores_df, ["key"], "value"), expected_df)


def test_medians_are_exact(spark, rng):
    rows = [(rng.choice(KEYS), float(rng.randint(-20, 20))) for _ in range(99)]
    rows += [("pair", 1.0), ("pair", 4.0), ("alone", 2.0)]
    expected = [
        (key, statistics.median(v for (v,) in group))
        for key, group in group_by_key(rows).items()
    ]
    assert_rows_equal(
        exact_median(create_df(spark, "key string, v double", rows), ["key"], "v"),
        expected,
    )


def test_min_max_norm_uses_default_for_constant_groups_including_nulls(spark):
    df = create_df(
        spark,
        "key int, v int",
        [(1, 5), (1, None), (2, 5), (2, 9), (2, None), (3, None)],
    )
    normalized_df = with_min_max_norms(df, ["key"], {"v": 1.0}).select("key", "v_norm")
    assert_rows_equal(
        normalized_df, [(1, 1.0), (1, 1.0), (2, 0.0), (2, 1.0), (2, None), (3, None)]
    )


@pytest.mark.parametrize("slot_width", [1, 7, 1000])
def test_sequence_operators_are_independent_of_bucket_width(spark, rng, slot_width):
    positions = rng.sample(range(-99, 99), 150)
    rows = [(rng.choice(KEYS), pos, rng.choice([1, 1, 1, 2])) for pos in positions]
    df = create_df(spark, "key string, at int, value int", rows)
    bucket = floor(col("at") / slot_width)
    window = Window.partitionBy("key").orderBy("at")

    row_struct = struct("at")
    expected_df = df.withColumns(
        {
            "previous": lag(row_struct).over(window),
            "following": lead(row_struct).over(window),
        }
    )
    assert_rows_equal(with_lag_and_lead(df, ["key"], "at", bucket, ["at"]), expected_df)

    expected_runs, expected_totals = [], []
    for key, points in group_by_key(rows).items():
        runs = [
            list(run) for _, run in itertools.groupby(points, lambda point: point[1])
        ]
        ends = [run[0][0] for run in runs[1:]] + [None]
        expected_runs += [
            (key, r[0][1], r[0][0], end, len(r))
            for r, end in zip(runs, ends, strict=True)
        ]
        for pos, value in points:
            preceding_sum = sum(v for other_pos, v in points if other_pos < pos)
            expected_totals += [
                (key, pos, value, 2 * preceding_sum, 2 * sum(v for _, v in points))
            ] * 2
    assert_rows_equal(collapse_runs(df, ["key"], "at", bucket, "value"), expected_runs)
    assert_rows_equal(
        with_running_totals(df.union(df), ["key"], "at", bucket, ["value"]),
        expected_totals,
    )


@pytest.mark.parametrize("operator", [with_lag_and_lead, with_running_totals])
def test_hot_key_is_balanced_across_partitions(spark, operator):
    df = spark.range(30_000).withColumn("key", lit("hot"))
    result_df = operator(df, ["key"], "id", floor(col("id") / 100), ["id"])
    with temporary_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        partition_counts = Counter(
            row[0] for row in result_df.select(spark_partition_id(), "*").collect()
        )
    assert max(partition_counts.values()) < 1.5 * 30_000 / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_join_nearest_matches_across_bucket_boundaries(spark, rng):
    tolerance = timedelta(seconds=60)

    def make_random_row():
        offset = timedelta(hours=rng.randint(0, 3), seconds=10 * rng.randint(-15, 15))
        return rng.choice(KEYS), datetime(2024, 3, 10) + offset

    def find_nearest(key, left_ts):
        candidates = [
            ts
            for right_key, ts in right
            if key is not None and left_ts and right_key == key
        ]
        within_tolerance = [
            ts for ts in sorted(candidates) if abs(ts - left_ts) <= tolerance
        ]
        return min(within_tolerance, key=lambda ts: abs(ts - left_ts), default=None)

    left = [make_random_row() for _ in range(300)] + [("hot", None)]
    right = {make_random_row() for _ in range(40)}
    input_dfs = [
        create_df(spark, "key string, at timestamp_ntz", rows) for rows in (left, right)
    ]
    joined_df = join_nearest(*input_dfs, ["key"], "at", tolerance).select(
        "key", "at", "nearest.at"
    )
    assert_rows_equal(joined_df, [(key, ts, find_nearest(key, ts)) for key, ts in left])


def test_sigma_clip_matches_exact_arithmetic_at_any_magnitude(spark, rng):
    rows = [("hot", round(rng.gauss(20, 1), 2)) for _ in range(200)]
    rows += [("hot", 20.0 + 5**power) for power in range(1, 5)]
    rows += [(None, 0.1)] * 30 + [(None, 185.0), ("alone", -3.0), ("zero", 0.0)]
    rows += [("huge", 20.0 + n / 10) for n in range(30)] + [("huge", 1e200)]
    rows += [("edge", 1e308), ("edge", 1.5e308)]

    def compute_clipped_stats(values):
        remaining = values
        for iteration in itertools.count():
            mean, stddev = statistics.mean(remaining), statistics.pstdev(remaining)
            inliers = [
                value for value in remaining if abs(value - mean) <= 3 * stddev + 1e-9
            ]
            if len(inliers) == len(remaining):
                return len(values), len(remaining), iteration, mean, stddev
            remaining = inliers

    df = create_df(spark, "key string, v double", rows)
    expected = [
        (key, *compute_clipped_stats([v for (v,) in group]))
        for key, group in group_by_key(rows).items()
    ]
    assert_rows_equal(sigma_clip(df, ["key"], "v"), expected)


def test_connected_components_handles_long_chains_hubs_and_cycles(spark, rng):
    chain = rng.sample(range(40), 40)
    edges = [*itertools.pairwise(chain), *[(199, spoke) for spoke in range(100, 199)]]
    edges += [(201, 202), (202, 200), (200, 201), (300, 300), (301, None)]
    expected = [
        (node, node // 100 * 100)
        for node in (*range(1, 40), *range(101, 200), 201, 202)
    ]
    assert_rows_equal(
        connected_components(create_df(spark, "a int, b int", edges)), expected
    )


def test_stratified_sample_has_exact_sizes_and_ignores_input_order(spark, rng):
    rows = [(rng.choice(KEYS), rng.choice([None, *range(2000)])) for _ in range(3000)]
    rows += [("alone", 1)] + [("copies", 1)] * 25_000 + [("copies", 2)] * 5000
    population_df = create_df(spark, "key string, v int", rows)
    sample = stratified_sample(population_df, ["key"], 0.07).collect()

    stratum_sizes = Counter(key for key, _ in rows)
    sample_sizes = {
        key: math.ceil(size * 7 / 100) for key, size in stratum_sizes.items()
    }
    assert Counter(row.key for row in sample) == sample_sizes
    assert {(row.key, row.stratum_rows, row.weight) for row in sample} == {
        (key, size, size / sample_sizes[key]) for key, size in stratum_sizes.items()
    }
    sampled_counts = Counter((row.key, row.v) for row in sample)
    assert sampled_counts <= Counter(rows)
    assert sampled_counts["copies", 2] / sample_sizes["copies"] == pytest.approx(
        1 / 6, abs=0.03
    )
    assert_rows_equal(
        stratified_sample(population_df.repartition(5), ["key"], 0.07), sample
    )
    assert Counter(
        stratified_sample(population_df, ["key"], 0.07, seed=1).collect()
    ) != Counter(sample)


def test_bits_are_interleaved(spark):
    z_value = interleave_bits([lit(0b1100000101), lit(0b0000000011)])
    assert spark.range(1).select(z_value).first()[0] == 0b10_10_00_00_00_00_00_10_01_11


def test_zorder_splits_skewed_value_across_partitions(spark):
    skewed_id = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    df = spark.range(8000).withColumns(
        {"x": skewed_id % 64, "y": (skewed_id % 7).cast("string")}
    )
    clustered_df = zorder(df, ["x", "y"], df.count(), 8)
    partition_counts = clustered_df.groupBy(spark_partition_id()).count().collect()
    assert sum(row["count"] for row in partition_counts) == 8000
    assert max(row["count"] for row in partition_counts) < 1500


def test_conform_preserves_existing_target_columns_and_converts_timestamps_to_utc(
    spark,
):
    df = spark.sql(
        "SELECT 1 AS old, 2 AS New, TIMESTAMP '2024-03-10 04:00:00.5+02:00' AS at"
    )
    assert conform_names(df, {"old": "new", "absent": "other"}).columns == df.columns
    assert conform_names(df, {"OLD": "newer"}).columns == ["newer", "New", "at"]
    utc_df = conform_types(df, {"at": "timestamp_ntz"})
    assert utc_df.first().at == datetime(2024, 3, 10, 2, 0, 0, 500_000)
