"""Test table writes: schema evolution, crash recovery, merges, compaction and layout reports."""

import json
from collections import Counter
from datetime import date, datetime
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, xxhash64

from storelake.operators.zorder import interleave_bits, with_quantile_buckets
from storelake.plans.maintenance import table_layout_profile, table_previews
from storelake.tables.compaction import compact
from storelake.tables.evolution import SchemaChangeError
from storelake.tables.inspection import preview
from storelake.tables.layout import (
    LayoutError,
    check_partitioning,
    cluster_by_zorder,
    profile_layout,
    profile_skipping,
    write_clustered,
    write_partitioned,
)
from storelake.tables.loads import Load, append_load, read_records
from storelake.tables.merges import overwrite_periods, replace_rows, upsert
from storelake.tables.table import Table
from tests import awkward
from tests.support import assert_rows_equal, list_data_files, create_df, simulate_crash

ROWS = [(1, "North"), (2, "North/East"), (3, "West "), (4, None), (5, "a=b%20c")]
MEGABYTE = 1024 * 1024


@pytest.fixture
def rows(spark):
    return create_df(spark, "id bigint, region string", ROWS)


@pytest.fixture
def table(lake, rows):
    return lake.silver("things").overwrite(rows, ["region"])


@pytest.mark.parametrize(
    "change", ["id, region, 1 AS extra", "id", "CAST(id AS STRING) AS id, region"]
)
def test_overwrite_rejects_schema_change_by_default(table, rows, change):
    with pytest.raises(SchemaChangeError):
        table.overwrite(rows.selectExpr(*change.split(", ")))
    assert_rows_equal(table.read(), ROWS)


def test_schema_merge_preserves_existing_columns_types_and_partitioning(spark, table):
    new_df = create_df(spark, "extra string, ID int", [("x", 7)])
    for _ in range(2):
        stored_df = table.overwrite(new_df, schema_change="merge").read()
        assert dict(stored_df.dtypes) == {
            "id": "bigint",
            "extra": "string",
            "region": "string",
        }
        assert_rows_equal(stored_df.select("id", "extra", "region"), [(7, "x", None)])
    check_partitioning(table, ["region"])


def test_replacing_table_discards_old_data_schema_and_partitioning(spark, table):
    write_partitioned(
        table, create_df(spark, "text string, kind int", [("x", 1)]), ["kind"]
    )
    assert_rows_equal(table.read(), [("x", 1)])
    assert {path.parent.name for path in list_data_files(table)} == {"kind=1"}
    with pytest.raises(LayoutError):
        check_partitioning(table, ["region"])


def test_recover_completes_interrupted_change_to_monthly_partitions(spark, table):
    monthly_df = create_df(
        spark, "n int, month timestamp_ntz", [(1, datetime(2024, 3, 1)), (2, None)]
    )
    with simulate_crash("overwrite_partitions", table):
        write_partitioned(table, monthly_df, ["month"])
    assert_rows_equal(check_partitioning(table.recover(), ["month"]).read(), monthly_df)


def test_table_can_be_overwritten_from_itself(table):
    assert_rows_equal(table.overwrite(table.read().filter("id > 1")).read(), ROWS[1:])


@pytest.mark.parametrize("schema_change", ["refuse", "merge", "replace"])
def test_failed_overwrite_preserves_existing_rows(table, schema_change):
    failing_df = table.read().withColumn("id", raise_error("lost").cast("bigint"))
    with pytest.raises(PySparkException):
        table.overwrite(failing_df, schema_change=schema_change)
    assert_rows_equal(table.recover().read(), ROWS)


def test_recover_completes_overwrite_interrupted_during_swap(table):
    with simulate_crash("_promote_successor", table):
        table.overwrite(table.read().filter("id > 1"), schema_change="merge")
    assert_rows_equal(table.recover().read(), ROWS[1:])


def test_recover_completes_overwrite_interrupted_between_partitions(table):
    with simulate_crash("drop_partitions", table):
        table.overwrite(table.read().filter("id > 1"))
    assert_rows_equal(table.recover().read(), ROWS[1:])


def test_upsert_rewrites_only_affected_partitions(spark, table):
    files_before = list_data_files(table)
    changes = [(1, "North"), (6, "North"), (7, None), (8, "South")]
    for _ in range(2):
        upsert(
            table,
            create_df(spark, "id bigint, region string", changes),
            ["id"],
            ["region"],
        )
        assert_rows_equal(table.read(), {*ROWS, *changes})
    assert len(files_before & list_data_files(table)) == 3


@pytest.mark.parametrize("step", ["overwrite_partitions", "drop_partitions"])
def test_interrupted_rewrite_does_not_lose_or_duplicate_rows(table, rows, step):
    with simulate_crash(step, table):
        replace_rows(table, rows.filter("id > 1"), rows.filter("id = 3"))
    assert_rows_equal(table.recover().read(), [ROWS[0], ROWS[2]])


@pytest.mark.parametrize("layout", [[], ["day"]])
def test_overwrite_periods_deletes_periods_without_replacement_rows(
    spark, lake, layout
):
    day1, day2, day3 = (date(2024, 3, day) for day in (1, 2, 3))
    existing_df = create_df(
        spark, "n int, day date", [(1, day1), (2, day2), (3, day3), (4, None)]
    )
    table = lake.gold("days").overwrite(existing_df, layout)
    new_df = create_df(spark, "n int, day date", [(10, day1), (30, day3)])
    overwrite_periods(table, "day", {str(day1), str(day2)}, new_df)
    assert_rows_equal(table.read(), [(10, day1), (3, day3), (4, None)])


def test_drops_only_specified_multi_column_partitions(spark, lake):
    grid_df = spark.range(16).selectExpr(
        "id", "id DIV 4 AS a", "nullif(id % 4, 3) AS b"
    )
    table = lake.silver("grid").overwrite(grid_df, ["a", "b"])
    table.drop_partitions([("0", "1"), ("1", "2"), ("2", None), ("3", "0")])
    assert_rows_equal(table.read(), grid_df.filter("id NOT IN (1, 6, 11, 12)"))


def test_append_load_is_idempotent_after_compaction(lake, rows):
    table = lake.bronze("loads")
    loads = [Load("stream", 0), Load("stream", 1), Load("stream", 2), Load("batch", 0)]
    assert all(append_load(table, rows, load) for load in loads)
    with simulate_crash("drop_partitions", table):
        compact(table, MEGABYTE)
    assert compact(table, MEGABYTE).files_after == len(list_data_files(table)) == 2
    assert not any(append_load(table, rows, load) for load in loads)
    assert_rows_equal(read_records(table), ROWS * 4)


@pytest.mark.parametrize(("layout", "files"), [([], 1), (["region"], len(ROWS))])
def test_compaction_merges_files_and_preserves_rows(spark, lake, layout, files):
    fragmented_df = create_df(spark, "id bigint, region string", ROWS * 6).repartition(
        6
    )
    table = lake.bronze("small_files").recreate(fragmented_df, layout, arranged=True)
    initial_file_count = len(list_data_files(table))
    report = compact(table, MEGABYTE)
    assert (report.files_before, report.files_after) == (initial_file_count, files)
    compacted_files = list_data_files(table)
    compact(table, MEGABYTE)
    assert list_data_files(table) == compacted_files
    assert_rows_equal(table.read(), ROWS * 6)


@pytest.mark.parametrize("target", [300_000, 900_000])
def test_compacted_loads_have_files_of_the_target_size(spark, lake, target):
    table = lake.bronze("loads")
    for batch_id in range(3):
        df = spark.range(0, 70_000, 1, 8).select(
            xxhash64("id", lit(batch_id)).alias("noise")
        )
        append_load(table, df, Load("stream", batch_id))
    compact(table, target)
    assert all(
        0.8 * target < file.stat().st_size < 1.05 * target
        for file in list_data_files(table)
    )
    assert table.read().distinct().count() == 210_000


def test_many_loads_are_compacted_in_bounded_steps(lake, rows):
    table = lake.bronze("loads")
    for batch_id in range(6):
        append_load(table, rows, Load("stream", batch_id))
    assert compact(table, MEGABYTE, partitions_per_step=3).files_after == 2
    assert_rows_equal(read_records(table), ROWS * 6)


def test_append_load_avoids_partition_listing_and_recovers_from_crash_before_commit(
    lake, rows
):
    table = lake.bronze("loads")
    with mock.patch.object(Table, "partitions", side_effect=AssertionError):
        for batch_id in range(2):
            append_load(table, rows, Load("stream", batch_id))
        with simulate_crash("set_property", table):
            append_load(table, rows, Load("stream", 2))
    compact(table, MEGABYTE)
    assert append_load(table, rows, Load("stream", 2))
    assert_rows_equal(read_records(table), ROWS * 3)


def test_rows_are_zordered_within_each_partition_file(spark, lake):
    grid_df = spark.range(2048).selectExpr(
        "id % 32 AS x", "id DIV 32 % 32 AS y", "id DIV 1024 AS p"
    )
    table = write_clustered(lake.silver("grid"), grid_df, ["p"], ["x", "y"])
    reclustered_df = cluster_by_zorder(table.read().filter("p = 1"), ["p"], ["x", "y"])
    table.rewrite_partitions(reclustered_df, {("1",)}, arranged=True)
    z_value = interleave_bits([col("x_slot"), col("y_slot")])
    bucketed_df = with_quantile_buckets(grid_df, ["x", "y"], 2048).select(
        "x", "y", z_value
    )
    z_by_point = {(x, y): z for x, y, z in bucketed_df.collect()}
    for file in list_data_files(table):
        z_values = [
            z_by_point[row["x"], row["y"]]
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert z_values == sorted(z_values)


def test_layout_profile_matches_files_on_disk(table):
    profile = profile_layout(table).collect()
    assert {row.partition_value: row.row_count for row in profile} == {
        r: 1 for _, r in ROWS
    }
    assert sum(row.file_count for row in profile) == len(list_data_files(table))
    assert sum(row.size_bytes for row in profile) == sum(
        f.stat().st_size for f in list_data_files(table)
    )


def test_null_and_empty_regions_share_a_partition(spark, awkward_dir):
    region_counts = Counter(
        row["region"] or None for row in awkward.tables()["fact_archive"]
    )
    expected = [
        ("by_region", "region", region, count)
        for region, count in region_counts.items()
    ]
    profile_df = table_layout_profile(spark, awkward_dir)
    actual_df = profile_df.select(
        "table_name", "partition_columns", "partition_value", "row_count"
    )
    assert_rows_equal(
        actual_df, [*expected, ("plain", "", None, region_counts.total())]
    )


def test_clustering_enables_data_skipping_on_either_column(spark, lake):
    grid_df = spark.range(4096).selectExpr(
        "id % 64 AS x", "format_string('%02d', id DIV 64) AS y"
    )
    table = write_clustered(
        lake.silver("grid"), grid_df, [], ["x", "y"], rows_per_file=128
    )
    assert_rows_equal(table.read(), grid_df)
    file_stats = profile_skipping(table, ["x", "y"]).collect()
    assert len(file_stats) == 32
    for column in ("x", "y"):
        widths = [
            int(row[f"max_{column}"]) - int(row[f"min_{column}"]) + 1
            for row in file_stats
        ]
        skip_probabilities = [row[f"{column}_skip_chance"] for row in file_stats]
        assert skip_probabilities == pytest.approx([1 - width / 64 for width in widths])
        assert sum(skip_probabilities) / len(file_stats) > 0.5


def test_previews_return_rows_from_source_tables(spark, awkward_dir, rows):
    previews = table_previews(spark, awkward_dir).collect()
    for name in ("sales_events", "device_readings", "fact_archive"):
        assert sorted(row.row_no for row in previews if row.table_name == name) == list(
            range(1, 11)
        )
    source_counts = Counter(
        frozenset(item for item in reading.items() if item[1] is not None)
        for reading in awkward.tables()["device_readings"]
    )
    readings = [
        json.loads(row.row_json)
        for row in previews
        if row.table_name == "device_readings"
    ]
    assert Counter(frozenset(reading.items()) for reading in readings) <= source_counts
    assert_rows_equal(
        preview(rows, 1, order_by=("id",)), [(1, '{"id":1,"region":"North"}')]
    )
