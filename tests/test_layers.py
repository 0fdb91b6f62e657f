"""Test the silver and gold layers against manually calculated results."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from storelake.lake import DEVICE_TABLE, FACT_TABLE, SALES_TABLE, Lake
from storelake.plans import gold, kpis, silver
from storelake.plans.facts import build_fact_rows, prepare_kpi_input
from storelake.plans.maintenance import clustering_quality_report, compare_clustering
from storelake.plans.refresh import refresh
from storelake.quality.audit import audit_gold
from storelake.settings import BusinessRules
from storelake.sources.datasets import read_landed_feeds
from storelake.tables.layout import write_clustered
from tests.support import (
    assert_rows_equal,
    list_data_files,
    get_physical_plan,
    create_input_df,
    get_sample_folder,
    simulate_crash,
)

SALE_COLUMNS = (
    "orderid",
    "region",
    "storeid",
    "product",
    "quantity",
    "salesamount",
    "ordertime",
)
SALES = [
    ("O1", "North", "Store-001", "Mobile", 2, 600, "2024-01-01 10:00:00"),
    ("O1", "North", "Store-001", "Mobile", 2, 600, "2024-01-01 10:00:00"),
    ("O2", "North", "Store-002", "Printer", 1, 250, "2024-01-01 11:00:00"),
    ("O3", "South", "Store-003", None, 4, 400, "2024-01-01 12:00:00"),
    ("O4", "South", "Store-004", "Smartwatch", 3, 300, "2024-01-02 09:00:00"),
    ("O5", "South", "Store-005", "Camera", 1, 200, "2024-01-02 10:00:00"),
    ("O6", None, "Kiosk-X", "Tablet", 1, 100, "2024-01-31 23:59:59"),
    ("O7", "North", "Store-001", "Laptop", 1, 50, "2024-02-01 00:00:00"),
    # Unmatched sales: reading one second late (O8), invalid timestamp (O9), different store ID (O10).
    ("O8", "North", "Store-001", "Laptop", 1, 999, "2024-01-03 10:00:00"),
    ("O9", "North", "Store-001", "Laptop", 1, 999, "not-a-time"),
    ("O10", "North", "Store-1", "Laptop", 1, 999, "2024-01-01 10:00:00"),
]

READING_COLUMNS = (
    "orderid",
    "storeid",
    "ordertime",
    "devicetype",
    "devicestatus",
    "anomalyflag",
)
READINGS = [
    ("O1", "Store-001", "2024-01-01 10:00:00", "POS", "OK", "0"),
    ("O1", "Store-001", "2024-01-01 10:00:00", "POS", "OK", "0"),
    ("O2", "Store-002", "2024-01-01 11:00:00", "POS", "FAIL", "1"),
    ("O2", "Store-002", "2024-01-01 11:00:00", "Scanner", "FAIL", "1"),
    ("O3", "Store-003", "2024-01-01 12:00:00", "POS", None, None),
    ("X4", "Store-004", "2024-01-02 09:00:00", "POS", "FAIL", "1"),
    ("O5", "Store-005", "2024-01-02 10:00:00", "POS", "OK", "2"),
    ("O6", "Kiosk-X", "2024-01-31 23:59:59", "POS", "OK", "0"),
    ("O7", "Store-001", "2024-02-01 00:00:00", "POS", "OK", "0"),
    ("O7", "Store-001", "2024-02-01T00:00:00", "POS", "FAIL", "1"),
    ("O8", "Store-001", "2024-01-03 10:00:01", "POS", "OK", "0"),
    ("O9", "Store-001", "not-a-time", "POS", "OK", "0"),
]

JANUARY = datetime(2024, 1, 1)
FEBRUARY = datetime(2024, 2, 1)

EXPECTED_GOLD_ROWS = {
    gold.DAILY_SALES_TABLE: [
        (date(2024, 1, 1), "North", 1100.0, 4, 2),
        (date(2024, 1, 1), "South", 400.0, 4, 1),
        (date(2024, 1, 2), "South", 500.0, 4, 2),
        (date(2024, 1, 31), None, 100.0, 1, 1),
        (date(2024, 2, 1), "North", 100.0, 2, 1),
    ],
    gold.MONTHLY_SALES_TABLE: [
        (JANUARY, "North", 1100.0, 4, 2),
        (JANUARY, "South", 900.0, 8, 3),
        (JANUARY, None, 100.0, 1, 1),
        (FEBRUARY, "North", 100.0, 2, 1),
    ],
    gold.CONVERSION_TABLE: [
        (date(2024, 1, 1), 1, 0, 1, 1, 1.0, 0),
        (date(2024, 1, 1), 2, 2, 2, 0, 0.0, 1),
        (date(2024, 1, 1), 3, 0, 1, 1, 1.0, 0),
        (date(2024, 1, 2), 4, 1, 1, 0, 0.0, 1),
        (date(2024, 1, 2), 5, 0, 1, 1, 1.0, 0),
        (date(2024, 1, 31), None, 0, 1, 1, 1.0, 0),
        (date(2024, 2, 1), 1, 1, 2, 1, 0.5, 1),
    ],
    # Stores 2 and 5 fall exactly on the tier thresholds.
    gold.TIERS_TABLE: [
        (JANUARY, 1, 600.0, "High"),
        (JANUARY, 2, 500.0, "High"),
        (JANUARY, 3, 400.0, "Medium"),
        (JANUARY, 4, 300.0, "Medium"),
        (JANUARY, 5, 200.0, "Medium"),
        (JANUARY, None, 100.0, "Low"),
        (FEBRUARY, 1, 100.0, "High"),
    ],
    gold.SCORES_TABLE: [
        (JANUARY, 1, 600.0, 0, 0.8),
        (JANUARY, 2, 500.0, 2, 0.44),
        (JANUARY, 3, 400.0, 0, 0.48),
        (JANUARY, 4, 300.0, 1, 0.22),
        (JANUARY, 5, 200.0, 0, 0.16),
        (JANUARY, None, 100.0, 0, 0.0),
        (FEBRUARY, 1, 100.0, 1, 0.8),
    ],
}


@pytest.fixture(scope="module")
def built(spark):
    lake = Lake.for_one_run(spark)
    feeds = {
        SALES_TABLE: (SALE_COLUMNS, SALES),
        DEVICE_TABLE: (READING_COLUMNS, READINGS),
    }
    for name, (columns, rows) in feeds.items():
        records = [dict(zip(columns, row, strict=True)) for row in rows]
        lake.bronze(name).recreate(create_input_df(spark, name, records))
    with simulate_crash("_insert", lake.silver(silver.REGION_COPY_TABLE)):
        refresh(lake, None, ["silver", "gold"])
    refresh(lake, None, ["silver", "gold"])
    return lake


def test_fact_rows(built):
    columns = [
        "storeid_norm",
        "productcategory",
        "devicetype",
        "devicestatus",
        "anomalyflag_sales",
    ]
    assert_rows_equal(
        built.silver(FACT_TABLE).read().select("orderid", *columns),
        [
            ("O1", 1, "Electronics", "POS", "OK", 0),
            ("O2", 2, "Peripherals", "POS", "FAIL", 1),
            ("O2", 2, "Peripherals", "Scanner", "FAIL", 1),
            ("O3", 3, None, "POS", "UNKNOWN", 0),
            ("O4", 4, "Wearables", "POS", "FAIL", 1),
            ("O5", 5, None, "POS", "OK", 0),
            ("O6", None, "Electronics", "POS", "OK", 0),
            ("O7", 1, "Electronics", "POS", "OK", 0),
            ("O7", 1, "Electronics", "POS", "FAIL", 1),
        ],
    )


@pytest.mark.parametrize("name", EXPECTED_GOLD_ROWS)
def test_gold_rows(built, name):
    assert_rows_equal(built.gold(name).read(), EXPECTED_GOLD_ROWS[name])


def test_silver_report_matches_written_tables(built):
    def get_file_stats(table_name):
        files = list_data_files(built.silver(table_name))
        return len(files), sum(file.stat().st_size for file in files)

    assert_rows_equal(
        silver.build_silver_report(built),
        [
            ("fact", "", 14, 9, 7, 4, *get_file_stats(FACT_TABLE)),
            (
                "by_region",
                "region",
                14,
                9,
                7,
                4,
                *get_file_stats(silver.REGION_COPY_TABLE),
            ),
            (
                "clustered",
                "region,order_date",
                15,
                9,
                7,
                4,
                *get_file_stats(silver.CLUSTERED_COPY_TABLE),
            ),
        ],
    )


def test_drill_down_uses_partition_pruning_and_predicate_pushdown(built):
    clustered_df = built.silver(silver.CLUSTERED_COPY_TABLE).read()
    day = date(2024, 1, 1)
    actual_df = silver.drill_down(clustered_df, "North", day, day, 2, "Peripherals")
    assert_rows_equal(actual_df, [(day, 2, 1, 2, 500.0)])
    filters = dict(
        line.split(": ", 1)
        for line in get_physical_plan(actual_df).splitlines()
        if "Filters: " in line
    )
    assert (
        "= North" in filters["PartitionFilters"]
        and ">= 2024-01-01" in filters["PartitionFilters"]
    )
    assert "EqualTo(storeid,2)" in filters["PushedFilters"]


def test_fact_join_broadcasts_neither_feed(spark, awkward_dir):
    assert "Broadcast" not in get_physical_plan(
        build_fact_rows(*read_landed_feeds(spark, awkward_dir))
    )


def test_store_tiers_follow_business_rules(built):
    monthly_df = kpis.aggregate_store_monthly(
        kpis.aggregate_store_daily(prepare_kpi_input(built.silver(FACT_TABLE).read()))
    )
    two_tier_rules = BusinessRules(tier_cuts=[0.5], tier_labels=["Upper", "Lower"])
    lower_tier_df = kpis.compute_store_tiers(monthly_df, two_tier_rules).filter(
        "performance_tier = 'Lower'"
    )
    assert_rows_equal(lower_tier_df.select("storeid"), [(4,), (5,), (None,)])
    with pytest.raises(ValueError, match="tier label"):
        replace(two_tier_rules, tier_cuts=[0.2, 0.8])


def test_audit_detects_stale_table_after_interrupted_run(built, lake):
    facts_df = built.silver(FACT_TABLE).read()
    lake.silver(FACT_TABLE).recreate(facts_df.filter("orderid NOT IN ('O1', 'O7')"))
    gold.build_gold(lake)
    lake.silver(FACT_TABLE).recreate(facts_df)
    with simulate_crash("overwrite", lake.gold(gold.TIERS_TABLE)):
        gold.build_gold(lake)
    assert_rows_equal(
        audit_gold(lake).filter("NOT agrees").drop("agrees"),
        [
            (gold.TIERS_TABLE, JANUARY, "total_sales", 2100.0, 1500.0),
            (gold.TIERS_TABLE, FEBRUARY, "total_sales", 100.0, None),
        ],
    )


def get_data_skipping_gains(report_df):
    files = report_df.collect()
    before, after = (
        [f for f in files if f.layout == name] for name in ("as_built", "z_order")
    )
    assert sum(file.row_count for file in before) == sum(
        file.row_count for file in after
    )
    skip_ratio_columns = [
        f"files_skipped_by_{dimension}" for dimension in ("store", "category", "both")
    ]
    return [after[0][column] - before[0][column] for column in skip_ratio_columns]


def test_clustered_copy_skips_more_files_than_fact_table(spark):
    assert (
        min(
            get_data_skipping_gains(
                clustering_quality_report(spark, get_sample_folder("sf0.001"))
            )
        )
        > 0
    )


def test_z_order_improves_data_skipping_with_many_files_per_partition(spark):
    lake = silver.create_lake_from_feeds(spark, get_sample_folder("sf0.01"))
    facts_df = (
        silver.build_fact_table(lake)
        .read()
        .withColumnRenamed("storeid_norm", "storeid")
    )
    clustered_table = lake.silver(silver.CLUSTERED_COPY_TABLE)
    write_clustered(
        clustered_table,
        facts_df,
        (),
        silver.CLUSTER_COLUMNS,
        rows_per_file=facts_df.count() // 16,
    )
    assert min(get_data_skipping_gains(compare_clustering(lake))) > 0.3
    assert len(lake.tables("silver")) == 2
