"""Test incremental merges, upserts and backfills across multiple batches, reruns and crashes."""

import re
from datetime import date, datetime

import pytest

from storelake.lake import (
    DEVICE_TABLE,
    FACT_TABLE,
    DAY_PARTITIONED_TABLES,
    MERGED_LOADS_TABLE,
)
from storelake.plans import gold, silver
from storelake.plans.facts import FACT_COLUMNS
from storelake.plans.incremental import (
    append_bronze_batch,
    update_fact_table,
    update_gold,
    update_silver,
)
from storelake.tables.loads import Load
from tests.support import (
    assert_rows_equal,
    list_data_files,
    create_input_df,
    simulate_crash,
)


def make_record(order_id, day, customer_id="M"):
    """Build a sale or device reading. Deduplication keeps the lowest customer ID per order."""
    return {
        "orderid": order_id,
        "customerid": customer_id,
        "storeid": "7",
        "ordertime": f"2024-{day}",
    }


def deliver(lake, batch_id, sales, readings):
    feeds = {"sales_events": sales, "device_readings": readings}
    input_dfs = [
        create_input_df(lake.spark, name, rows) for name, rows in feeds.items()
    ]
    append_bronze_batch(lake, *input_dfs, Load("test", batch_id))


def read_facts(lake):
    facts_df = lake.silver(FACT_TABLE).read()
    return facts_df.selectExpr(
        "orderid", "customerid", "substring(string(order_date), 6)"
    )


def test_late_and_corrected_rows_update_only_affected_periods(lake):
    order_days = {
        "kept": "01-01",
        "moved": "02-01",
        "voided": "03-01",
        "waiting": "03-02",
    }
    readings = [
        make_record("r", day) for day in ("01-01", "02-01", "03-01", "03-03", "04-01")
    ]
    deliver(
        lake,
        0,
        [make_record(order_id, day) for order_id, day in order_days.items()],
        readings,
    )
    update_fact_table(lake)
    update_gold(lake)
    tables = [lake.silver(FACT_TABLE), *map(lake.gold, gold.GOLD_TABLES)]
    january_files = {
        file
        for table in tables
        for file in list_data_files(table)
        if "=2024-01" in str(file)
    }

    corrections = [
        make_record("kept", "01-01", "Z"),
        make_record("moved", "04-01", "A"),
    ]
    corrections += [make_record("voided", "never", "A"), make_record("late", "03-03")]
    deliver(lake, 1, corrections, [make_record("r", "03-02")])
    update_fact_table(lake)
    with simulate_crash("overwrite_partitions", lake.gold(gold.MONTHLY_SALES_TABLE)):
        update_gold(lake)
    update_gold(lake)

    assert_rows_equal(
        read_facts(lake),
        [
            ("kept", "M", "01-01"),
            ("waiting", "M", "03-02"),
            ("late", "M", "03-03"),
            ("moved", "A", "04-01"),
        ],
    )
    monthly_df = (
        lake.gold(gold.MONTHLY_SALES_TABLE)
        .read()
        .select("order_month", "distinct_orders")
    )
    assert_rows_equal(
        monthly_df,
        [(datetime(2024, m, 1), count) for m, count in {1: 1, 3: 2, 4: 1}.items()],
    )
    assert len(january_files) == len(tables) and all(
        file.exists() for file in january_files
    )


def test_merge_recovers_from_crash_at_each_step(lake):
    deliver(lake, 0, [make_record("moved", "02-01")], [make_record("r", "02-01")])
    update_fact_table(lake)
    deliver(lake, 1, [make_record("moved", "04-01", "A")], [make_record("r", "04-01")])
    for step, table_name in [
        ("append", DAY_PARTITIONED_TABLES[DEVICE_TABLE]),
        ("drop_partitions", FACT_TABLE),
        ("_promote_successor", MERGED_LOADS_TABLE),
    ]:
        with simulate_crash(step, lake.silver(table_name)):
            update_fact_table(lake)
    assert [
        lake.silver(table_name).read().count()
        for table_name in DAY_PARTITIONED_TABLES.values()
    ] == [2, 2]
    # Reprocessing the original day must not restore the superseded duplicate.
    deliver(lake, 2, [], [make_record("another", "02-01")])
    update_fact_table(lake)
    assert_rows_equal(read_facts(lake), [("moved", "A", "04-01")])


def test_insert_only_update_preserves_existing_partition_files(lake):
    deliver(lake, 0, [make_record("first", "02-01")], [make_record("r", "02-01")])
    update_fact_table(lake)
    files_before = list_data_files(lake.silver(FACT_TABLE))
    deliver(lake, 1, [make_record("late", "02-01")], [])
    update_fact_table(lake)
    assert files_before < list_data_files(lake.silver(FACT_TABLE))
    assert_rows_equal(
        read_facts(lake), [("first", "M", "02-01"), ("late", "M", "02-01")]
    )


def test_region_change_propagates_to_fact_table_copies_after_crash(lake):
    def make_sale(order_id, day, region, customer_id="M"):
        return make_record(order_id, day, customer_id) | {"region": region}

    sales = [
        make_sale("kept", "02-01", "West"),
        make_sale("stays", "03-01", ""),
        make_sale("moved", "02-01", ""),
    ]
    deliver(lake, 0, sales, [make_record("r", "02-01"), make_record("r", "03-01")])
    update_silver(lake)
    region_table, clustered_table = map(
        lake.silver, (silver.REGION_COPY_TABLE, silver.CLUSTERED_COPY_TABLE)
    )
    files_before = list_data_files(region_table) | list_data_files(clustered_table)

    deliver(lake, 1, [make_sale("moved", "03-01", "North", "A")], [])
    with simulate_crash("drop_partitions", clustered_table):
        update_silver(lake)
    update_silver(lake)
    expected = [("kept", "West"), ("stays", None), ("moved", "North")]
    for table in (region_table, clustered_table):
        assert_rows_equal(table.read().select("orderid", "region"), expected)
    assert sorted(region_table.read().columns) == sorted(FACT_COLUMNS)
    assert (
        len(
            files_before
            & (list_data_files(region_table) | list_data_files(clustered_table))
        )
        == 3
    )


def test_update_rejects_lake_not_partitioned_by_period(spark, lake):
    with pytest.raises(ValueError, match="partition_by_period"):
        update_fact_table(lake.for_one_run(spark, partition_by_period=False))
