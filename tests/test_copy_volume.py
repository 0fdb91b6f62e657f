"""Test that the region copy is written from the fact table's files without a shuffle."""

from storelake.plans import silver
from storelake.plans.incremental import update_fact_table
from storelake.tables.layout import coalesce_for_write, write_partitioned
from tests.support import (
    assert_rows_equal,
    list_data_files,
    get_physical_plan,
    capture_write_plans,
)
from tests.test_updates import deliver, make_record


def test_region_copy_is_built_and_updated_without_shuffle(lake):
    for batch_id, order_id in enumerate("AB"):
        deliver(
            lake,
            batch_id,
            [make_record(order_id, "02-01") | {"region": "West"}],
            [make_record("r", "02-01")],
        )
        update_fact_table(lake)
        with capture_write_plans() as plans:
            silver.update_copies(lake)
        shuffle_plans = [plan for plan in plans if "Exchange" in plan]
        assert len(shuffle_plans) == 1 and "rangepartitioning" in shuffle_plans[0]
    region_copy_df = lake.silver(silver.REGION_COPY_TABLE).read()
    assert_rows_equal(
        region_copy_df.select("orderid", "region"), [("A", "West"), ("B", "West")]
    )


def test_coalesce_for_write_avoids_small_files(spark, lake):
    df = spark.range(0, 600, 1, 6).selectExpr("id", "id % 40 AS many", "id % 3 AS few")
    table = write_partitioned(lake.silver("things"), df, ["few"], coalesce_for_write)
    assert len(list_data_files(table)) == 3
    assert_rows_equal(table.read(), df)
    assert "Exchange" in get_physical_plan(coalesce_for_write(df, ["many"]))
