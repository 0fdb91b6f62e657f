"""Test that refreshes avoid unnecessary shuffling, regardless of the number of keys in a batch."""

import re
from datetime import datetime

import pytest

from storelake.lake import FACT_TABLE
from storelake.operators import dedup, joins
from storelake.plans import gold, kpis
from storelake.plans.facts import prepare_kpi_input
from storelake.plans.incremental import update_fact_table
from storelake.runtime import ScratchDir
from tests.support import assert_rows_equal, create_df, capture_write_plans
from tests.test_updates import deliver, read_facts, make_record


@pytest.mark.parametrize(
    ("lookup", "n_found"), [(joins.semi_join, 100), (joins.anti_join, 900)]
)
def test_rows_are_prefiltered_before_joining_large_key_set(
    spark, monkeypatch, lookup, n_found
):
    join_input_counts, original = [], joins.join_on

    def spy_join_on(df, *args):
        join_input_counts.append(df.count())
        return original(df, *args)

    monkeypatch.setattr(joins, "join_on", spy_join_on)
    monkeypatch.setattr(joins, "BROADCAST_HASHES", 10)
    assert lookup(spark.range(1000), spark.range(0, 1000, 10)).count() == n_found
    assert join_input_counts == [100]


def test_saturated_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_HASHES", 0)
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    df = spark.range(1000).selectExpr("nullif(id % 700, 0) AS key", "id")
    keys_df = spark.range(300)
    assert_rows_equal(joins.semi_join(df, keys_df), df.filter("id < 300"))
    assert_rows_equal(joins.anti_join(df, keys_df), df.filter("id >= 300"))
    with ScratchDir(spark) as scratch:
        assert_rows_equal(
            dedup.deduplicate_sparse(df, ["key"], scratch), df.filter("id < 700")
        )


def test_only_sales_with_duplicate_keys_are_compared(lake, monkeypatch):
    compared_ids, original = [], dedup.keep_first

    def spy_keep_first(df, keys, order):
        if tuple(keys) == ("orderid",):
            compared_ids.append(sorted(str(row.orderid) for row in df.collect()))
        return original(df, keys, order)

    monkeypatch.setattr(dedup, "keep_first", spy_keep_first)
    sales = [
        make_record("once", "02-01"),
        make_record(None, "02-02", "Z"),
        make_record(None, "02-01"),
    ]
    deliver(lake, 0, sales, [make_record("r", "02-01"), make_record("r", "02-02")])
    update_fact_table(lake)
    deliver(
        lake, 1, [make_record("once", "02-02", "A"), make_record("new", "02-01")], []
    )
    update_fact_table(lake)
    assert compared_ids == [["None", "None"], ["once", "once"]]
    expected = [(None, "M", "02-01"), ("once", "A", "02-02"), ("new", "M", "02-01")]
    assert_rows_equal(read_facts(lake), expected)


def test_daily_and_monthly_order_counts_share_one_shuffle(spark, lake):
    timestamps = [
        datetime(2024, 1, 1),
        datetime(2024, 1, 31, 23),
        datetime(2024, 2, 29),
        None,
    ]
    rows = [
        ("a", region, ts, 0.1, 2)
        for ts in timestamps
        for region in ("North", "North", None)
    ]
    rows += [
        ("b", "North", timestamps[1], 0.2, 1),
        (None, "South", timestamps[0], None, None),
    ]
    schema = (
        "orderid string, region string, ordertime timestamp_ntz, salesamount double"
    )
    facts_df = create_df(spark, f"{schema}, quantity int", rows)
    facts_df = facts_df.selectExpr("*", "7 AS storeid", "0 AS anomalyflag_sales")
    lake.silver(FACT_TABLE).overwrite(facts_df)
    table_names = [gold.DAILY_SALES_TABLE, gold.MONTHLY_SALES_TABLE]
    with capture_write_plans() as plans:
        gold.build_gold(lake, table_names)
    assert sum(bool(re.search(r"keys=\[[^\]]*orderid", plan)) for plan in plans) == 1
    for name in table_names:
        grouped = prepare_kpi_input(facts_df).groupBy(gold.GOLD_TABLES[name], "region")
        assert_rows_equal(lake.gold(name).read(), grouped.agg(*kpis.sales_measures()))
