"""Test data quality checks beyond their SQL logic, including quarantining and missing days."""

from datetime import date, datetime, timedelta

import pytest

from storelake.analytics.devices import find_reporting_gaps
from storelake.lake import FACT_TABLE
from storelake.plans import gold
from storelake.plans.facts import build_fact_rows
from storelake.quality import validation
from storelake.quality.audit import audit_gold
from storelake.quality.drift import detect_schema_drift
from storelake.quality.plausibility import profile_numeric_ranges, detect_volume_drops
from storelake.sources.datasets import read_dataset
from tests import awkward
from tests.support import assert_rows_equal, create_input_df


def test_quarantined_messages_keep_their_body(spark, lake, awkward_dir):
    validation.validate_messages(
        lake, read_dataset(spark, awkward_dir, "sales_messages")
    )
    bodies = {
        row["sequence_no"]: row["body"] for row in awkward.tables()["sales_messages"]
    }
    quarantined = lake.bronze(validation.QUARANTINED_MESSAGES_TABLE).read().collect()
    assert quarantined and all(
        row.body == bodies[row.sequence_no] for row in quarantined
    )


def test_missing_day_is_reported_as_volume_drop(spark):
    mondays = [date(2024, 1, 1) + timedelta(weeks=week) for week in range(5)]
    rows_per_day = {"1": [8, 8, 8, 8, 0], "2": [8, 8, 8, 8, 2], "3": [1, 1, 1, 1, 0]}
    sales = [
        {"storeid": store, "ordertime": str(day)}
        for store, counts in rows_per_day.items()
        for day, count in zip(mondays, counts, strict=True)
        for _ in range(count)
    ]
    drops_df = detect_volume_drops(
        {"sales": create_input_df(spark, "sales_events", [*sales, {}])}
    )
    assert_rows_equal(drops_df, [("sales", 1, mondays[4], 0, 8.0)])


@pytest.mark.parametrize("mondays", [(100, 10, 100), (16, 0, 16)])
def test_detects_second_week_volume_drop_and_ignores_outlier_dates(spark, mondays):
    rows_per_day = {
        "2024-03-04": mondays[0],
        "2024-03-11": mondays[1],
        "2024-03-18": mondays[2],
    }
    rows = [{"storeid": "8", "ordertime": day} for day in rows_per_day]
    rows_per_day |= {"2000-01-01": 9, "2030-01-01": 1}
    rows += [
        {"storeid": "7", "ordertime": day}
        for day, n in rows_per_day.items()
        for _ in range(n)
    ]
    feeds = {"sales": create_input_df(spark, "sales_events", rows)}
    drop = ("sales", 7, date(2024, 3, 11), mondays[1], float(mondays[0]))
    assert_rows_equal(detect_volume_drops(feeds), [drop])
    overdue = ("sales", 7, date(2024, 3, 25), 0, sum(mondays) / 3)
    assert_rows_equal(
        detect_volume_drops(feeds, as_of=date(2024, 3, 25)), [drop, overdue]
    )


def test_outlier_date_does_not_create_reporting_gaps(spark):
    device_types = {"2024-03-01": "POS", "2024-03-02": "POS", "2030-01-01": "Kiosk"}
    rows = [
        {"storeid": "7", "devicetype": device_type, "ordertime": ts}
        for ts, device_type in device_types.items()
    ]
    readings_df = create_input_df(spark, "device_readings", rows)
    assert_rows_equal(find_reporting_gaps(readings_df), [])
    gaps_df = find_reporting_gaps(readings_df, as_of=datetime(2024, 3, 9))
    assert_rows_equal(gaps_df, [("7", "POS", datetime(2024, 3, 3), None)])


def test_missing_gold_table_fails_audit_for_every_month(spark, awkward_dir):
    lake = gold.create_lake_from_archive(spark, awkward_dir)
    gold.build_gold(lake, [gold.TIERS_TABLE])
    audit_df = audit_gold(lake).select("table_name", "agrees").distinct()
    assert_rows_equal(
        audit_df, [(name, name == gold.TIERS_TABLE) for name in gold.GOLD_TABLES]
    )


def test_reports_amount_too_large_for_exact_sums(spark, lake, caplog):
    base_row = {"storeid": "7", "ordertime": "2024-03-01"}
    amounts = {"A": 1e22, "B": 5.0, "C": float("inf")}
    sales = [
        base_row | {"orderid": order_id, "salesamount": amount}
        for order_id, amount in amounts.items()
    ]
    feeds = create_input_df(spark, "sales_events", sales), create_input_df(
        spark, "device_readings", [base_row]
    )
    assert_rows_equal(
        profile_numeric_ranges(*feeds), [("sales", "salesamount", 2, 5.0, 1e22, 1)]
    )
    lake.silver(FACT_TABLE).overwrite(build_fact_rows(*feeds))
    gold.build_gold(lake, [gold.TIERS_TABLE])
    assert "1 amounts of 1e22 or more" in caplog.text


def test_schema_drift_distinguishes_numeric_strings_from_numbers(spark):
    # Synthetic payload that deliberately combines JSON edge cases.
    body = rb'{"Quantity":1,"Quantity":"1","\u004frderID":7,"a\"b":{"Region":"\\"},"Product":null}'
    message = {"partition_id": 0, "sequence_no": 0, "enqueued_at": datetime(2024, 6, 1)}
    drift_df = detect_schema_drift(
        create_input_df(spark, "sales_messages", [message | {"body": body}] * 2)
    )
    assert_rows_equal(
        drift_df.drop("first_seen_at", "last_seen_at"),
        [
            ("Quantity", "string", "nulled", 1),
            ("OrderID", "number", "made_text", 1),
            ('a"b', "object", "undeclared", 1),
            ("Product", "null", "ok", 1),
        ],
    )
