"""Test that streams match batch results across arrival orders, batch boundaries and restarts."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from storelake.lake import FACT_TABLE, SALES_TABLE
from storelake.plans.gold import DAILY_SALES_TABLE, build_gold
from storelake.sources.feeds import Feed
from storelake.streaming import day_close, devices, incidents, landing, matching, sales
from storelake.streaming.sinks import UntrackedRowsError
from tests import awkward
from tests.support import assert_rows_equal, list_data_files, create_input_df

# Maps each expected result to its streaming job, input datasets and output (layer, table).
STREAMS = {
    "bronze_sales_stream_load": (
        landing.land_sales_messages,
        ["sales_messages"],
        ("bronze", SALES_TABLE),
    ),
    "stream_daily_region_sales": (
        sales.track_daily_sales,
        ["fact_archive"],
        ("gold", DAILY_SALES_TABLE),
    ),
    "stream_sales_reading_match": (
        matching.match_live_feeds,
        ["sales_events", "device_readings"],
        ("silver", matching.MATCHES_TABLE),
    ),
    "stream_closed_day_totals": (
        day_close.close_days,
        ["sales_messages"],
        ("gold", day_close.CLOSED_DAYS_TABLE),
    ),
    "stream_device_latest_status": (
        devices.track_device_status,
        ["device_readings"],
        ("gold", devices.STATUS_BOARD_TABLE),
    ),
    "stream_store_anomaly_windows": (
        devices.track_anomaly_windows,
        ["device_readings"],
        ("gold", devices.ALERTS_TABLE),
    ),
    "stream_anomaly_bursts": (
        incidents.track_incidents,
        ["device_readings"],
        ("gold", incidents.INCIDENTS_TABLE),
    ),
}


def delete_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash after the last batch was written."""
    commits_dir = Path(checkpoint_dir) / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_incrementally_with_replay(lake, input_dir, job, input_names, table_name):
    """Process the out-of-order rows in two runs, replaying a batch at the start of the second."""
    tables = awkward.tables()
    for run_index in (0, 1):
        for name in input_names:
            awkward.write_table(
                input_dir / name / f"{run_index}.parquet",
                name,
                tables[name][run_index::2],
            )
        job(
            lake,
            *[Feed(str(input_dir / name)).stream(lake.spark) for name in input_names],
        )
        if run_index == 0:
            delete_last_commit(lake.checkpoint(table_name))


def test_late_anomaly_merges_two_incidents(lake, tmp_path):
    batches = [["01 21:00", "01 23:00", "02 03:00"], ["02 01:00"], []]
    expected = [[(2,), (1,)], [(4,)], [(4,)]]
    for batch_id, timestamps in enumerate(batches):
        rows = [
            {"storeid": "7", "ordertime": f"2024-03-{ts}", "anomalyflag": "1"}
            for ts in timestamps
        ]
        awkward.write_table(
            tmp_path / f"feed/{batch_id}.parquet", "device_readings", rows
        )
        incidents.track_incidents(lake, Feed(str(tmp_path / "feed")).stream(lake.spark))
        incidents_df = lake.gold(incidents.INCIDENTS_TABLE).read()
        assert_rows_equal(incidents_df.select("anomalies"), expected[batch_id])


def test_outlier_date_does_not_rewrite_intervening_incidents(lake, tmp_path):
    def process_batch(batch_id, timestamps):
        rows = [
            {"storeid": "7", "ordertime": str(ts), "anomalyflag": "1"}
            for ts in timestamps
        ]
        awkward.write_table(
            tmp_path / f"feed/{batch_id}.parquet", "device_readings", rows
        )
        incidents.track_incidents(lake, Feed(str(tmp_path / "feed")).stream(lake.spark))

    table = lake.gold(incidents.INCIDENTS_TABLE)
    *march_timestamps, latest_ts = [
        datetime(2024, 3, 1) + timedelta(hours=hour) for hour in range(100)
    ]
    process_batch(0, ["2024-01-01", "2024-02-01", *march_timestamps])
    earlier_files = {
        file for file in list_data_files(table) if "2024-03" not in str(file)
    }
    process_batch(1, ["2000-01-01", latest_ts])
    assert len(earlier_files) == 2 and earlier_files < list_data_files(table)
    assert_rows_equal(table.read().select("anomalies"), [(1,), (1,), (1,), (100,)])


def test_daily_sales_stream_rejects_totals_written_by_batch_job(lake, tmp_path):
    def make_fact(order_id, amount):
        sale = {
            "orderid": order_id,
            "sales_amount": amount,
            "ordertime": datetime(2024, 3, 1),
        }
        return sale | {"anomalyflag_sales": 0}

    def stream_order(order_id):
        awkward.write_table(
            tmp_path / f"feed/{order_id}.parquet",
            "fact_archive",
            [make_fact(order_id, 5)],
        )
        sales.track_daily_sales(lake, Feed(str(tmp_path / "feed")).stream(lake.spark))

    stream_order("early")
    facts_df = create_input_df(
        lake.spark, "fact_archive", [make_fact("A", 100), make_fact("B", 200)]
    )
    lake.silver(FACT_TABLE).overwrite(facts_df)
    build_gold(lake, [DAILY_SALES_TABLE])
    for order_id in ("late", "after a restart"):
        with pytest.raises(UntrackedRowsError):
            stream_order(order_id)
    daily_sales_df = lake.gold(DAILY_SALES_TABLE).read()
    assert_rows_equal(
        daily_sales_df.select("total_sales", "distinct_orders"), [(300.0, 2)]
    )


def test_totals_are_published_at_day_close_and_adjusted_for_late_orders(lake, tmp_path):
    def process_message(sequence_no, enqueued_at, body):
        message = {
            "partition_id": 0,
            "sequence_no": sequence_no,
            "enqueued_at": enqueued_at,
        }
        path = tmp_path / f"feed/{sequence_no}.parquet"
        awkward.write_table(path, "sales_messages", [message | {"body": body}])
        day_close.close_days(lake, Feed(str(path.parent)).stream(lake.spark))
        totals_df = lake.gold(day_close.CLOSED_DAYS_TABLE).read()
        return totals_df.select("on_time_orders", "late_orders")

    body_template = b'{"OrderID":"%s","OrderTime":"2024-03-01"}'
    assert_rows_equal(
        process_message(0, datetime(2024, 3, 2, 23), body_template % b"A"), []
    )
    assert_rows_equal(process_message(1, datetime(2024, 3, 3), None), [(1, 0)])
    assert_rows_equal(
        process_message(2, datetime(2024, 3, 3), body_template % b"B"), [(1, 1)]
    )
    assert_rows_equal(
        lake.gold(day_close.ADJUSTMENTS_TABLE).read().select("orderid"), [("B",)]
    )


def test_running_stream_publishes_as_rows_arrive(spark, lake, tmp_path):
    def write_reading(file_name, ts, status):
        reading = {
            "storeid": "7",
            "devicetype": "POS",
            "ordertime": ts,
            "devicestatus": status,
        }
        awkward.write_table(tmp_path / file_name, "device_readings", [reading])
        (tmp_path / file_name).rename(tmp_path / "feed" / file_name)

    (tmp_path / "feed").mkdir()
    write_reading("first.parquet", "2024-03-02", "OK")
    readings_df = Feed(str(tmp_path / "feed")).stream(spark)
    query = devices.track_device_status(lake, readings_df, interval="100 milliseconds")
    status_table = lake.gold(devices.STATUS_BOARD_TABLE)
    try:
        query.processAllAvailable()
        assert_rows_equal(
            status_table.read().select("devicestatus", "readings"), [("OK", 1)]
        )
        write_reading("late.parquet", "2024-03-01", "FAIL")
        query.processAllAvailable()
        assert_rows_equal(
            status_table.read().select("devicestatus", "readings"), [("OK", 2)]
        )
    finally:
        query.stop()
