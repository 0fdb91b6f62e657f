"""Interrupted, repeated and incremental runs of erasure, expiry, withdrawal, ledger and star."""

import json
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from storelake.lake import DEVICE_TABLE, FACT_TABLE, SALES_TABLE
from storelake.plans import gold, ledger, silver, star
from storelake.plans.erasure import erase_customers
from storelake.plans.refresh import refresh_incremental, refresh
from storelake.plans.retention import expire_loads
from storelake.plans.withdrawal import withdraw_loads
from storelake.quality import validation
from storelake.settings import Sources
from storelake.sources.device_files import DeviceFiles
from storelake.sources.feeds import Feed
from storelake.sources.messages import decode_messages
from storelake.streaming import matching
from tests import awkward
from tests.support import (
    assert_rows_equal,
    list_data_files,
    create_df,
    create_input_df,
    simulate_crash,
)


class FakeSources:
    """File-backed sources that tests populate with broker messages and device files."""

    def __init__(self, folder):
        self._folder, self._sent = folder, 0
        (folder / "csv").mkdir()
        awkward.write_table(folder / "warehouse.parquet", "warehouse_orders", [])
        self.sources = Sources(
            DeviceFiles(str(folder / "csv"), watch=True),
            Feed(str(folder / "broker")),
            Feed(str(folder / "warehouse.parquet")),
        )

    def sell(self, enqueued_date, *sales):
        """Write a message per (order, customer, date). The lowest customer ID wins deduplication."""
        keys = ("OrderID", "CustomerID", "OrderTime")
        bodies = [
            {"StoreID": "7", **dict(zip(keys, sale, strict=True))} for sale in sales
        ]
        ts = datetime.fromisoformat(enqueued_date)
        messages = [
            {"enqueued_at": ts, "body": json.dumps(body).encode()} for body in bodies
        ]
        self._sent += 1
        awkward.write_table(
            self._folder / f"broker/{self._sent}", "sales_messages", messages
        )

    def sense(self, file_name, *days):
        lines = [awkward.CSV_HEADER, *[f",,,7,,,,,{day}" for day in days]]
        (self._folder / "csv" / file_name).write_text("\n".join(lines))


@pytest.fixture
def shop(tmp_path):
    return FakeSources(tmp_path)


def read_sales(table):
    return table.read().selectExpr("orderid", "customerid", "string(date(ordertime))")


def test_withdrawal_restores_superseded_records_and_recovers_from_crashes(lake, shop):
    may = "2024-05-01"
    june = "2024-06-01"
    july = "2024-07-01"
    shop.sell(
        "2024-07-01", ("twice", "M", may), ("beaten", "M", may), ("unread", "M", july)
    )
    shop.sell(
        "2024-07-02", ("twice", "M", may), ("beaten", "A", june), ("bad", "M", june)
    )
    shop.sense("good.csv", may, june)
    shop.sense("bad.csv", may, july)
    refresh_incremental(lake, shop.sources)

    bad_loads = [date(2024, 7, 2), date(1999, 1, 1)], ["bad.csv"]
    for table in (lake.silver(FACT_TABLE), lake.bronze(SALES_TABLE)):
        with simulate_crash("drop_partitions", table):
            withdraw_loads(lake, *bad_loads)
    withdraw_loads(lake, *bad_loads)
    shop.sell("2024-07-02", ("bad", "M", june))
    refresh_incremental(lake, shop.sources)

    for name in (FACT_TABLE, silver.REGION_COPY_TABLE, silver.CLUSTERED_COPY_TABLE):
        assert_rows_equal(
            read_sales(lake.silver(name)), [("twice", "M", may), ("beaten", "M", may)]
        )
    monthly_df = (
        lake.gold(gold.MONTHLY_SALES_TABLE)
        .read()
        .select("order_month", "distinct_orders")
    )
    assert_rows_equal(monthly_df, [(datetime(2024, 5, 1), 2)])
    assert [
        lake.bronze(name).read().count() for name in (SALES_TABLE, DEVICE_TABLE)
    ] == [3, 2]


def test_expired_loads_are_not_reingested_and_remain_in_fact_table(spark, lake, shop):
    def run_stream_matching():
        sales_df = decode_messages(shop.sources.sales_messages.stream(spark))
        matching.match_live_feeds(
            lake, sales_df, shop.sources.device_files.stream(spark)
        )

    lake = replace(
        lake, settings=replace(lake.settings, keep_loads_from=date(2024, 7, 1))
    )
    june, july = "2024-06-30", "2024-07-01"
    shop.sell(june, ("old", "M", june))
    shop.sell(july, ("new", "M", july))
    for name, days in {
        "old": [june],
        "mixed": ["2024-01-01", july],
        "undated": ["soon"],
    }.items():
        shop.sense(f"{name}.csv", *days)
    refresh(lake, shop.sources, ["bronze"])
    run_stream_matching()

    with simulate_crash("overwrite_partitions", lake.bronze(DEVICE_TABLE)):
        expire_loads(lake)
    expire_loads(lake)
    shop.sell(june, ("old", "M", june))
    shop.sell("2024-07-09", ("late", "M", june))
    refresh(lake, shop.sources, ["bronze", "silver"])
    run_stream_matching()

    expected_sales = [("old", "M", june), ("new", "M", july), ("late", "M", june)]
    assert_rows_equal(read_sales(lake.silver(FACT_TABLE)), expected_sales)
    assert_rows_equal(read_sales(lake.bronze(SALES_TABLE)), expected_sales[1:])
    rows_per_file_df = lake.bronze(DEVICE_TABLE).read().groupBy("file_name").count()
    assert_rows_equal(rows_per_file_df, [("mixed.csv", 2), ("undated.csv", 1)])
    assert lake.silver(matching.SEEN_RECORDS_TABLE).partitions() == {(july,)}
    assert lake.silver(matching.MATCHES_TABLE).read().count() == 2


def test_erasure_removes_id_from_all_files_and_preserves_other_partitions(
    spark, lake, shop
):
    shop.sell("2024-07-01", ("A", "kim ", "2024-05-01"), ("B", "Lee", "2024-06-01"))
    shop.sense("a.csv", "2024-05-01", "2024-06-01")
    refresh_incremental(lake, shop.sources)
    facts = lake.silver(FACT_TABLE)
    june_files = {file for file in list_data_files(facts) if "2024-06" in str(file)}

    requests_df = create_df(spark, "customerid string", [(" KIM",), ("",), (None,)])
    with simulate_crash("overwrite_partitions", facts):
        erase_customers(lake, requests_df)
    erase_customers(lake, requests_df)

    files = map(pq.ParquetFile, Path(lake.settings.root).rglob("part-*.parquet"))
    ids_on_disk = {
        row.get("customerid") for file in files for row in file.read().to_pylist()
    }
    assert ids_on_disk == {None, "Lee"}
    assert_rows_equal(
        read_sales(facts), [("A", None, "2024-05-01"), ("B", "Lee", "2024-06-01")]
    )
    assert june_files < list_data_files(facts)


def test_erasure_redacts_quarantined_records_containing_customer_id(spark, lake):
    # Synthetic malformed messages and lines, each mapped to whether it contains an ID to erase.
    bodies = {
        b'{"CustomerID":"c-1 "}': True,
        b'{"CustomerID":"C\\u002d1"}': True,
        b'{"OrderID":"A","CustomerID":"C-1': True,
        b"\xff customer=C-1&store=7": True,
        b'{"CustomerID":"C-12"}': False,
        b"": False,
    }
    lines = {
        "A,C-1": True,
        'A,"Lee, K"': True,
        "# ask C-1 again": True,
        "A,C-10,Lee": False,
    }
    metadata = {"partition_id": 0, "enqueued_at": datetime(2024, 7, 1)}
    messages = [
        {**metadata, "sequence_no": seq, "body": body}
        for seq, body in enumerate(bodies)
    ]
    validation.validate_messages(
        lake, create_input_df(spark, "sales_messages", messages)
    )
    line_rows = [
        ("a.csv", *line) for line in enumerate([awkward.CSV_HEADER, *lines], 1)
    ]
    schema = "file_name string, line_no long, line_text string"
    validation.validate_lines(lake, create_df(spark, schema, line_rows))

    erase_customers(
        lake, create_df(spark, "customerid string", [("C-1",), ("lee, k",), ("",)])
    )
    assert_rows_equal(
        lake.bronze(validation.QUARANTINED_MESSAGES_TABLE)
        .read()
        .select("sequence_no", "body"),
        [(seq, None if bodies[body] else body) for seq, body in enumerate(bodies)],
    )
    assert_rows_equal(
        lake.bronze(validation.QUARANTINED_LINES_TABLE).read().drop("file_name"),
        [
            (n, "too_few_fields", None if lines[line] else line)
            for n, line in enumerate(lines, 2)
        ],
    )
