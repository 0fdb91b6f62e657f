"""Test reading messages, CSV files and a JDBC warehouse. Malformed inputs are synthetic."""

import pytest

from storelake.lake import DEVICE_TABLE
from storelake.sources.device_files import (
    DeviceFiles,
    HiddenFileError,
    records_of_lines,
)
from storelake.sources.feeds import Feed
from storelake.sources.messages import decode_messages
from storelake.streaming.landing import land_device_files
from tests import awkward
from tests.support import assert_rows_equal, create_df

UNPARSED_RESULT = (None, None, None, False)

MESSAGE_BODY_CASES = {
    b'{"OrderID":"A","Quantity":2,"SalesAmount":3,"Other":1}': ("A", 2, 3.0, True),
    b' { "OrderID" : "\\u00e9" }\n': ("é", None, None, True),
    b'{"OrderID":5,"Quantity":"3","SalesAmount":1.5}': ("5", None, 1.5, True),
    b'{"Quantity":2.5,"SalesAmount":"NaN","OrderID":"B"}': ("B", None, None, True),
    b'{"Quantity":2147483648,"OrderID":"C"}': ("C", None, None, True),
    b'{"Quantity":{"OrderID":"inner"},"SalesAmount":[1],"OrderID":"D"}': (
        "D",
        None,
        None,
        True,
    ),
    b'{"OrderID":{"a":[1]},"Quantity":true}': ('{"a":[1]}', None, None, True),
    b'{"OrderID":1.50}': ("1.50", None, None, True),
    b'{"OrderID": 1e3}': ("1e3", None, None, True),
    b'{"orderid":"A"}': (None, None, None, True),
    b'{"OrderID":"A"': UNPARSED_RESULT,
    b'{"OrderID":"A"}{"OrderID":"B"}': UNPARSED_RESULT,
    b'{"OrderID":"A"}}': UNPARSED_RESULT,
    b'{"OrderID":"A"}]': UNPARSED_RESULT,
    b'{"OrderID":"A"},"x":1': UNPARSED_RESULT,
    b'{"OrderID":"A"},"_end":true} junk': UNPARSED_RESULT,
    b'1,"_record":{"OrderID":"A"}': UNPARSED_RESULT,
    b'{"OrderID":"A","Quantity":"3","Region":"No': UNPARSED_RESULT,
    b'{"OrderID":"A","Quantity":oops}': UNPARSED_RESULT,
    b'{"OrderID":"A","SalesAmount":NaN}': UNPARSED_RESULT,
    b'[{"OrderID":"A"}]': UNPARSED_RESULT,
    b"\xff\xfe": UNPARSED_RESULT,
    b"": UNPARSED_RESULT,
    None: UNPARSED_RESULT,
}


def test_type_mismatch_nulls_field_and_malformed_json_nulls_record(spark):
    messages_df = create_df(
        spark, "body binary", [(body,) for body in MESSAGE_BODY_CASES]
    )
    decoded_df = decode_messages(messages_df, keep=["body", "well_formed"])
    rows = decoded_df.select(
        "body", "orderid", "quantity", "salesamount", "well_formed"
    ).collect()
    assert {body: tuple(fields) for body, *fields in rows} == MESSAGE_BODY_CASES


def test_reads_csv_files_with_custom_columns(spark, tmp_path):
    (tmp_path / "short.csv").write_text("StoreID,Firmware,OrderID\nStore-007,v2,A\n")
    df = DeviceFiles(str(tmp_path), columns=["StoreID", "Firmware", "OrderID"]).read(
        spark
    )
    assert_rows_equal(df, [("short.csv", "A", None, None, "Store-007", *[None] * 10)])


def test_edge_case_file_names_and_lines_match_across_batch_stream_and_archive(
    spark, lake, tmp_path
):
    file_names = {
        "_x.csv": "%5Fx.csv",
        ".x.csv": "%2Ex.csv",
        "d_10:00.csv": "d_10%3A00.csv",
    }
    lines = [awkward.CSV_HEADER, "A,B", "\t", "  ", ""]
    (tmp_path / "csv").mkdir()
    for escaped_name in file_names.values():
        (tmp_path / "csv" / escaped_name).write_text("\n".join(lines))
    files = DeviceFiles(str(tmp_path / "csv"), escaped_names=True)
    land_device_files(lake, files)
    archive_rows = [(name, *line) for name in file_names for line in enumerate(lines)]
    archive_df = create_df(
        spark, "file_name string, line_no long, line_text string", archive_rows
    )

    expected = [
        (name, *fields) for name in file_names for fields in [("A", "B"), ("\t", None)]
    ]
    streamed_df = lake.bronze(DEVICE_TABLE).read()
    for df in (files.read(spark), streamed_df, records_of_lines(archive_df)):
        assert_rows_equal(df.select("file_name", "orderid", "customerid"), expected)


@pytest.mark.parametrize("name", ["_late.csv", "day/.b.csv"])
def test_hidden_data_file_raises_error(spark, tmp_path, name):
    (tmp_path / "day").mkdir()
    (tmp_path / name).write_text(awkward.CSV_HEADER)
    for load in (DeviceFiles.read, DeviceFiles.stream):
        with pytest.raises(HiddenFileError, match=name):
            load(DeviceFiles(str(tmp_path)), spark)


def test_feed_renames_columns_and_casts_to_timestamp_ntz(spark, tmp_path):
    spark.sql("SELECT TIMESTAMP '2024-06-01 12:00:00Z' AS timestamp").write.parquet(
        f"{tmp_path}/t"
    )
    df = Feed(f"{tmp_path}/t", rename={"timestamp": "enqueued_at"}).read(spark)
    assert df.dtypes == [("enqueued_at", "timestamp_ntz")]
    assert str(df.first().enqueued_at) == "2024-06-01 12:00:00"
