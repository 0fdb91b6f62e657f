"""The retail record schema shared by both feeds, and related column lists and keys."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Retail record fields, named as in JSON keys and CSV headers, with the sales feed's types.
RECORD_FIELDS = {
    "OrderID": StringType(),
    "CustomerID": StringType(),
    "Region": StringType(),
    "StoreID": StringType(),
    "Product": StringType(),
    "Quantity": IntegerType(),
    "UnitPrice": DoubleType(),
    "SalesAmount": DoubleType(),
    "OrderTime": StringType(),
    "DeviceType": StringType(),
    "Temperature": DoubleType(),
    "DeviceStatus": StringType(),
    "AnomalyFlag": IntegerType(),
    "AnomalyType": StringType(),
}

RECORD_COLUMNS = tuple(field.lower() for field in RECORD_FIELDS)

DEVICE_RECORD_SCHEMA = StructType(
    [StructField(column, StringType()) for column in RECORD_COLUMNS]
)

MESSAGE_KEY = ("partition_id", "sequence_no")

# Sort key that orders messages as the broker enqueued them.
MESSAGE_ORDER = ("enqueued_at", *MESSAGE_KEY)

DEVICE_KEY = ("storeid", "devicetype")

# Join key between sales and readings. The timestamp comes first because Spark sorts
# timestamps much faster than strings with a common prefix.
MATCH_KEY = ("ordertime", "storeid")
