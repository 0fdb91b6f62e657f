"""Detect sales message fields and types that the declared schema silently drops or coerces."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    from_json,
    inline,
    left,
    lit,
    map_entries,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import StringType

from storelake.functions.columns import first_match
from storelake.schemas import MESSAGE_ORDER, RECORD_FIELDS
from storelake.sources.datasets import read_dataset
from storelake.sources.messages import decode_messages

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_TEXT_FIELDS = [
    name for name, data_type in RECORD_FIELDS.items() if data_type == StringType()
]
_NUMBER_FIELDS = [name for name in RECORD_FIELDS if name not in _TEXT_FIELDS]


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report the message count and enqueue time range per top-level key, JSON type and finding.

    The finding is ``undeclared`` for a key missing from the schema, ``nulled`` for a value that is
    incompatible with its field's type, ``made_text`` for one coerced to a string, and otherwise
    ``ok``. Redelivered messages are counted once, and those that are not JSON objects are ignored.
    """
    decoded = decode_messages(
        messages.select(*MESSAGE_ORDER, "body").distinct(),
        keep=["enqueued_at", "body", "well_formed"],
        columns=[name.lower() for name in _NUMBER_FIELDS],
    )
    fields = decoded.filter("well_formed").select("*", inline(_fields(col("body"))))

    name = col("field_name")
    json_type = col("json_type")
    value = coalesce(
        *[when(name == field, col(field.lower())) for field in _NUMBER_FIELDS]
    )
    is_invalid_number = name.isin(_NUMBER_FIELDS) & (
        value.isNull() | (json_type != "number")
    )
    findings = {
        "undeclared": ~name.isin(*RECORD_FIELDS),
        "nulled": is_invalid_number & (json_type != "null"),
        "made_text": name.isin(_TEXT_FIELDS) & ~json_type.isin("string", "null"),
    }
    return fields.groupBy(
        name, json_type, first_match(findings, "ok").alias("finding")
    ).agg(
        count("*").alias("messages"),
        F.min("enqueued_at").alias("first_seen_at"),
        F.max("enqueued_at").alias("last_seen_at"),
    )


def _fields(body: Column) -> Column:
    """Extract each distinct ``field_name`` of a JSON object with its last value's ``json_type``."""
    # The number 1 and the string "1" parse to the same text, so prefix every string with "s" first.
    prefixed_json = regexp_replace(body.cast("string"), _JSON_STRING, '"s$1"')
    entries = reverse(map_entries(from_json(prefixed_json, "map<string, string>")))

    def describe_field(entry: Column) -> Column:
        first_char = left(entry["value"], lit(1))
        type_conditions = {
            "null": first_char.isNull(),
            "string": first_char == "s",
            "object": first_char == "{",
            "array": first_char == "[",
            "boolean": first_char.isin("t", "f"),
        }
        name = substr(entry["key"], lit(2)).alias("field_name")
        return struct(name, first_match(type_conditions, "number").alias("json_type"))

    def deduplicate_keys(items: Column) -> Column:
        keys = array_distinct(items["key"])
        deduplicated = transform(
            keys, lambda key: items[array_position(items["key"], key) - 1]
        )
        return when(size(keys) == size(items), items).otherwise(deduplicated)

    # The one-element array binds the entries to a lambda variable, so the body is parsed only once.
    return transform(transform(array(entries), deduplicate_keys)[0], describe_field)


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``detect_schema_drift`` on a data directory's broker messages."""
    return detect_schema_drift(read_dataset(spark, data_dir, "sales_messages"))
