"""Decode the sales feed: broker messages whose binary ``body`` holds one retail record as JSON."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    inline,
    json_array_length,
    lit,
    regexp_extract,
    when,
)
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from storelake.functions.columns import ColumnOrName
from storelake.schemas import RECORD_COLUMNS, RECORD_FIELDS

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_messages(
    messages: DataFrame,
    keep: Sequence[ColumnOrName] = (),
    columns: Sequence[str] = RECORD_COLUMNS,
) -> DataFrame:
    """Parse each message into one row with the record's ``columns``, followed by ``keep``.

    ``keep`` may reference the envelope columns and ``well_formed``, which is true if the body is
    exactly one JSON object. For a malformed body, every record field is null. Keys are
    case-sensitive, and a type mismatch nulls only the affected field.
    """
    fields = [name for name in RECORD_FIELDS if name.lower() in columns]
    record_schema = StructType(
        [StructField(name, RECORD_FIELDS[name]) for name in fields]
    )
    # Spark stops parsing after the first JSON value and ignores trailing content, so the body is
    # parsed twice: wrapped in an object and wrapped in an array. Trailing content is valid in at
    # most one of them: it must start with a comma or the closing bracket, and after a comma only
    # the object expects a key.
    wrapper_schema = StructType(
        [StructField("_record", record_schema), StructField("_end", BooleanType())]
    )
    body = col("body").cast("string")
    wrapped_body = concat(lit('{"_record":'), body, lit(',"_end":true}'))
    is_single_value = json_array_length(concat(lit("["), body, lit("]"))) == 1
    wrapper = when(
        is_single_value, from_json(wrapped_body, wrapper_schema, _STRICT_JSON)
    )
    parsed = messages.select("*", inline(array(wrapper)))

    well_formed = col("_record").isNotNull() & col("_end").isNotNull()
    values = [
        when(well_formed, _decode_field(name, body)).alias(name.lower())
        for name in fields
    ]
    return parsed.withColumn("well_formed", well_formed).select(*values, *keep)


def _decode_field(name: str, body: Column) -> Column:
    """Extract a field, restoring the original text of a decimal Spark reformatted as a string."""
    value = col("_record")[name]
    if RECORD_FIELDS[name] != StringType():
        return value
    raw_number = regexp_extract(body, rf'"{name}"\s*:\s*(-?\d[\d.eE+-]*)', 1)
    is_decimal = value.contains(".") & value.rlike(r"\A-?\d+\.")
    is_reformatted = is_decimal & (
        raw_number.try_cast("double") == value.try_cast("double")
    )
    return when(is_reformatted, raw_number).otherwise(value)
