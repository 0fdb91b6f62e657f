"""Strict parsers for timestamps and numbers that the feeds deliver as strings.

Spark's casts are lenient: they accept ``2024`` as a timestamp and ``88.2F`` or ``NaN`` as numbers.
Each parser therefore validates the format first. Leading and trailing spaces are ignored, and
malformed input returns null.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import convert_timezone, lit, substring, trim, when
from pyspark.sql.types import DecimalType

from storelake.functions.columns import ColumnOrName, as_column

_ISO_TIME = (
    r"\A\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d++)?(?:Z|[+-]\d\d:\d\d)?)?)?\z"
)
_NUMBER = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_INTEGER = r"\A *+[+-]?\d++ *+\z"


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string as a UTC ``timestamp_ntz``, assuming UTC if it has no offset."""
    text = trim(text)
    local_time = text.try_cast("timestamp_ntz")
    has_offset = (substring(text, -3, 1) == ":") & substring(text, -6, 1).isin("+", "-")
    utc_time = convert_timezone(substring(text, -6, 6), lit("UTC"), local_time)
    return when(text.rlike(_ISO_TIME), when(has_offset, utc_time).otherwise(local_time))


def parse_double(text: ColumnOrName) -> Column:
    """Parse a finite decimal number, with optional sign and exponent, as a double."""
    text = as_column(text)
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER) & (F.abs(value) < math.inf), value)


def parse_decimal(text: ColumnOrName, data_type: DecimalType) -> Column:
    """Parse a number directly to a decimal, avoiding intermediate floating-point rounding."""
    text = as_column(text)
    return when(text.rlike(_NUMBER), text.try_cast(data_type))


def parse_integer(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse ASCII digits with an optional sign; values that overflow ``data_type`` become null."""
    text = as_column(text)
    return when(text.rlike(_INTEGER), text.try_cast(data_type))
