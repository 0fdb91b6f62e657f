"""Helpers shared by the column expressions."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, translate, try_divide, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Resolve a column or column name to a ``Column``, as Spark's built-in functions do."""
    return col(column) if isinstance(column, str) else column


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def first_match(conditions: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the label of the first true condition, or ``default`` if there is none."""
    branches = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*branches, lit(default))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def is_missing(text: ColumnOrName) -> Column:
    """Check whether a string is null or empty."""
    text = as_column(text)
    return text.isNull() | (text == "")


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with a zero of the same type."""
    return coalesce(value, lit(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
