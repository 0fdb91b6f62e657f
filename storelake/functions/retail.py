"""Retail business rules for store numbers, product categories and anomaly flags."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    map_from_arrays,
    replace,
    try_element_at,
    when,
)

from storelake.functions.columns import ColumnOrName, as_column, indicator
from storelake.functions.parsing import parse_integer, parse_double

# Store ID prefix, and the defaults for a missing product or status.
STORE_LABEL = "Store-"
UNKNOWN_PRODUCT = "Unknown"
UNKNOWN_STATUS = "UNKNOWN"

# Maps each catalog product to its category.
PRODUCT_CATEGORIES = {
    "Mobile": "Electronics",
    "Laptop": "Electronics",
    "Tablet": "Electronics",
    "Printer": "Peripherals",
    "Smartwatch": "Wearables",
}

# Statuses reported by a device that is degraded or down.
WARNING_STATUS = "WARN"
FAILED_STATUS = "FAIL"


def store_number(store_id: ColumnOrName, label: str = STORE_LABEL) -> Column:
    """Remove every ``label`` from a store ID and parse the rest as an integer; null if invalid."""
    return parse_integer(replace(store_id, lit(label), lit("")))


def product_category(
    product: ColumnOrName,
    categories: Mapping[str, str] = PRODUCT_CATEGORIES,
    default: str | None = None,
) -> Column:
    """Look up a product's category by exact name match, falling back to ``default``."""
    lookup = map_from_arrays(lit(list(categories)), lit(list(categories.values())))
    return coalesce(try_element_at(lookup, as_column(product)), lit(default))


def flag_value(text: ColumnOrName) -> Column:
    """Parse a flag as 0 or 1, accepting forms like ``01`` and ``1.0``; other values become null."""
    text = as_column(text)
    number = parse_double(text)
    # Fast path: nearly every flag is a single digit and can skip the regex match.
    return (
        when(text == "0", 0)
        .when(text == "1", 1)
        .when(number == 0, 0)
        .when(number == 1, 1)
    )


def anomaly_flag(text: ColumnOrName) -> Column:
    """Return 1 if the flag parses as 1, otherwise 0; never null."""
    return indicator(flag_value(text) == 1)
