"""Clean and deduplicate the raw sales and device feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from storelake.functions.money import AMOUNT_TYPE
from storelake.functions.parsing import parse_decimal, parse_double, parse_timestamp
from storelake.functions.retail import UNKNOWN_PRODUCT, UNKNOWN_STATUS, flag_value
from storelake.operators.conform import select_without_pushdown
from storelake.operators.dedup import deduplicate
from storelake.schemas import RECORD_COLUMNS
from storelake.sources.datasets import read_dataset

# Deduplication keys for raw rows. Timestamps are compared as strings.
SALE_KEY = ("orderid",)
READING_KEY = ("orderid", "devicetype", "ordertime")

_TYPED_COLUMNS = {
    "reading_time": lambda: parse_timestamp("ordertime"),
    "celsius": lambda: parse_double("temperature"),
    "exact_celsius": lambda: parse_decimal("temperature", AMOUNT_TYPE),
    "flag": lambda: flag_value("anomalyflag"),
}


def fill_sales_defaults(sales: DataFrame) -> DataFrame:
    """Select the record columns from raw sales and fill null products with a default."""
    return sales.select(*RECORD_COLUMNS).fillna({"product": UNKNOWN_PRODUCT})


def fill_reading_defaults(readings: DataFrame) -> DataFrame:
    """Select the record columns from raw readings and fill null statuses with a default."""
    return readings.select(*RECORD_COLUMNS).fillna({"devicestatus": UNKNOWN_STATUS})


def deduplicate_sales(
    sales: DataFrame, columns: Sequence[str] = RECORD_COLUMNS
) -> DataFrame:
    """Fill null products, deduplicate by order and return ``columns`` with timestamps unparsed."""
    return deduplicate(fill_sales_defaults(sales), SALE_KEY, columns)


def clean_sales(sales: DataFrame, columns: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """Apply ``deduplicate_sales`` and parse ``ordertime`` if it is selected."""
    orders = deduplicate_sales(sales, columns)
    if "ordertime" not in columns:
        return orders
    return orders.withColumn("ordertime", parse_timestamp("ordertime"))


def clean_readings(
    readings: DataFrame, columns: Sequence[str] = RECORD_COLUMNS
) -> DataFrame:
    """Fill null statuses, deduplicate on ``READING_KEY`` and parse ``ordertime``.

    ``columns`` must include ``ordertime``, whose raw string is also returned as ``ordertime_text``.
    Rows that format the same instant differently are not treated as duplicates.
    """
    return deduplicate(
        fill_reading_defaults(readings), READING_KEY, columns
    ).withColumns(
        {"ordertime": parse_timestamp("ordertime"), "ordertime_text": col("ordertime")}
    )


def parse_readings(
    readings: DataFrame, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Select columns from raw readings, dropping rows with a null in any ``required`` column.

    Besides the raw columns, callers can request ``reading_time``, ``flag`` (0, 1 or null), and the
    temperature as ``celsius`` (double) or ``exact_celsius`` (six decimal places). Unparseable
    values become null. Duplicates are kept.
    """
    columns = [
        _TYPED_COLUMNS[name]().alias(name) if name in _TYPED_COLUMNS else name
        for name in (*required, *optional)
    ]
    return select_without_pushdown(readings, *columns).dropna(subset=list(required))


def sales_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the sales in ``data_dir``."""
    return clean_sales(read_dataset(spark, data_dir, "sales_events"))


def readings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the device readings in ``data_dir``."""
    return clean_readings(read_dataset(spark, data_dir, "device_readings"))
