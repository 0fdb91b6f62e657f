"""Build fact rows: one per sale and device reading with the same store and timestamp.

A sale with several readings appears several times, and a sale with none does not appear at all.
The reports in ``storelake.quality.matching`` measure both effects.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from storelake.functions.money import AMOUNT_TYPE
from storelake.functions.retail import (
    PRODUCT_CATEGORIES,
    anomaly_flag,
    product_category,
    store_number,
)
from storelake.operators.conform import (
    column_types,
    conform_names,
    conform_types,
    with_periods,
)
from storelake.plans.cleaning import clean_readings, clean_sales
from storelake.schemas import MATCH_KEY
from storelake.sources.datasets import read_landed_feeds, read_dataset
from storelake.tables.inspection import union_with_labels

# The columns of the fact table, in order.
FACT_COLUMNS = (
    "orderid",
    "customerid",
    "storeid_norm",
    "productcategory",
    "region",
    "quantity",
    "unitprice",
    "salesamount",
    "ordertime",
    "devicetype",
    "temperature",
    "devicestatus",
    "anomalyflag_sales",
    "anomalytype",
)

# Maps legacy column names to the names that the KPIs expect.
KPI_COLUMN_RENAMES = {"sales_amount": "salesamount", "storeid_norm": "storeid"}

_SALE_COLUMNS = (
    "orderid",
    "customerid",
    "region",
    "product",
    "quantity",
    "unitprice",
    "salesamount",
)
_READING_COLUMNS = (
    "devicetype",
    "temperature",
    "devicestatus",
    "anomalyflag",
    "anomalytype",
)


def build_fact_rows(
    sales: DataFrame,
    readings: DataFrame,
    categories: Mapping[str, str] = PRODUCT_CATEGORIES,
) -> DataFrame:
    """Clean both landed feeds and join them with ``matched_rows``."""
    return matched_rows(
        clean_sales(sales, (*MATCH_KEY, *_SALE_COLUMNS)),
        clean_readings(readings, (*MATCH_KEY, *_READING_COLUMNS)),
        categories,
    )


def matched_rows(
    sales: DataFrame,
    readings: DataFrame,
    categories: Mapping[str, str] = PRODUCT_CATEGORIES,
) -> DataFrame:
    """Enrich both cleaned feeds and inner join them on the store id string and timestamp.

    Both sides grow with the data, so this uses a sort-merge join, never a broadcast; adaptive query
    execution splits skewed timestamps. Enriching first keeps long product text out of the shuffle.
    """
    enriched_sales = sales.select(*MATCH_KEY, *_SALE_COLUMNS).withColumns(
        {
            "storeid_norm": store_number("storeid"),
            "productcategory": product_category("product", categories),
        }
    )
    enriched_readings = readings.select(*MATCH_KEY, *_READING_COLUMNS).withColumn(
        "anomalyflag_sales", anomaly_flag("anomalyflag")
    )
    return (
        enriched_sales.hint("merge")
        .join(enriched_readings, list(MATCH_KEY))
        .select(*FACT_COLUMNS)
    )


def conform_facts(df: DataFrame, amount_type: str = "double") -> DataFrame:
    """Conform names and types to the KPI schema and add day and month columns. Idempotent."""
    types = {
        "salesamount": amount_type,
        "quantity": "int",
        "ordertime": "timestamp_ntz",
    }
    return with_periods(conform_types(conform_names(df, KPI_COLUMN_RENAMES), types))


def prepare_kpi_input(facts: DataFrame) -> DataFrame:
    """Conform fact rows, with a bigint store id and a decimal amount for exact sums."""
    stored_type = column_types(conform_names(facts, KPI_COLUMN_RENAMES))["salesamount"]
    amount_type = (
        stored_type if stored_type.startswith("decimal") else AMOUNT_TYPE.simpleString()
    )
    return conform_types(conform_facts(facts, amount_type), {"storeid": "bigint"})


def landed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows from a data folder's landed feeds."""
    return build_fact_rows(*read_landed_feeds(spark, data_dir))


def archived_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a data folder's fact archive and prepare it for aggregation."""
    return prepare_kpi_input(read_dataset(spark, data_dir, "fact_archive"))


def conform_names_and_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform a data folder's legacy archive and untyped readings to one schema and union them."""

    def read_conformed(name: str) -> DataFrame:
        return conform_facts(read_dataset(spark, data_dir, name)).select(
            "orderid",
            col("storeid").cast("string"),
            "quantity",
            "salesamount",
            "ordertime",
            "order_date",
            "order_month",
        )

    sources = {
        name: read_conformed(name) for name in ("fact_archive", "device_readings")
    }
    return union_with_labels(sources, label="source_table")
