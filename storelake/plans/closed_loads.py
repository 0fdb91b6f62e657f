"""Track expired and withdrawn loads to prevent them from being re-ingested.

A load has a user-facing identifier: a broker date for sales, or a file name for the device feed.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from storelake.lake import DEVICE_TABLE, SALES_TABLE, Lake

CLOSED_LOADS_TABLE = "closed_loads"

# The bronze column that identifies a row's load, by feed.
LOAD_ID_COLUMNS = {SALES_TABLE: "load_date", DEVICE_TABLE: "file_name"}

CloseReason = Literal["expired", "withdrawn"]


def close_loads(
    lake: Lake, feed: str, load_ids: DataFrame, reason: CloseReason
) -> None:
    """Idempotently mark a feed's loads as closed, given a single-column DataFrame of load IDs."""
    entries = load_ids.select(lit(feed), load_ids[0].cast("string"), lit(reason))
    entries = entries.toDF("feed", "load_name", "reason")
    table = lake.bronze(CLOSED_LOADS_TABLE).recover().create(entries.schema)
    table.append(entries.subtract(table.read()))


def exclude_closed_loads(lake: Lake, feed: str, rows: DataFrame) -> DataFrame:
    """Filter out rows that belong to the feed's closed loads."""
    table = lake.bronze(CLOSED_LOADS_TABLE)
    if not table.exists():
        return rows
    closed = table.read().filter(col("feed") == feed)
    return rows.join(
        closed, col(LOAD_ID_COLUMNS[feed]).cast("string") == col("load_name"), "anti"
    )


def has_expired_loads(lake: Lake) -> bool:
    """Return whether any load has expired, so bronze lacks records still counted downstream."""
    table = lake.bronze(CLOSED_LOADS_TABLE)
    return table.exists() and not table.read().filter("reason = 'expired'").isEmpty()
