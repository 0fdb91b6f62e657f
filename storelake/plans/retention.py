"""Expire old bronze loads without changing any published metric.

Silver keeps the deduplicated records of both feeds in day-partitioned tables (see
``storelake.plans.filing``). Once a load is merged, late-arriving rows join against those tables and
a full refresh reads from them, so the raw load is no longer needed.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from storelake.functions.parsing import parse_timestamp
from storelake.functions.times import day_of
from storelake.lake import SALES_TABLE, Lake
from storelake.plans.closed_loads import close_loads
from storelake.plans.incremental import FEEDS, update_fact_table
from storelake.runtime import ScratchDir
from storelake.streaming.matching import expire_state_before
from storelake.tables.merges import delete_rows


def expire_loads(lake: Lake) -> None:
    """Delete loads and streaming state dated before the lake's ``keep_loads_from``.

    A sales load is one day of broker messages. A device load is one file, dated by its latest
    parseable timestamp; files without one are retained. Expired loads are recorded before deletion
    and are never re-ingested. If interrupted, rerun to complete the expiry.
    """
    cutoff_date = lake.settings.keep_loads_from
    if cutoff_date is None:
        raise ValueError("expiring loads needs the setting keep_loads_from")
    update_fact_table(lake)
    for feed in FEEDS:
        _expire_feed_loads(lake, feed, cutoff_date)
    expire_state_before(lake, cutoff_date)


def list_stored_loads(lake: Lake, feed: str) -> DataFrame:
    """List each load in a feed's bronze table with its ``load_date`` and ``row_count``."""
    bronze_df = lake.bronze(feed).recover().read()
    row_count = count("*").alias("row_count")
    if feed == SALES_TABLE:
        return bronze_df.groupBy("load_date").agg(row_count)
    latest_date = day_of(F.max(parse_timestamp("ordertime"))).alias("load_date")
    return bronze_df.groupBy("file_name").agg(latest_date, row_count)


def _expire_feed_loads(lake: Lake, feed: str, cutoff_date: date) -> None:
    loads = list_stored_loads(lake, feed)
    with ScratchDir(lake.spark) as scratch:
        expired_ids = scratch.save(
            loads.filter(col("load_date") < cutoff_date).select(loads[0]).dropna()
        )
        close_loads(lake, feed, expired_ids, "expired")
        delete_rows(lake.bronze(feed), expired_ids)
