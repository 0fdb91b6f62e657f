"""Join streaming sales to streaming device readings on store and timestamp.

Either side may arrive first, with unbounded delay, so records are retained until their day is
expired. A stream-stream join would hold both feeds in the state store without splitting skewed
keys. Instead, seen records are stored in a table by day, and each batch reads only its own days.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from storelake.functions.parsing import parse_timestamp
from storelake.functions.retail import UNKNOWN_STATUS, anomaly_flag
from storelake.lake import Lake
from storelake.operators.conform import select_without_pushdown, with_order_date
from storelake.operators.joins import join_on
from storelake.runtime import ScratchDir
from storelake.schemas import MATCH_KEY
from storelake.sources.datasets import stream_dataset
from storelake.streaming.sinks import process_stream
from storelake.tables.inspection import union_with_labels
from storelake.tables.loads import Load, append_load, create_load_table, read_records
from storelake.tables.merges import in_values, collect_distinct_periods

SEEN_RECORDS_TABLE = "live_match_records"
MATCHES_TABLE = "live_matches"

_RETENTION_CUTOFF_PROPERTY = "storelake.horizon"
_SALE_COLUMNS = ("orderid", "storeid", "ordertime", "salesamount")
_READING_COLUMNS = ("devicetype", "devicestatus", "anomalyflag_sales")


def match_live_feeds(
    lake: Lake, sales: DataFrame, readings: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each distinct match of a sale and a reading as soon as both have arrived.

    Records are deduplicated before the join, so duplicates cannot cause fan-out.
    """
    state_table = lake.silver(SEEN_RECORDS_TABLE)
    matches_table = lake.silver(MATCHES_TABLE)
    records = _records(sales, readings)

    def process_batch(batch: DataFrame, load: Load) -> None:
        if cutoff_date := state_table.details().properties.get(
            _RETENTION_CUTOFF_PROPERTY
        ):
            batch = batch.filter(col("order_date") >= cutoff_date)
        candidates = state_table.read().filter(
            in_values("order_date", collect_distinct_periods(batch, "order_date"))
        )
        batch_keys = batch.select(*MATCH_KEY).distinct()
        with ScratchDir(lake.spark) as scratch:
            existing = scratch.save(join_on(candidates, batch_keys, MATCH_KEY, "semi"))
            new = scratch.save(
                join_on(batch.distinct(), existing, batch.columns, "anti")
            )
            matches = _join_sales_to_readings(new, new.unionByName(existing)).union(
                _join_sales_to_readings(existing, new)
            )
            # Write matches before state. If the batch is replayed, its load is detected and skipped.
            append_load(matches_table, matches, load)
            state_table.append(new)

    state_table.recover().create(records.schema, lake.period_layout("order_date"))
    create_load_table(
        matches_table,
        _join_sales_to_readings(state_table.read(), state_table.read()).schema,
    )
    return process_stream(
        records, lake.checkpoint(matches_table), process_batch, interval
    )


def expire_state_before(lake: Lake, cutoff_date: date) -> None:
    """Drop join state before ``cutoff_date``. Existing matches are kept and not emitted again."""
    state_table = lake.silver(SEEN_RECORDS_TABLE).recover()
    if state_table.exists():
        effective_cutoff = max(
            str(cutoff_date),
            state_table.details().properties.get(_RETENTION_CUTOFF_PROPERTY, ""),
        )
        state_table.set_property(_RETENTION_CUTOFF_PROPERTY, effective_cutoff)
        state_table.drop_partitions(
            partition
            for partition in state_table.partitions()
            if partition[0] < effective_cutoff
        )


def _records(sales: DataFrame, readings: DataFrame) -> DataFrame:
    """Union both feeds into one stream, projected to the columns needed for the match output."""
    key_cols = ["storeid", parse_timestamp("ordertime").alias("ordertime")]
    status = coalesce("devicestatus", lit(UNKNOWN_STATUS)).alias("devicestatus")
    flag = anomaly_flag("anomalyflag").alias("anomalyflag_sales")
    feeds = {
        "sales": select_without_pushdown(sales, *key_cols, "orderid", "salesamount"),
        "device": select_without_pushdown(
            readings, *key_cols, "devicetype", status, flag
        ),
    }
    return with_order_date(
        union_with_labels(feeds, label="feed").dropna(subset=MATCH_KEY)
    )


def _join_sales_to_readings(
    sale_records: DataFrame, reading_records: DataFrame
) -> DataFrame:
    sales = sale_records.filter("feed = 'sales'").select(*_SALE_COLUMNS)
    readings = reading_records.filter("feed = 'device'").select(
        *MATCH_KEY, *_READING_COLUMNS
    )
    return (
        sales.hint("merge")
        .join(readings, list(MATCH_KEY))
        .select(*_SALE_COLUMNS, *_READING_COLUMNS)
    )


def stream_sales_reading_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales and readings in ``data_dir`` and return all matches."""
    lake = Lake.for_one_run(spark, partition_by_period=True)
    sales = stream_dataset(spark, data_dir, "sales_events")
    match_live_feeds(lake, sales, stream_dataset(spark, data_dir, "device_readings"))
    return read_records(lake.silver(MATCHES_TABLE))
