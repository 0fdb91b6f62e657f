"""Erase customers by nulling their ids in every stored table that has a ``customerid``.

No row is dropped and no other value changes, so deduplication keeps the same records and the gold
metrics, which contain no ids, remain correct. Quarantined input has no such column. If its raw text
contains the customer id, that text is nulled, while its key and rejection reason are preserved.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    concat,
    count,
    count_distinct,
    explode,
    format_string,
    from_json,
    get,
    is_valid_utf8,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    split,
    transform,
    trim,
    when,
)

from storelake.functions.columns import ascii_lower, zero_if_null
from storelake.functions.money import to_decimal_amount
from storelake.lake import (
    DEVICE_TABLE,
    FACT_TABLE,
    LAYERS,
    SALES_TABLE,
    WAREHOUSE_TABLE,
    Lake,
)
from storelake.operators.joins import join_on
from storelake.plans.bronze import snapshot_warehouse
from storelake.plans.incremental import append_bronze_batch
from storelake.plans.silver import (
    CLUSTER_COLUMNS,
    CLUSTERED_COPY_TABLE,
    REGION_COPY_TABLE,
    build_silver,
)
from storelake.quality.validation import (
    QUARANTINED_LINES_TABLE,
    QUARANTINED_MESSAGES_TABLE,
)
from storelake.runtime import ScratchDir, run_concurrently
from storelake.schemas import MESSAGE_KEY
from storelake.sources.datasets import get_dataset_feed, read_landed_feeds, read_dataset
from storelake.tables.inspection import union_with_labels
from storelake.tables.layout import repartition_with_salt, cluster_by_zorder
from storelake.tables.loads import Load
from storelake.tables.merges import iter_partition_batches, read_partitions
from storelake.tables.table import Table

# The key columns and raw input column of each quarantine table.
_QUARANTINE_TABLES = {
    QUARANTINED_MESSAGES_TABLE: (MESSAGE_KEY, "body"),
    QUARANTINED_LINES_TABLE: (("file_name", "line_no"), "line_text"),
}

# Characters that can terminate a value in JSON or CSV, including malformed input.
_DELIMITERS = r"""\x00-\x1F"',;:=|&<>{}\[\]\\"""
_QUOTED_STRING = r'"(?:[^"\\]++|\\.)*+"'

# Broadcast the requested ids up to this size, which includes a fixed overhead per id.
BROADCAST_BYTES = 32 * 1024 * 1024
_BYTES_PER_ENTRY = 64


def erase_customers(lake: Lake, requests: DataFrame) -> None:
    """Erase each ``customerid`` in ``requests``, ignoring ASCII case and surrounding spaces.

    Null and blank ids match nothing. Only partitions that contain a requested id are rewritten, and
    their old files are deleted. Rerun an interrupted erasure to complete it.
    """
    with ScratchDir(lake.spark) as scratch:
        ids = (
            requests.select(_normalize_id("customerid").alias("_id"))
            .filter("_id != ''")
            .distinct()
        )
        ids = scratch.save(ids.withColumn("_requested", lit(True)))
        tables = [table for layer in LAYERS for table in lake.tables(layer)]
        target_tables = {
            str(table): table
            for table in tables
            if "customerid" in table.read().columns
        }
        size_bytes = ids.agg(
            zero_if_null(F.sum(octet_length("_id") + _BYTES_PER_ENTRY))
        ).first()[0]
        erase = partial(_erase, lake, ids=ids, in_place=size_bytes <= BROADCAST_BYTES)
        run_concurrently(
            lake.spark, *[partial(erase, table) for table in target_tables.values()]
        )
        for name, (key, raw_column) in _QUARANTINE_TABLES.items():
            if lake.bronze(name).exists():
                _erase_raw_input(lake.bronze(name), key, raw_column, ids, scratch)


def _normalize_id(column: str) -> Column:
    """Trim and ASCII-lowercase an id. ``lower`` is faster, but only correct for ASCII input."""
    text = trim(column)
    is_ascii = (octet_length(text) == length(text)) & is_valid_utf8(text)
    return when(is_ascii, lower(text)).otherwise(ascii_lower(text))


def _erase(lake: Lake, table: Table, ids: DataFrame, in_place: bool) -> None:
    """Null the requested customer ids in ``table``.

    ``in_place`` broadcasts the ids to avoid a shuffle, so each file keeps its rows and their order.
    """
    ids = broadcast(ids) if in_place else ids

    def join_ids(df: DataFrame, how: str) -> DataFrame:
        return join_on(
            df.withColumn("_id", _normalize_id("customerid")), ids, ["_id"], how
        )

    def erase_ids(df: DataFrame) -> DataFrame:
        redacted_id = when(col("_requested").isNull(), col("customerid"))
        return (
            join_ids(df, "left")
            .withColumn("customerid", redacted_id)
            .select(*df.columns)
        )

    partition_columns = table.details().partition_columns
    affected_df = join_ids(table.read(), "semi")
    if not partition_columns:
        if not affected_df.isEmpty():
            table.overwrite(erase_ids(table.read()))
        return
    apply_layout = {
        lake.silver(REGION_COPY_TABLE): repartition_with_salt,
        lake.silver(CLUSTERED_COPY_TABLE): partial(
            cluster_by_zorder, cluster_by=CLUSTER_COLUMNS
        ),
    }.get(table)
    source = table.for_copying(file_by_file=True) if in_place else table
    for partitions in iter_partition_batches(affected_df, partition_columns):
        df = erase_ids(read_partitions(source, partitions))
        df = (
            apply_layout(df, partition_columns) if apply_layout and not in_place else df
        )
        table.rewrite_partitions(
            df, partitions, arranged=in_place or bool(apply_layout)
        )


def _erase_raw_input(
    table: Table,
    key: Sequence[str],
    raw_column: str,
    ids: DataFrame,
    scratch: ScratchDir,
) -> None:
    df = table.read()
    tokens = df.select(*key, explode(_extract_tokens(raw_column)).alias("value"))
    matches = join_on(tokens.withColumn("_id", _normalize_id("value")), ids, ["_id"])
    affected_keys = scratch.save(matches.select(*key, "_requested").distinct())
    if not affected_keys.isEmpty():
        redacted_input = when(col("_requested").isNull(), col(raw_column))
        redacted_df = join_on(df, affected_keys, key, "left").withColumn(
            raw_column, redacted_input
        )
        table.overwrite(redacted_df.select(*df.columns))


def _extract_tokens(raw_column: str) -> Column:
    """Extract the distinct fields, words and quoted strings from possibly malformed input."""

    def unescape(quoted: Column) -> Column:
        return get(from_json(format_string("[%s]", quoted), "array<string>"), 0)

    text = make_valid_utf8(col(raw_column).cast("string"))
    fields = split(text, f"[{_DELIMITERS}]+")
    words = split(text, f"[ {_DELIMITERS}]+")
    strings = transform(regexp_extract_all(text, lit(_QUOTED_STRING), 0), unescape)
    return array_distinct(concat(fields, words, strings))


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a data folder's erasure requests; total rows, orders and sales per table and customer."""
    lake = Lake.for_one_run(spark, partition_by_period=True)
    append_bronze_batch(lake, *read_landed_feeds(spark, data_dir), Load("delivery"))
    snapshot_warehouse(lake, get_dataset_feed(data_dir, "warehouse_orders"))
    build_silver(lake)
    erase_customers(lake, read_dataset(spark, data_dir, "erasure_requests"))

    bronze = {
        "sales": SALES_TABLE,
        "device": DEVICE_TABLE,
        "warehouse": WAREHOUSE_TABLE,
    }
    silver = {
        "fact": FACT_TABLE,
        "by_region": REGION_COPY_TABLE,
        "clustered": CLUSTERED_COPY_TABLE,
    }
    id_columns = ("customerid", "orderid")
    amount = to_decimal_amount("salesamount").alias("amount")
    dfs = {
        label: lake.bronze(name).read().select(*id_columns)
        for label, name in bronze.items()
    }
    dfs |= {
        label: lake.silver(silver[label]).read().select(*id_columns, amount)
        for label in silver
    }
    by_customer = union_with_labels(dfs).groupBy("table_name", "customerid")
    return by_customer.agg(
        count("*").alias("row_count"),
        count_distinct("orderid").alias("distinct_orders"),
        F.sum("amount").cast("double").alias("total_sales"),
    )
