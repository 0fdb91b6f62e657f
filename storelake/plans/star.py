"""Model the fact rows as a star schema with stable surrogate keys for reporting tools."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, when, xxhash64

from storelake.functions.columns import zero_if_null
from storelake.functions.money import to_decimal_amount
from storelake.lake import Lake
from storelake.operators.conform import conform_names, conform_types
from storelake.operators.joins import join_on
from storelake.operators.sequences import with_running_totals
from storelake.plans.facts import FACT_COLUMNS, landed_facts
from storelake.runtime import ScratchDir, run_concurrently
from storelake.sources.datasets import read_dataset
from storelake.tables.inspection import union_with_labels
from storelake.tables.loads import Load, append_load, get_latest_loads
from storelake.tables.table import Table

STAR_FACT_TABLE = "star_sales"

# Maps each dimension to the fact column that its surrogate key replaces.
DIMENSIONS = {
    "store": "storeid_norm",
    "customer": "customerid",
    "region": "region",
    "category": "productcategory",
    "device_type": "devicetype",
}

_NULL_KEY = 0
_SURROGATE_KEY_BUCKETS = 4096


def dimension_table(lake: Lake, dimension: str) -> Table:
    """Return the dimension table holding each member's surrogate key, value and ``first_load``."""
    return lake.gold(f"dim_{dimension}")


def load_star(lake: Lake, facts: DataFrame, load_name: str) -> Table:
    """Append fact rows with legacy or current column names to the star schema, once per load name.

    Only missing dimension members are inserted, and before the facts that reference them, so an
    interrupted load is safe to rerun. Nulls and empty strings are treated as regular members.
    """
    table = lake.gold(STAR_FACT_TABLE).recover()
    if table.exists() and load_name in get_latest_loads(table):
        return table
    renamed = conform_names(facts, {"sales_amount": "salesamount"}).select(
        *FACT_COLUMNS
    )
    with ScratchDir(lake.spark) as scratch:
        rows = scratch.save(
            conform_types(renamed, {"storeid_norm": "long", "salesamount": "double"})
        )
        dimension_tasks = [
            partial(_add_members, lake, name, rows, load_name) for name in DIMENSIONS
        ]
        run_concurrently(lake.spark, *dimension_tasks)
        for dimension, column in DIMENSIONS.items():
            key_lookup = _read_active_members(lake, dimension).drop("first_load")
            rows = join_on(rows, key_lookup, [column], "left").drop(column)
        append_load(table, rows, Load(load_name))
    return table


def _read_active_members(lake: Lake, dimension: str) -> DataFrame:
    """Read the members that new facts may reference, excluding those whose value was erased."""
    is_active = col(DIMENSIONS[dimension]).isNotNull() | (
        col(f"{dimension}_key") == _NULL_KEY
    )
    return dimension_table(lake, dimension).read().filter(is_active)


def _add_members(lake: Lake, dimension: str, rows: DataFrame, load_name: str) -> None:
    """Insert new members with surrogate keys continuing from the current maximum.

    Values are numbered in hash buckets to avoid processing them all in a single task.
    """
    column = DIMENSIONS[dimension]
    key_column = f"{dimension}_key"
    values = rows.select(column).distinct().withColumn("first_load", lit(load_name))
    table = dimension_table(lake, dimension).recover()
    existing = table.create(
        values.select(lit(0).cast("long").alias(key_column), "*").schema
    ).read()
    max_key = existing.agg(zero_if_null(F.max(key_column))).first()[0]

    active_values = _read_active_members(lake, dimension).select(column)
    new_members = join_on(values, active_values, [column], "anti").withColumn(
        "n", lit(1)
    )
    bucket = pmod(xxhash64(column), lit(_SURROGATE_KEY_BUCKETS))
    numbered = with_running_totals(new_members, [], column, bucket, ["n"])
    new_key = when(col(column).isNull(), _NULL_KEY).otherwise(
        col("n_before") + max_key + 1
    )
    table.append(numbered.select(new_key.alias(key_column), column, "first_load"))


def summarize_dimension_members(lake: Lake) -> DataFrame:
    """Return every dimension member with its fact row count and total sales."""
    amount = to_decimal_amount("salesamount").alias("amount")
    keys = [col(f"{name}_key").alias(name) for name in DIMENSIONS]
    unpivoted = (
        lake.gold(STAR_FACT_TABLE)
        .read()
        .unpivot([amount], keys, "dimension", "member_key")
    )
    totals = unpivoted.groupBy("dimension", "member_key").agg(
        count("*").alias("fact_rows"),
        F.sum("amount").cast("double").alias("total_sales"),
    )

    def read_members(dimension: str) -> DataFrame:
        value = col(DIMENSIONS[dimension]).cast("string").alias("member_value")
        key = col(f"{dimension}_key").alias("member_key")
        return dimension_table(lake, dimension).read().select(value, key, "first_load")

    members = union_with_labels(
        {name: read_members(name) for name in DIMENSIONS}, label="dimension"
    )
    return join_on(members, totals, ["dimension", "member_key"], "left").fillna(
        {"fact_rows": 0}
    )


def sales_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a data directory's archive, then its current facts, and summarize dimension members."""
    lake = Lake.for_one_run(spark)
    load_star(lake, read_dataset(spark, data_dir, "fact_archive"), "archive")
    load_star(lake, landed_facts(spark, data_dir), "current")
    return summarize_dimension_members(lake)
