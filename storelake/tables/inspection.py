"""Helpers for previewing and profiling tables after a run."""

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
)

_JSON_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def union_with_labels(
    dfs: Mapping[str, DataFrame], label: str = "table_name"
) -> DataFrame:
    """Union DataFrames, recording each one's name in ``label``. Missing columns become null."""
    labelled = [df.select(lit(name).alias(label), "*") for name, df in dfs.items()]
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled
    )


def preview(
    df: DataFrame, limit: int = 10, order_by: tuple[str, ...] = ()
) -> DataFrame:
    """Return up to ``limit`` rows as ``row_no`` and ``row_json``; arbitrary without ``order_by``."""
    preview_rows = (df.orderBy(*order_by) if order_by else df).limit(limit)
    row_struct = struct(
        *order_by, to_json(struct("*"), _JSON_TIMESTAMP_OPTIONS).alias("_json")
    )
    collected = preview_rows.agg(sort_array(collect_list(row_struct)).alias("lines"))
    return collected.select(posexplode("lines._json")).select(
        (col("pos") + 1).alias("row_no"), col("col").alias("row_json")
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column with the total ``row_count`` and the column's ``null_count``."""
    column_stats = [
        struct(
            lit(name.lower()).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(name)).alias("null_count"),
        )
        for name in df.columns
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
