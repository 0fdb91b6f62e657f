"""Report the published metrics that an update changes, with their before and after values."""

import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from storelake.lake import Lake
from storelake.plans.gold import GOLD_KEY, read_gold
from storelake.plans.incremental import (
    get_stale_periods,
    create_lake_with_pending_batch,
    update_fact_table,
    update_gold,
)
from storelake.runtime import materialize
from storelake.tables.merges import in_values

_TOLERANCE = 1e-9


def restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two snapshots of the unioned gold tables, adding a leading ``change_type`` column.

    A row in only one snapshot is ``added`` or ``removed``. An updated row appears twice, as
    ``before`` and ``after``. Doubles within 1e-9 of each other are treated as equal.
    """
    measures = [(name, dtype) for name, dtype in after.dtypes if name not in GOLD_KEY]

    def pack_rows(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            struct(*GOLD_KEY).alias("key"), struct(*after.columns).alias(side)
        )

    def is_equal(name: str, dtype: str) -> Column:
        is_close = (
            F.abs(old[name] - new[name]) <= _TOLERANCE
            if dtype == "double"
            else lit(False)
        )
        return old[name].eqNullSafe(new[name]) | is_close.eqNullSafe(True)

    def tag_change(
        row: Column, other: Column, unmatched_type: str, matched_type: str
    ) -> Column:
        change_type = when(other.isNull(), unmatched_type).otherwise(matched_type)
        return struct(change_type.alias("change_type"), row.alias("row"))

    old, new = col("old"), col("new")
    unchanged = functools.reduce(
        operator.and_, [is_equal(*measure) for measure in measures]
    )
    changes = array(
        tag_change(old, new, "removed", "before"),
        tag_change(new, old, "added", "after"),
    )
    return (
        pack_rows(before, "old")
        .join(pack_rows(after, "new"), "key", "full")
        .filter(old.isNull() | new.isNull() | ~unchanged)
        .select(inline(changes))
        .filter("row IS NOT NULL")
        .select("change_type", "row.*")
    )


def restate_gold(lake: Lake) -> DataFrame:
    """Run ``update_gold`` on tables it previously built and return the ``restatements``.

    Only stale days and months are read and compared.
    """
    stale_filters = [
        in_values(column, periods)
        for column, periods in get_stale_periods(lake).items()
    ]
    before = materialize(read_gold(lake).filter(operator.or_(*stale_filters)))
    update_gold(lake)
    return restatements(before, read_gold(lake).filter(operator.or_(*stale_filters)))


def gold_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold changes from adding a data directory's pending batch to its landed feeds."""
    lake = create_lake_with_pending_batch(
        spark, data_dir, update_fact_table, update_gold
    )
    update_fact_table(lake)
    return restate_gold(lake)
