"""Stage feed records by day and incrementally update the fact rows affected by changed records.

Bronze is ordered by arrival, so finding the join matches of a late row there would require a full
scan. Silver therefore stages every deduplicated record in a table partitioned by day. A record that
is later superseded stays staged, where it is harmless and identifies the day of its old fact rows.

An update works per order id. It finds the orders that added or removed records can affect, rejoins
only those, and writes only the difference. Every step compares against stored data before writing,
so rerunning after an interruption creates no duplicates. A sale is staged before its fact rows are
written, so an order that is not staged has no existing fact rows to compare against.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from storelake.functions.parsing import parse_timestamp
from storelake.functions.times import day_of
from storelake.lake import (
    CHANGED_DAYS_TABLE,
    DEVICE_TABLE,
    FACT_TABLE,
    DAY_PARTITIONED_TABLES,
    SALES_TABLE,
    STALE_COPIES_TABLE,
    Lake,
)
from storelake.operators.conform import with_order_date
from storelake.operators.dedup import deduplicate_by_range, deduplicate_sparse
from storelake.operators.joins import semi_join, anti_join
from storelake.plans.cleaning import (
    READING_KEY,
    SALE_KEY,
    fill_reading_defaults,
    fill_sales_defaults,
)
from storelake.plans.facts import matched_rows
from storelake.plans.silver import read_all_records, write_fact_table
from storelake.runtime import ScratchDir, run_concurrently
from storelake.tables.merges import (
    apply_row_diff,
    differences,
    in_values,
    collect_distinct_periods,
    replace_rows,
)
from storelake.tables.table import Table

# Landed records by feed.
RecordsByFeed = Mapping[str, DataFrame]

_JOIN_KEY = ("instant", "storeid")


class _FeedSpec(NamedTuple):
    fill: Callable[[DataFrame], DataFrame]
    key: Sequence[str]

    @property
    def copies_share_time(self) -> bool:
        return "ordertime" in self.key

    def survivors(self, records: DataFrame, scratch: ScratchDir) -> DataFrame:
        """Deduplicate the records and add the parsed timestamp and order date.

        If ``copies_share_time``, the result is sorted by timestamp and ready to be staged.
        """
        if not self.copies_share_time:
            return _with_parsed_time(deduplicate_sparse(records, self.key, scratch))
        parsed_df = records.withColumn("instant", parse_timestamp("ordertime"))
        return _with_order_date(
            deduplicate_by_range(parsed_df, self.key, along="instant")
        )


_FEED_SPECS = {
    SALES_TABLE: _FeedSpec(fill_sales_defaults, SALE_KEY),
    DEVICE_TABLE: _FeedSpec(fill_reading_defaults, READING_KEY),
}


def initialize_facts(lake: Lake) -> None:
    """Rebuild both staging tables and build the fact table from them, deduplicating only once."""
    jobs = [
        partial(rebuild_staging_table, lake, feed)
        for feed in (SALES_TABLE, DEVICE_TABLE)
    ]
    sales, readings = run_concurrently(lake.spark, *jobs)
    write_fact_table(
        lake, _build_facts_from_staged(lake, sales.read(), readings.read())
    )


def rebuild_staging_table(lake: Lake, feed: str) -> Table:
    """Deduplicate all of a feed's records and overwrite its staging table with the result."""
    spec = _FEED_SPECS[feed]
    with ScratchDir(lake.spark) as scratch:
        deduped_df = spec.survivors(spec.fill(read_all_records(lake, feed)), scratch)
        return lake.silver(DAY_PARTITIONED_TABLES[feed]).overwrite(
            deduped_df,
            ["order_date"],
            schema_change="replace",
            arranged=spec.copies_share_time,
        )


def find_duplicates_of(
    feed: str, records: DataFrame, candidates: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return the ``candidates`` that share a deduplication key with any of ``records``."""
    return semi_join(
        candidates, scratch.save(records.select(*_FEED_SPECS[feed].key).distinct())
    )


def apply_fact_changes(
    lake: Lake, added: RecordsByFeed, removed: RecordsByFeed | None = None
) -> None:
    """Apply added and removed records to the fact table, with the same result as a full rebuild.

    A record that is both added and removed is kept. Changed regions and days are marked stale for
    gold and the read-optimized copies before any fact row is modified.
    """
    with ScratchDir(lake.spark) as scratch:
        jobs = [
            partial(
                _FeedChange, lake, feed, added[feed], (removed or {}).get(feed), scratch
            )
            for feed in (SALES_TABLE, DEVICE_TABLE)
        ]
        sales, readings = run_concurrently(lake.spark, *jobs)

        # Duplicates of a reading share its timestamp, so they are in the same day partition.
        staged_readings = readings.filed_like(readings.changed, READING_KEY)
        affected_readings = readings.changed.union(staged_readings).dropna(
            subset=list(_JOIN_KEY)
        )
        affected_orders = sales.changed.union(
            sales.filed_like(affected_readings, _JOIN_KEY)
        )
        affected_orders = scratch.save(affected_orders.select(*SALE_KEY).distinct())

        # Duplicates of an order can fall on any day. This is the only scan of all partitions, and
        # it reads a single column.
        order_partitions = semi_join(
            sales.file.read().select(*SALE_KEY, "order_date"), affected_orders
        )
        staged_sales = sales.filed_like(order_partitions, SALE_KEY)
        deduped_sales = sales.settle(staged_sales)

        # A staged reading may have been superseded by a duplicate from another store.
        matched_readings = readings.filed_like(
            deduped_sales.dropna(subset=list(_JOIN_KEY)), _JOIN_KEY
        )
        deduped_readings = readings.settle(
            staged_readings.union(readings.filed_like(matched_readings, READING_KEY))
        )
        new_facts, *_ = run_concurrently(
            lake.spark,
            partial(
                scratch.save,
                with_order_date(
                    _build_facts_from_staged(lake, deduped_sales, deduped_readings)
                ),
            ),
            partial(sales.file_winners, deduped_sales),
            partial(readings.file_winners, deduped_readings),
        )

        table = lake.silver(FACT_TABLE).recover()
        staged_keys = staged_sales.select(*SALE_KEY)
        days = collect_distinct_periods(staged_sales, "order_date")
        old_facts = semi_join(
            table.read().filter(in_values("order_date", days)), staged_keys
        )
        row_diff = scratch.save(
            differences(old_facts, semi_join(new_facts, staged_keys))
        )
        inserts = anti_join(new_facts, staged_keys).withColumns(
            {"copies": lit(1), "gained": lit(1)}
        )
        changes = row_diff.unionByName(inserts)
        _mark_partitions_stale(lake, changes)
        apply_row_diff(table, changes)
        run_concurrently(lake.spark, sales.unfile_withdrawn, readings.unfile_withdrawn)


class _FeedChange:
    """The records that one update adds to and removes from a feed, in the staging schema."""

    def __init__(
        self,
        lake: Lake,
        feed: str,
        added: DataFrame,
        removed: DataFrame | None,
        scratch: ScratchDir,
    ):
        self._rules = _FEED_SPECS[feed]
        self._scratch = scratch
        self._gone = None
        self._added = self._rules.fill(added)
        self.file = lake.silver(DAY_PARTITIONED_TABLES[feed]).recover()
        self._filed_days = {day for (day,) in self.file.partitions()}
        self.changed = _with_parsed_time(self._added)
        if removed is not None:
            self._gone = scratch.save(
                _with_parsed_time(self._rules.fill(removed).subtract(self._added))
            )
            self.changed = self.changed.union(self._gone)

    def filed_like(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return previously staged records that match ``rows`` on order date and ``columns``."""
        keys = rows.select(*columns, "order_date").filter(
            in_values("order_date", self._filed_days)
        )
        keys = self._scratch.save(keys.distinct())
        pruned_df = self.file.read().filter(
            in_values("order_date", collect_distinct_periods(keys, "order_date"))
        )
        return self._scratch.save(semi_join(pruned_df, keys))

    def settle(self, staged_df: DataFrame) -> DataFrame:
        """Deduplicate the added records with ``staged_df``. ``_unfiled`` flags unstaged rows."""
        valid_df = staged_df if self._gone is None else staged_df.subtract(self._gone)
        # The flag is the last column, so a staged record wins a tie with an identical added one.
        existing_df = valid_df.select(
            *self._added.columns, lit(False).alias("_unfiled")
        )
        candidates = existing_df.union(self._added.withColumn("_unfiled", lit(True)))
        return self._scratch.save(self._rules.survivors(candidates, self._scratch))

    def file_winners(self, deduped_df: DataFrame) -> None:
        unstaged_df = deduped_df.filter("_unfiled").drop("_unfiled")
        self.file.append(unstaged_df, arranged=self._rules.copies_share_time)

    def unfile_withdrawn(self) -> None:
        if self._gone is not None:
            replace_rows(self.file, self._gone, self._gone.limit(0), stored_scope=True)


def _mark_partitions_stale(lake: Lake, changes: DataFrame) -> None:
    for state_table in map(lake.silver, (CHANGED_DAYS_TABLE, STALE_COPIES_TABLE)):
        if state_table.recover().exists():
            state_table.append(changes.select(*state_table.read().columns).distinct())


def _build_facts_from_staged(
    lake: Lake, sales: DataFrame, readings: DataFrame
) -> DataFrame:
    join_inputs = [
        df.withColumn("ordertime", col("instant")) for df in (sales, readings)
    ]
    return matched_rows(*join_inputs, lake.rules.categories)


def _with_parsed_time(records: DataFrame) -> DataFrame:
    """Add the parsed timestamp and order date.

    ``explode`` blocks predicate pushdown, so a date filter does not parse the timestamp again.
    """
    return _with_order_date(
        records.withColumn("instant", explode(array(parse_timestamp("ordertime"))))
    )


def _with_order_date(df: DataFrame) -> DataFrame:
    return df.withColumn("order_date", day_of("instant"))
