"""Compact the small files produced by frequent appends into fewer, larger files."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, pmod, struct, xxhash64

from storelake.operators.joins import join_on
from storelake.runtime import ScratchDir
from storelake.tables.layout import list_data_files
from storelake.tables.loads import LOAD_COLUMNS, in_load_range, get_latest_loads
from storelake.tables.merges import (
    PARTITIONS_PER_STEP,
    in_partitions,
    iter_partition_batches,
    read_partitions,
)
from storelake.tables.table import Table, get_partitions

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CompactionReport:
    """A table's data file counts before and after compaction."""

    files_before: int
    files_after: int


def compact(
    table: Table, target_file_bytes: int, partitions_per_step: int = PARTITIONS_PER_STEP
) -> CompactionReport:
    """Compact a table in place without changing its data.

    Only partitions that would end up with fewer files are rewritten, in batches of at most
    ``partitions_per_step``. An interruption cannot lose or duplicate rows, because each batch's new
    files are fully written before its old files are removed.
    """
    partition_cols = table.recover().details().partition_columns
    target_file_count = ceil(col("bytes") / target_file_bytes)
    file_stats = list_data_files(table).groupBy(*partition_cols)
    file_stats = file_stats.agg(
        count("*").alias("files"), F.sum("file_size").alias("bytes")
    )
    with ScratchDir(table.spark) as scratch:
        file_stats = scratch.save(file_stats)
        files_before = file_stats.agg(F.sum("files")).first()[0] or 0
        if partition_cols:
            candidates = _find_compaction_candidates(
                table, file_stats, target_file_count
            )
            for partitions in iter_partition_batches(
                candidates, partition_cols, partitions_per_step
            ):
                plan = _plan_compaction(
                    candidates.filter(in_partitions(partition_cols, partitions)),
                    partition_cols,
                    target_file_count,
                )
                _compact_partitions(table, partition_cols, scratch.save(plan))
        elif (
            target_count_row := file_stats.filter(target_file_count < col("files"))
            .select(target_file_count)
            .first()
        ):
            table.overwrite(table.read().repartition(target_count_row[0]))
    report = CompactionReport(files_before, list_data_files(table).count())
    logger.info(
        "compacted %s from %d to %d files",
        table,
        report.files_before,
        report.files_after,
    )
    return report


def _find_compaction_candidates(
    table: Table, file_stats: DataFrame, target_file_count: Column
) -> DataFrame:
    """Return partitions with too many files, and completed loads small enough to be merged."""
    has_excess_files = target_file_count < col("files")
    if table.details().partition_columns != LOAD_COLUMNS:
        return file_stats.filter(has_excess_files)
    return file_stats.filter(
        (has_excess_files | (target_file_count == 1))
        & in_load_range({}, get_latest_loads(table))
    )


def _plan_compaction(
    file_stats: DataFrame, partition_cols: tuple[str, ...], target_file_count: Column
) -> DataFrame:
    """Map each partition to rewrite to its ``_target`` partition and that target's file ID range.

    Loads from the same source are merged into the latest of those loads.
    """
    group_cols = (
        ["load_source"] if partition_cols == LOAD_COLUMNS else list(partition_cols)
    )
    targets = file_stats.groupBy(*group_cols).agg(
        F.max(struct(*partition_cols)).alias("_target"),
        F.sum("files").alias("files"),
        F.sum("bytes").alias("bytes"),
    )
    first_file_id = (
        F.sum(target_file_count).over(Window.orderBy(*group_cols)) - target_file_count
    )
    file_ranges = targets.filter(target_file_count < col("files")).select(
        *group_cols,
        "_target",
        target_file_count.alias("_files"),
        first_file_id.alias("_first_file"),
    )
    return join_on(file_stats.select(*partition_cols), file_ranges, group_cols)


def _compact_partitions(
    table: Table, partition_cols: tuple[str, ...], plan: DataFrame
) -> None:
    partitions = get_partitions(plan, partition_cols)
    if not partitions:
        return
    n_files = plan.agg(F.max(col("_first_file") + col("_files"))).first()[0]
    existing = read_partitions(table, partitions)
    # Hash each row's physical location rather than its values, so duplicates spread evenly too.
    hashed = existing.withColumn("_hash", xxhash64("_metadata"))
    file_id = col("_first_file") + pmod("_hash", "_files")
    repartitioned = (
        join_on(hashed, broadcast(plan), partition_cols)
        .withColumns({name: col("_target")[name] for name in partition_cols})
        .repartitionById(n_files, file_id.cast("int"))
    )
    table.rewrite_partitions(
        repartitioned.select(*existing.columns), partitions, arranged=True
    )
