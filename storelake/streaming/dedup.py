"""Streaming deduplication that avoids skew from heavily duplicated keys."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Emit one row per key, no matter how late duplicates arrive. Keys default to all columns.

    Unlike an aggregation, Spark's streaming deduplication has no map-side combine before the
    shuffle. Each input task therefore deduplicates within each Arrow batch first, which requires
    neither a shuffle nor state.
    """
    keys = list(keys or df.columns)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(keys)
