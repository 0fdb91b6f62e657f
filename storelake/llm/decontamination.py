"""Detect and remove training documents that contain benchmark passages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    struct,
)

from storelake.llm.batches import document_key
from storelake.llm.phrase_index import PositionalIndex
from storelake.runtime import unique_name


def measure_contamination(
    index: PositionalIndex,
    benchmark_items: DataFrame,
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    slop: int = 0,
) -> DataFrame:
    """Measure the overlap between each indexed document and the benchmark.

    Returns ``id``, ``n_words``, ``n_hit``, sorted ``item_ids`` and ``contaminated`` per indexed row.
    Every n-gram of ``window`` words in an item is searched for; shorter items are matched whole.
    ``n_hit`` counts the words covered by a match. Null text has no words, in documents or items.
    Item IDs are deduplicated, and items with a null ID count toward ``n_hit`` but are not listed.
    """
    matches = index.search(benchmark_items, item_id_col, item_text_col, window, slop)
    hits = matches.groupBy("segment", "ordinal").agg(
        _count_covered_positions(collect_set(struct("start", "end"))).alias("n_hit"),
        sort_array(collect_set("query_id")).alias("item_ids"),
    )
    return index.documents.join(hits, ["segment", "ordinal"], "left").select(
        "id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark_items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    slop: int = 0,
) -> DataFrame:
    """Drop the rows that ``measure_contamination`` would flag, preserving all columns.

    Each row is evaluated on its own text, even if it shares an ID with another row.
    """
    join_key = unique_name("key")
    keyed_docs = docs.withColumn(join_key, document_key(id_col, text_col))
    with PositionalIndex.temporary(keyed_docs, join_key, text_col) as index:
        matches = index.search(
            benchmark_items, item_id_col, item_text_col, window, slop
        )
    return keyed_docs.join(
        matches.select(col("id").alias(join_key)), join_key, "anti"
    ).drop(join_key)


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by the union of the (start, end) spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        newly_covered = max_end - greatest(acc["reach"], span["start"])
        return struct(
            max_end.alias("reach"), (acc["total"] + newly_covered).alias("total")
        )

    zero = lit(0).cast("long")
    initial = struct(zero.alias("reach"), zero.alias("total"))
    return aggregate(sort_array(spans), initial, merge_span)["total"]
