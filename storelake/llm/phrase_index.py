"""A distributed positional inverted index, with exact-phrase and proximity search.

The index is partitioned by document. Each task converts a few megabytes of text into a *segment*:
word positions run consecutively across its documents, and each term has a posting list. Building
therefore needs no shuffle, and the segment size bounds the row size of even the most frequent term.
At query time, each segment intersects the posting lists of the query terms independently, starting
from the rarest term of each phrase. This runs locally in the task that reads the segment. Only the
few segments that cross a file split boundary are shuffled for reassembly.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import count, groupby, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storelake.llm.batches import (
    slice_by_size,
    value_lengths,
    lengths_to_offsets,
    pack_bytes,
    to_valid_utf8,
    unpack_bytes,
)
from storelake.llm.words import split_words, extract_words
from storelake.runtime import ScratchDir

SEGMENT_BYTES = 8 << 20

_GAP_DTYPE = np.dtype("<u4")
_POSITION_MASK = (1 << 32) - 1
_CANDIDATES_PER_STEP = 1 << 20

# Gaps are mostly zero bytes, so they need a codec with entropy coding to compress well.
_FILE_OPTIONS = {"compression": "zstd"}


@dataclass(frozen=True)
class PositionalIndex:
    """An index that stores postings and documents in one table, written in a single corpus pass.

    A posting row has a ``term`` and its ``gaps``: positions delta-encoded from 0, four bytes each.
    Every row stores the total row count of its ``segment`` in ``segment_rows``.
    """

    rows: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> Self:
        """Build the index in a new directory at ``path``, or in the session's scratch space.

        Null and empty texts are indexed as zero-word documents. Rows are not deduplicated.
        """
        index_df = _index_rows(docs, id_col, text_col, segment_bytes)
        if path is None:
            return cls(ScratchDir(docs.sparkSession, _FILE_OPTIONS).save(index_df))
        index_df.write.options(**_FILE_OPTIONS).parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    @contextmanager
    def temporary(cls, docs: DataFrame, id_col: str, text_col: str) -> Iterator[Self]:
        """Yield an index that is deleted on context exit. Search results remain readable."""
        with ScratchDir(docs.sparkSession, _FILE_OPTIONS) as scratch:
            yield cls(scratch.save(_index_rows(docs, id_col, text_col, SEGMENT_BYTES)))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing index."""
        return cls(spark.read.parquet(path))

    @property
    def documents(self) -> DataFrame:
        """Each indexed row's ``id`` and ``n_words``, keyed by ``segment`` and ``ordinal``."""
        is_document = col("n_words").isNotNull()
        return self.rows.where(is_document).select(
            "segment", "ordinal", "id", "n_words"
        )

    def search(
        self,
        queries: DataFrame,
        id_col: str,
        text_col: str = "text",
        window: int | None = None,
        slop: int = 0,
        block_bytes: int = 8 << 20,
    ) -> DataFrame:
        """Return a row per match: the ``documents`` columns, ``query_id``, ``start`` and ``end``.

        A query is a single phrase or, with ``window``, one phrase per sliding window of that many
        words. A phrase matches where its words appear in order in a document with at most ``slop``
        intervening words in total. Positions are zero-based word offsets, the end is exclusive, and
        overlapping matches of the same query are merged. A query without words matches nothing, and
        query rows are deduplicated.

        Queries are sent to the tasks sequentially, in blocks of about ``block_bytes``.
        """
        results_dir = ScratchDir(queries.sparkSession)
        with ScratchDir(queries.sparkSession) as scratch:
            query_df = queries.select(
                col(id_col).alias("id"), to_valid_utf8(text_col).alias("text")
            )
            query_df = scratch.save(query_df.distinct())
            n_bytes = query_df.agg(F.sum(octet_length("text"))).first()[0] or 0
            n_blocks = n_bytes // block_bytes + 1
            block_id = pmod(xxhash64("id", "text"), lit(n_blocks))
            match_dfs = [
                self._search_block(
                    query_df.where(block_id == i), window, slop, results_dir
                )
                for i in range(n_blocks)
            ]
        return reduce(DataFrame.union, match_dfs)

    def _search_block(
        self, queries: DataFrame, window: int | None, slop: int, results_dir: ScratchDir
    ) -> DataFrame:
        block = queries.where(col("text") != "").toArrow()
        phrases = _Phrases(block["text"].to_pylist(), window)
        query_ids = block["id"]
        span_schema = StructType().add("query_id", queries.schema["id"].dataType)
        span_schema.add("start", "long").add("end", "long")
        match_schema = StructType([*self.documents.schema, *span_schema])
        combined_schema = StructType([*self.rows.schema, *span_schema])
        document_columns = self.documents.columns

        def search_segment(rows: pa.Table) -> pa.Table:
            documents = rows.select(document_columns).filter(rows["term"].is_null())
            documents = documents.sort_by("ordinal")
            doc_offsets = lengths_to_offsets(documents["n_words"].to_numpy())
            segment = _Segment(
                rows.filter(rows["term"].is_valid()), doc_offsets, phrases.terms
            )
            query_indices, starts, ends = _merge_spans(
                phrases.occurrences(segment, slop)
            )
            doc_indices = segment.document_at(starts)
            return (
                documents.take(doc_indices)
                .append_column("query_id", query_ids.take(query_indices))
                .append_column("start", pa.array(starts - doc_offsets[doc_indices]))
                .append_column("end", pa.array(ends - doc_offsets[doc_indices]))
            )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in _group_by_segment(batches):
                is_complete = len(rows) == rows["segment_rows"][0].as_py()
                is_query_term = pc.is_in(rows["term"], phrases.terms)
                filtered = rows.filter(pc.or_(is_query_term, rows["term"].is_null()))
                yield from _align_to_schema(
                    combined_schema,
                    search_segment(filtered) if is_complete else filtered,
                )

        first_pass_df = results_dir.save(
            self.rows.mapInArrow(search_partition, combined_schema)
        )
        is_match = col("start").isNotNull()
        split_segments = first_pass_df.where(~is_match).groupBy("segment")
        second_pass_df = results_dir.save(
            split_segments.applyInArrow(search_segment, match_schema)
        )
        return (
            first_pass_df.where(is_match)
            .select(*second_pass_df.columns)
            .union(second_pass_df)
        )


def _align_to_schema(schema: StructType, *tables: pa.Table) -> list[pa.RecordBatch]:
    """Concatenate tables into batches matching ``schema``, filling missing columns with null."""
    empty_table = to_arrow_schema(schema).empty_table()
    return pa.concat_tables(
        [empty_table, *tables], promote_options="default"
    ).to_batches()


def _group_by_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Group consecutive rows of the same segment into a table, across batch boundaries."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = np.flatnonzero(
                np.diff(batch["segment"].to_numpy(), prepend=-1, append=-1)
            )
            yield from (batch[start:stop] for start, stop in pairwise(boundaries))

    for _, group in groupby(split_batches(), lambda batch: batch["segment"][0].as_py()):
        yield pa.Table.from_batches(group)


def _index_rows(
    docs: DataFrame, id_col: str, text_col: str, segment_bytes: int
) -> DataFrame:
    texts_df = docs.select(
        col(id_col).alias("id"), to_valid_utf8(text_col).alias("text")
    )
    schema = StructType.fromDDL(
        "segment long, segment_rows long, term binary, gaps binary, ordinal long, n_words long"
    ).add("id", texts_df.schema["id"].dataType)

    def index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for chunk in slice_by_size(value_lengths(batch["text"]), segment_bytes):
                yield from _align_to_schema(
                    schema, *_index_segment(next(segment_ids), batch[chunk])
                )

    return texts_df.mapInArrow(index_segments, schema)


def _index_segment(segment_id: int, docs: pa.RecordBatch) -> tuple[pa.Table, pa.Table]:
    words, doc_offsets = split_words(docs["text"])
    term_ids = words.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))) & _POSITION_MASK
    list_offsets = lengths_to_offsets(np.bincount(term_ids))
    gaps = np.diff(positions, prepend=0)
    gaps[list_offsets[:-1]] = positions[list_offsets[:-1]]
    posting_lists = pack_bytes(
        gaps.astype(_GAP_DTYPE).view(np.uint8), list_offsets * _GAP_DTYPE.itemsize
    )

    def build_segment_columns(n_rows: int) -> dict[str, np.ndarray]:
        total_rows = len(posting_lists) + len(docs)
        return {
            "segment": np.full(n_rows, segment_id),
            "segment_rows": np.full(n_rows, total_rows),
        }

    postings = {
        **build_segment_columns(len(posting_lists)),
        "term": words.dictionary.cast(pa.binary()),
        "gaps": posting_lists.cast(pa.binary()),
    }
    documents = {
        **build_segment_columns(len(docs)),
        "ordinal": np.arange(len(docs)),
        "n_words": np.diff(doc_offsets),
        "id": docs["id"],
    }
    return pa.table(postings), pa.table(documents)


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


class _Segment:
    """A segment's postings for the query terms, as one sorted array of (term, position) keys."""

    def __init__(self, postings: pa.Table, doc_offsets: np.ndarray, terms: pa.Array):
        indexed_postings = postings.append_column(
            "number", pc.index_in(postings["term"], terms)
        )
        indexed_postings = indexed_postings.sort_by("number")
        data, offsets = unpack_bytes(indexed_postings["gaps"].combine_chunks())
        self._counts = np.zeros(len(terms), np.int64)
        self._counts[indexed_postings["number"].to_numpy()] = (
            np.diff(offsets) // _GAP_DTYPE.itemsize
        )
        self._list_starts = lengths_to_offsets(self._counts)
        prefix_sums = lengths_to_offsets(data.view(_GAP_DTYPE))
        positions = prefix_sums[1:] - np.repeat(
            prefix_sums[self._list_starts[:-1]], self._counts
        )
        keys = np.repeat(np.arange(len(terms)), self._counts) << 32 | positions
        # Append a sentinel that matches no term, so searches past the last key stay in bounds.
        self._keys = np.append(keys, (len(terms) + 1) << 32)
        self._first_positions = doc_offsets

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._first_positions, positions, "right") - 1

    def find(self, phrases: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Match ``phrases`` (rows of term ids) and yield arrays of row indices, starts and ends."""
        candidate_rows = np.flatnonzero(self._counts[phrases].all(axis=1))
        phrases = phrases[candidate_rows]
        frequency_order = np.argsort(self._counts[phrases], axis=1, kind="stable")
        rarest_terms = phrases[np.arange(len(phrases)), frequency_order[:, 0]]
        for chunk in slice_by_size(
            self._counts[rarest_terms] * (slop + 1), _CANDIDATES_PER_STEP
        ):
            n_postings = self._counts[rarest_terms[chunk]]
            rows = np.repeat(np.arange(chunk.start, chunk.stop), n_postings)
            anchors = self._keys[
                _concat_ranges(self._list_starts[rarest_terms[chunk]], n_postings)
            ]
            # Subtract the anchor term's offset in the phrase to get candidate start positions.
            starts = (anchors & _POSITION_MASK) - frequency_order[rows, 0]
            for offsets in frequency_order.T[1:]:
                expected = starts + offsets[rows]
                actual = self._next(phrases[rows, offsets[rows]], expected - slop)
                rows = rows[actual <= expected + slop]
                starts = starts[actual <= expected + slop]
            rows, starts, ends = self._in_order(phrases, rows, starts, slop)
            in_same_doc = self.document_at(starts) == self.document_at(ends - 1)
            yield candidate_rows[rows[in_same_doc]], starts[in_same_doc], ends[
                in_same_doc
            ]

    def _in_order(
        self, phrases: np.ndarray, rows: np.ndarray, starts: np.ndarray, slop: int
    ) -> tuple[np.ndarray, ...]:
        """Match terms in order from each start within ``slop``, taking their earliest positions."""
        phrase_length = phrases.shape[1]
        if not slop:
            return rows, starts, starts + phrase_length
        rows = np.repeat(rows, slop + 1)
        starts = (starts[:, None] - np.arange(slop + 1)).ravel()
        ends = starts
        for offset in range(phrase_length):
            ends = self._next(phrases[rows, offset], ends) + 1
            within_slop = ends - starts <= offset + 1 + (slop if offset else 0)
            rows = rows[within_slop]
            starts = starts[within_slop]
            ends = ends[within_slop]
        return rows, starts, ends

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one.

        If there is none, the result is past the end of the segment.
        """
        base = term_ids.astype(np.int64) << 32
        return (
            self._keys[np.searchsorted(self._keys, base + np.maximum(positions, 0))]
            - base
        )


class _Phrases:
    """Distinct query phrases encoded as term ids, each mapped to the queries that contain it."""

    def __init__(self, texts: Iterable[str], window: int | None):
        term_to_id = defaultdict(count().__next__)
        ngrams_by_length = defaultdict(list)
        for query_index, text in enumerate(texts):
            term_ids = np.array(
                [term_to_id[word] for word in extract_words(text)], np.int32
            )
            if length := min(window or len(term_ids), len(term_ids)):
                ngrams = np.lib.stride_tricks.sliding_window_view(term_ids, length)
                ngrams_by_length[length].append(
                    np.insert(ngrams, length, query_index, axis=1)
                )
        self.terms = pa.array(list(term_to_id), pa.binary())

        self._groups = []
        for ngrams in ngrams_by_length.values():
            phrase_query_pairs = np.unique(np.concatenate(ngrams), axis=0)
            phrases, n_queries = np.unique(
                phrase_query_pairs[:, :-1], axis=0, return_counts=True
            )
            self._groups.append((phrases, n_queries, phrase_query_pairs[:, -1].copy()))

    def occurrences(
        self, segment: _Segment, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the matches in ``segment`` as arrays of query indices, starts and ends."""
        for phrases, n_queries, query_indices in self._groups:
            query_offsets = lengths_to_offsets(n_queries)
            for matches in segment.find(phrases, slop):
                rows, starts, ends = _merge_spans([matches])
                counts = n_queries[rows]
                queries = query_indices[_concat_ranges(query_offsets[rows], counts)]
                yield _merge_spans(
                    [(queries, np.repeat(starts, counts), np.repeat(ends, counts))]
                )


def _merge_spans(
    span_batches: Iterable[tuple[np.ndarray, ...]],
) -> tuple[np.ndarray, ...]:
    """Merge the overlapping spans of each key, given as arrays of keys, starts and ends."""
    keys, starts, ends = np.concatenate(
        [np.empty((3, 0), np.int64), *span_batches], axis=1
    )
    starts = np.sort(keys << 32 | starts)
    ends = np.sort(keys << 32 | ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] >= ends[:-1]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    return starts >> 32, starts & _POSITION_MASK, ends & _POSITION_MASK
