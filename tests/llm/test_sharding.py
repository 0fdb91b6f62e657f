"""Tests for Hilbert curve indexing, shard balance and data skipping."""

import datetime
import decimal
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from storelake.llm.reports import shard_plan
from storelake.llm.sharding import (
    assign_shards,
    hilbert_index,
    shard_ranges,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, with_extra_columns, write_folder
from tests.support import create_df, temporary_conf


def assert_balanced_shards(rows, n_shards):
    sizes = Counter(row.shard for row in rows)
    assert {sizes[shard] for shard in range(n_shards)} <= {
        len(rows) // n_shards,
        -(-len(rows) // n_shards),
    }
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    expected_slots = [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]
    assert [(row.shard, row.slot) for row in sorted_rows] == expected_slots
    assert [row.curve_index for row in sorted_rows] == sorted(
        row.curve_index for row in rows
    )


@pytest.mark.parametrize(
    ("n_dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=n_dimensions)))
    index = hilbert_index(list(cells.T), bits)
    assert sorted(index) == list(range(len(cells)))
    assert (abs(np.diff(cells[index.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_filter_on_any_dimension_skips_most_shards(spark, tmp_path):
    uniform_cols = [pmod(xxhash64("id", lit(n)), lit(1000)) for n in range(2)]
    points = spark.range(6000).select(
        "id", uniform_cols[0].alias("x"), (uniform_cols[1] ** 4).alias("y")
    )
    with temporary_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        sharded_df = assign_shards(points, ["x", "y"], 64, "id")
    assert_balanced_shards(sharded_df.collect(), 64)
    ranges = shard_ranges(sharded_df, ["x", "y"]).collect()
    assert sum(shard.min_x <= 300 <= shard.max_x for shard in ranges) <= 16
    assert sum(shard.min_y <= 300**4 <= shard.max_y for shard in ranges) <= 16

    write_shards(sharded_df, str(tmp_path / "shards"))
    slots_by_file = [
        pq.read_table(path)["slot"].to_pylist() for path in tmp_path.rglob("part-*")
    ]
    assert sum(map(len, slots_by_file)) == 6000 and len(slots_by_file) < 70
    assert all(slots == sorted(slots) for slots in slots_by_file)


def test_shards_stay_balanced_with_skew_duplicates_and_edge_case_values(spark):
    day = datetime.date(2024, 1, 1)
    price = decimal.Decimal("1.50")
    rows = [(1, "hot", 1.0, day, price, True, None)] * 50 + [(None,) * 7] * 3
    for n, value in enumerate([float("nan"), float("inf"), -0.0, 0.0, -1e300, None]):
        name = ["", "é", "😀"][n % 3]
        rows.append((n, name, value, day.replace(day=n + 1), price * n, False, None))
    schema = "doc_id long, value string, rows double, d date, p decimal(5,2), b boolean, n string"
    docs = with_extra_columns(create_df(spark, schema, rows), "shard", "slot", "count")
    sharded_rows = assign_shards(
        docs, ["value", "rows", "d", "p", "b", "n"], 7
    ).collect()
    assert len(sharded_rows) == len(rows)
    assert_balanced_shards(sharded_rows, 7)


def test_shard_plan_handles_fewer_documents_than_shards(spark, tmp_path):
    docs = [
        (doc_id, text, None, "s", text and len(text) or None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows = (
        shard_plan(spark, write_folder(tmp_path, documents=docs))
        .orderBy("doc_id")
        .collect()
    )
    assert_balanced_shards(rows, 24)
    encoded_texts = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    assert [(row.size, row.text_crc32, row.law, row.grown_shard) for row in rows] == [
        (len(data) + 8, zlib.crc32(data), "rows", None) for data in encoded_texts
    ]
