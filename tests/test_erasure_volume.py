"""Test that erasure broadcasts the requested IDs unless they exceed the broadcast threshold."""

import pyarrow.parquet as pq
import pytest

from storelake.plans import erasure, silver
from storelake.tables.layout import write_clustered
from tests.support import (
    assert_rows_equal,
    list_data_files,
    create_df,
    capture_write_plans,
)


@pytest.mark.parametrize("in_place", [True, False])
def test_erasure_preserves_clustering_without_shuffle_when_broadcasting(
    spark, lake, monkeypatch, in_place
):
    def read_ids_by_file():
        return sorted(
            pq.ParquetFile(file).read()["id"].to_pylist()
            for file in list_data_files(table)
        )

    if not in_place:
        monkeypatch.setattr(erasure, "BROADCAST_BYTES", 0)
    # The customer IDs are synthetic.
    df = spark.range(600).selectExpr(
        "id",
        "array('Kim', 'Lee', 'Éva', 'éVA', NULL)[int(id % 5)] AS customerid",
        "int(id % 17) AS storeid",
        "string(id % 3) AS productcategory",
        "string(id % 2) AS region",
        "DATE '2024-05-01' AS order_date",
    )
    table = lake.silver(silver.CLUSTERED_COPY_TABLE)
    write_clustered(table, df, silver.REGION_DAY, silver.CLUSTER_COLUMNS)
    ids_before = read_ids_by_file()
    with capture_write_plans() as plans:
        erasure.erase_customers(
            lake, create_df(spark, "customerid string", [(" kim",), ("éva",)])
        )
    assert_rows_equal(table.read(), df.replace(["Kim", "éVA"], None, "customerid"))
    assert any("Exchange" in plan and "storeid" in plan for plan in plans) != in_place
    if in_place:
        assert read_ids_by_file() == ids_before
