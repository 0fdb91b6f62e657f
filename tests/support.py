"""DataFrame builders and assertions shared by the tests. All rows built here are synthetic."""

import contextlib
import io
import itertools
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from storelake.runtime import ScratchDir
from storelake.tables.table import Table
from tests.awkward import SCHEMAS


def get_sample_folder(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def _sort_key(row: Sequence) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    rounded = [
        f"{round(value, 6) + 0.0:.7g}" for value in row if isinstance(value, float)
    ]
    return exact, rounded, [value is None for value in row]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, counting duplicates and tolerating float rounding."""
    if isinstance(expected, DataFrame):
        expected = expected.select(*actual.columns).collect()
    actual_rows = sorted(map(tuple, actual.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows in place of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns and rows match the result of running ``sql`` in DuckDB on ``data_dir``."""
    expected = connect_duckdb(data_dir).execute(sql)
    assert actual.columns == [column[0] for column in expected.description]
    assert_rows_equal(actual, expected.fetchall())


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Omitted columns are null."""
    arrow_table = pa.Table.from_pylist(list(rows), SCHEMAS[table_name])
    return spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )


def create_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, avoiding Python workers to keep the tests fast."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def list_data_files(table: Table) -> set[Path]:
    """Return the paths of the table's data files on disk."""
    return set(Path(urlparse(table.details().location).path).rglob("part-*"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextlib.contextmanager
def capture_write_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every table or scratch directory write within the block."""
    plans = []

    def spy_on(cls: type, method_name: str) -> contextlib.AbstractContextManager:
        original = getattr(cls, method_name)

        def record_plan(
            self: object, df: DataFrame, *args: object, **kwargs: object
        ) -> object:
            plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return original(self, df, *args, **kwargs)

        return mock.patch.object(cls, method_name, record_plan)

    with spy_on(Table, "_insert"), spy_on(Table, "overwrite_partition"), spy_on(
        ScratchDir, "_store"
    ):
        yield plans


@contextlib.contextmanager
def temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a Spark config for the block, then unset it. Any previous value is not restored."""
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextlib.contextmanager
def simulate_crash(
    method_name: str, table: Table, call_number: int = 1
) -> Iterator[None]:
    """Inject and expect a crash just before the ``call_number``-th call to a method of ``table``."""
    original = getattr(Table, method_name)
    call_counter = itertools.count(1)

    def crash_on_nth_call(self: Table, *args: object, **kwargs: object) -> object:
        if str(self) == str(table) and next(call_counter) == call_number:
            raise SimulatedCrash
        return original(self, *args, **kwargs)

    with mock.patch.object(Table, method_name, crash_on_nth_call), pytest.raises(
        SimulatedCrash
    ):
        yield
