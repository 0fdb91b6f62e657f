"""Fixtures shared by all tests."""

import os
from dataclasses import replace

import pytest

from storelake.crosscheck import load_sql
from storelake.lake import Lake
from storelake.runtime import build_session
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared Spark session. Set ``TEST_CATALOG=hive`` to use an embedded metastore."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.catalogImplementation": os.environ.get(
                "TEST_CATALOG", "in-memory"
            ),
            "spark.hadoop.javax.jdo.option.ConnectionURL": f"jdbc:derby:{base_dir}/meta;create=true",
            "spark.sql.shuffle.partitions": "3",
            # Use a zone far from UTC that observes DST, to expose any time zone dependence.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
            "spark.driver.memory": "4g",
            # Test inputs are too small to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
                "-Djdk.lang.Process.launchMechanism=vfork "
                f"-Dderby.system.home={base_dir}"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sql():
    return load_sql()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_folder(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    empty_tables = {name: [] for name in awkward.SCHEMAS}
    return awkward.write_folder(tmp_path_factory.mktemp("empty"), empty_tables)


@pytest.fixture
def lake(spark, tmp_path):
    temp_lake = Lake.for_one_run(spark, partition_by_period=True)
    return Lake(spark, replace(temp_lake.settings, root=str(tmp_path / "lake")))
