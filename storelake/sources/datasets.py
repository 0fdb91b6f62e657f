"""Read a data directory that stores each table as a ``<table>.parquet`` file or directory."""

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from storelake.sources.feeds import Feed


def get_dataset_feed(data_dir: str, name: str) -> Feed:
    """Return a ``Feed`` for a table in a data directory."""
    base_path = os.fspath(data_dir)
    if not urlparse(base_path).scheme:
        base_path = os.path.abspath(base_path)
    return Feed(f"{base_path.rstrip('/')}/{name}.parquet")


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory as a batch DataFrame."""
    return get_dataset_feed(data_dir, name).read(spark)


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory as a file stream."""
    return get_dataset_feed(data_dir, name).stream(spark)


def read_landed_feeds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the landed sales and device readings from a data directory."""
    sales = read_dataset(spark, data_dir, "sales_events")
    return sales, read_dataset(spark, data_dir, "device_readings")
