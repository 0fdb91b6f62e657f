"""Utilities for Spark sessions, scratch storage and concurrent jobs."""

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Self, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A refresh runs more distinct plans than fit in Spark's default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``conf``."""
    builder = SparkSession.builder.appName("storelake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def clone_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Clone a session with ``conf`` overrides that do not affect jobs on other threads."""
    clone = spark.newSession()
    initial_conf = clone.conf.getAll
    for key, value in {**spark.conf.getAll, **conf}.items():
        if initial_conf.get(key) != value and clone.conf.isModifiable(key):
            clone.conf.set(key, value)
    return clone


def get_shared_temp_dir(spark: SparkSession) -> str:
    """Return a temp directory that is shared by all executors and survives executor loss."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_temp_dir()


@functools.cache
def _get_local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="storelake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"


def unique_name(label: str) -> str:
    """Generate a unique name that is valid as a directory or schema name."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


class ScratchDir:
    """A directory for intermediate results, deleted when its ``with`` block or the session ends.

    Results are written as Parquet. This truncates lineage, survives executor loss and gives the
    planner accurate size statistics, so it broadcasts only results that are actually small.
    ``options`` are passed to the Parquet writer.
    """

    def __init__(self, spark: SparkSession, options: Mapping[str, str] | None = None):
        self._spark, self._options = spark, options or {}
        self._folder = f"{get_shared_temp_dir(spark)}/{unique_name('scratch')}"
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._latest_step: str | None = None

    def save(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        return self._store(df, unique_name("rows"), partition_by)

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize the next step of an iteration and delete the previous step's files."""
        previous_step, self._latest_step = self._latest_step, unique_name("step")
        materialized = self._store(df, self._latest_step)
        if previous_step:
            self._file_system.delete(self._path.suffix(f"/{previous_step}"), True)
        return materialized

    def _store(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        path = f"{self._folder}/{name}"
        df.write.options(**self._options).parquet(path, partitionBy=list(partition_by))
        self._file_system.deleteOnExit(self._path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._file_system.cancelDeleteOnExit(self._path)
        self._file_system.delete(self._path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep the result in scratch storage until the session ends."""
    return ScratchDir(df.sparkSession).save(df)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark jobs concurrently; wait for all, then raise the first error, if any."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
