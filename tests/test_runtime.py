"""Test scratch directories and concurrent job execution."""

from pathlib import Path
from unittest import mock

import pytest

from storelake.runtime import ScratchDir, run_concurrently, get_shared_temp_dir


def test_scratch_uses_shared_dir_and_removes_only_its_own_files(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    other_scratch_df = ScratchDir(spark).save(spark.range(3))
    paths_before = set(shared_dir.iterdir())
    with ScratchDir(spark) as scratch:
        assert scratch.save(spark.range(5)).count() == 5
        assert len(set(shared_dir.iterdir()) - paths_before) == 1
    assert set(shared_dir.iterdir()) == paths_before
    assert other_scratch_df.count() == 3


def test_scratch_advance_keeps_only_latest_step(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before, df = set(shared_dir.glob("*/step_*")), spark.range(5)
    with ScratchDir(spark) as scratch:
        for _ in range(3):
            df = scratch.advance(df.selectExpr("id + 1 AS id"))
        assert len(set(shared_dir.glob("*/step_*")) - paths_before) == 1
        assert sorted(row.id for row in df.collect()) == [3, 4, 5, 6, 7]


def test_scratch_files_are_written_with_the_given_options(spark):
    with ScratchDir(spark, {"compression": "zstd"}) as scratch:
        (file,) = scratch.save(spark.range(3).coalesce(1)).inputFiles()
    assert file.endswith(".zstd.parquet")


def test_cluster_requires_checkpoint_dir():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_temp_dir(session)


def test_failed_job_does_not_cancel_concurrent_jobs(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(4).count())
        )
    assert results == [4]
