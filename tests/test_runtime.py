"""Tests for the shared scratch directory and concurrent job execution."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from beatbook.errors import BeatbookError
from beatbook.runtime.scratch import ScratchSpace, materialise, get_shared_folder
from beatbook.runtime.session import run_concurrently


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_path = urlparse(get_shared_folder(spark)).path
    assert all(
        urlparse(path).path.startswith(shared_path)
        for path in materialise(spark.range(1)).inputFiles()
    )


def test_scratch_files_are_deleted_on_exit(spark):
    with ScratchSpace(spark) as scratch:
        files = [
            Path(urlparse(path).path)
            for path in scratch.materialise(spark.range(1)).inputFiles()
        ]
        assert all(path.exists() for path in files)
    assert not any(path.exists() for path in files)


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(BeatbookError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_concurrent_jobs_inherit_local_properties_and_finish_before_error_is_raised(
    spark,
):
    observed_owners = []

    def fail():
        raise BeatbookError("first")

    spark.sparkContext.setLocalProperty("owner", "nightly load")
    with pytest.raises(BeatbookError, match="first"):
        run_concurrently(
            spark,
            fail,
            lambda: observed_owners.append(
                spark.sparkContext.getLocalProperty("owner")
            ),
        )
    assert observed_owners == ["nightly load"]
