"""Scratch storage for intermediate tables; cleanup must only remove files the library created."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfscope.jobs.concurrency import run_concurrently
from shelfscope.sources.files import Location
from shelfscope.sources.scratch import materialize, scratch_scope, shared_folder


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        (inner_df,) = run_concurrently(spark, lambda: materialize(spark.range(5)))
        assert all(str(checkpoint_dir) in path for path in inner_df.inputFiles())
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_move_does_not_overwrite_existing_file(spark, tmp_path):
    directory = Location.of(spark, str(tmp_path))
    for name in "ab":
        (directory / name).write_text(name)
    with pytest.raises(FileExistsError):
        (directory / "a").move_to(directory / "b")
    assert [(directory / name).read_text() for name in directory.files()] == ["a", "b"]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(2).count())
        )
    assert results == [2]
