"""Tests for the CLI and shared storage resolution."""

import json
from types import SimpleNamespace

import pytest
from storeline.session import resolve_output_dir, get_shared_dir


def test_each_run_gets_unique_output_dir_in_shared_storage(spark):
    first_dir = resolve_output_dir(spark, None)
    second_dir = resolve_output_dir(spark, None)
    assert first_dir != second_dir and first_dir.startswith(get_shared_dir(spark))


def test_cluster_does_not_fall_back_to_local_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
