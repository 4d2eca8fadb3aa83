"""Tests for the checkpoint directory, concurrent actions and bounded collects."""

import os
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from reviewmill.session import collect_bounded, run_concurrently, get_checkpoint_dir


def fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    """Return a stub of a SparkSession running on YARN."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_session_requires_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            fake_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(fake_cluster_session({}))


def test_local_mode_runs_without_spark_config(awkward, tmp_path):
    command = sys.executable, "-m", "reviewmill", "listing-urls", "--data", awkward
    env = os.environ | {
        "SPARK_CONF_DIR": str(tmp_path),
        "PYTHONPATH": str(Path(__file__).parents[1]),
    }
    result = subprocess.run(
        command, env=env, cwd=tmp_path, capture_output=True, text=True, timeout=300
    )
    assert result.returncode == 0, result.stderr[-2000:]
    assert "https://" in result.stdout


def test_run_concurrently_preserves_result_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "nightly")
    assert run_concurrently(spark, lambda: 1, lambda: sc.getLocalProperty("owner")) == [
        1,
        "nightly",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(ValueError, match="ids"):
        collect_bounded(spark.range(4), 3, "ids")
