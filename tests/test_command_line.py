import subprocess
import sys
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from kinmer.workspace import ensure_checkpoint_dir
from tests import brute_force


def test_cli_exports_best_matches(data_dir, left, right, tmp_path):
    paths = [
        f"{data_dir}/left_proteins.parquet",
        f"{data_dir}/right_proteins.parquet",
        f"{tmp_path}/output",
    ]
    command = [
        sys.executable,
        "-m",
        "kinmer",
        "export_best_matches",
        *paths,
        "--k",
        "2",
        "--save",
        f"{tmp_path}/saved",
    ]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 0, result.stderr
    assert result.stderr.count("best match ") == 10
    saved_rows = [
        tuple(row.values()) for row in pq.read_table(tmp_path / "saved").to_pylist()
    ]
    brute_force.assert_same_rows(saved_rows, brute_force.best_matches(left, right, k=2))


def test_checkpoint_dir_is_stable_within_application(spark):
    assert ensure_checkpoint_dir(spark) == ensure_checkpoint_dir(spark)


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_spark = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_spark.conf = {}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(cluster_spark)

    cluster_spark.conf = {"spark.checkpoint.dir": "/shared/checkpoints"}
    ensure_checkpoint_dir(cluster_spark)
    cluster_spark.sparkContext.setCheckpointDir.assert_called_once_with(
        "/shared/checkpoints"
    )
