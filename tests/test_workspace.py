import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest

from kinmer import workspace
from kinmer.functions.encoding import PackedVocabulary


def test_run_folder_is_in_warehouse_and_separate_from_checkpoints(spark):
    run_dir = workspace.new_run_folder(spark, "job")
    checkpoint_dir = workspace.ensure_checkpoint_dir(spark)
    assert run_dir.startswith(
        workspace.qualify_path(spark, spark.conf.get("spark.sql.warehouse.dir"))
    )
    assert not run_dir.startswith(checkpoint_dir.rpartition("/")[0])


def test_scratch_folder_is_removed_on_error(spark):
    with pytest.raises(ZeroDivisionError), workspace.scratch_folder(
        spark, "job"
    ) as scratch_dir:
        spark.range(3).write.parquet(f"{scratch_dir}/table")
        raise ZeroDivisionError
    assert not Path(scratch_dir.removeprefix("file:")).exists()


def test_released_shuffles_restores_session_config(spark):
    with workspace.released_shuffles(spark):
        assert spark.conf.get(workspace.SHUFFLE_CLEANUP_KEY) == "true"
    assert spark.conf.get(workspace.SHUFFLE_CLEANUP_KEY) == "false"


def test_broadcast_object_unpickles_without_library_installed(spark, tmp_path):
    broadcast = workspace.broadcast_object(
        spark, PackedVocabulary(["ABC"], np.array([7]), 3)
    )
    script = "import pickle, sys; print(pickle.load(open(sys.argv[1], 'rb')).look_up(['ABCD'])[0].to_pylist())"
    result = subprocess.run(
        [sys.executable, "-I", "-c", script, broadcast._path],
        cwd=tmp_path,
        capture_output=True,
    )
    assert result.stdout.strip() == b"[[7]]", result.stderr
