"""Utilities for shared checkpoint, scratch and default output directories, and for checking write completion."""

import os
import pickle
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import quote

from pyarrow import ArrowException
from pyarrow.fs import FileSystem, FileType
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _get_warehouse_dir(spark: SparkSession) -> str:
    """Return this library's warehouse directory.

    Spark's default warehouse is in the driver's working directory, so on a cluster a `file:` path is
    only assumed to be a shared mount if the checkpoint directory is also a `file:` path.
    """
    warehouse = qualify_path(spark, spark.conf.get("spark.sql.warehouse.dir"))
    if not warehouse.startswith("file:"):
        return f"{warehouse}/kinmer"
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        path = Path(warehouse.removeprefix("file:"))
        writable = os.access(
            next(
                directory for directory in (path, *path.parents) if directory.exists()
            ),
            os.W_OK,
        )
        return f"{warehouse if writable else qualify_path(spark, tempfile.gettempdir())}/kinmer"
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    shared_dir = qualify_path(spark, shared_dir)
    return f"{warehouse if shared_dir.startswith('file:') else shared_dir}/kinmer"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make `checkpoint()` write below `spark.checkpoint.dir`, and return this application's folder there.

    Where no checkpoint folder is set, one in the warehouse is taken.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not current_dir or not current_dir.startswith(
            qualify_path(spark, configured_dir) + "/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        sc.setCheckpointDir(f"{_get_warehouse_dir(spark)}/checkpoints")
    return sc.getCheckpointDir()


def compact_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame as Parquet, which uses far less space than `checkpoint()` when values repeat."""
    table_dir = f"{ensure_checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(table_dir, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(table_dir)


def new_run_folder(spark: SparkSession, job: str) -> str:
    """Return a unique warehouse path to use as a job's default output directory."""
    return f"{_get_warehouse_dir(spark)}/{job}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """Create a directory for intermediate tables under the checkpoint directory, and delete it on exit."""
    scratch_dir = f"{ensure_checkpoint_dir(spark)}/{job}-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    try:
        yield scratch_dir
    finally:
        fs.delete(path, True)


@contextmanager
def released_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action in the block finishes, without waiting for garbage collection.

    A batched job then only needs disk space for one batch. Each action must checkpoint or write its result.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an instance of one of this library's classes along with its class definition.

    A regular broadcast pickles the class by reference, and executors may not have the library installed.
    """

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def qualify_path(spark: SparkSession, directory: str) -> str:
    """Return the directory's absolute path with its scheme, matching the file paths that Spark reports."""
    path = spark._jvm.org.apache.hadoop.fs.Path(directory)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
        .rstrip("/")
    )


def glob_paths(spark: SparkSession, pattern: str) -> tuple[dict[str, int], list[str]]:
    """Resolve a path or glob to qualified file paths (with sizes) and directory paths, including hidden ones."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    statuses = (
        [fs.getFileStatus(path)] if fs.exists(path) else fs.globStatus(path) or []
    )
    file_sizes = {
        status.getPath().toString(): status.getLen()
        for status in statuses
        if status.isFile()
    }
    return file_sizes, [
        status.getPath().toString() for status in statuses if status.isDirectory()
    ]


def get_config_bytes(spark: SparkSession, key: str) -> int:
    """Return a Spark size setting, such as `128m`, in bytes."""
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key)
    )


def arrow_storage(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified path to a PyArrow filesystem and path, so tasks can access files without Spark's readers.

    Spark paths need converting because they leave special characters unescaped and use the `s3a:` scheme for S3.
    """
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe="/:@"))


def is_arrow_accessible(path: str) -> bool:
    """Check if PyArrow can access a qualified directory. It lacks some of Spark's filesystems and all of its config."""
    try:
        fs, fs_path = arrow_storage(path)
        return fs.get_file_info(fs_path).type == FileType.Directory
    except (ArrowException, OSError):
        return False


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has the `_SUCCESS` marker of a completed Spark write."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{directory}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def list_completed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Return the version numbers of a table's fully written `version=N` directories, in ascending order.

    Jobs update a table by writing the next version alongside the current one. Readers that use this
    list never see a partial write, and a rerun simply rewrites the incomplete version.
    """
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{table_dir}/version=*/_SUCCESS")
    markers = (
        pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
        or []
    )
    return sorted(
        int(marker.getPath().getParent().getName().removeprefix("version="))
        for marker in markers
    )
