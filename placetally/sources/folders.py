"""Helpers for Hadoop-compatible file systems and scratch space on shared storage."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Scratch folders created within this thread's innermost ``scratch_scope``.
_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("made_in_scope")
_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains the ``_SUCCESS`` marker of a completed write."""
    file_system, marker = _get_filesystem_and_path(spark, f"{folder}/_SUCCESS")
    return file_system.exists(marker)


def get_first_file_fingerprint(df: DataFrame) -> str | None:
    """Return the first input file's path, size and modification time, or None if there is none."""
    files = df._jdf.inputFiles()
    if not len(files):
        return None
    file_system, path = _get_filesystem_and_path(df.sparkSession, unquote(files[0]))
    status = file_system.getFileStatus(path)
    return f"{files[0]} {status.getLen()} {status.getModificationTime()}"


def write_file(spark: SparkSession, location: str, content: bytes) -> str:
    """Write a small new file and return its fully qualified path."""
    file_system, path = _get_filesystem_and_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)
    return file_system.makeQualified(path).toString()


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="placetally-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, *, lasting: bool = False) -> str:
    """Create an empty scratch folder under the shared folder.

    It is deleted on application exit or, unless ``lasting`` is set, when its scratch scope exits.
    """
    folder = f"{shared_folder(spark)}/placetally-{uuid.uuid4().hex}"
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    if not lasting:
        _scoped_scratch_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit. Streaming jobs need this after each batch."""
    created_folders: list[str] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            _remove_scratch(spark, folder)


def output_folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return the path for output ``name`` under ``out_dir``, falling back to a scratch folder."""
    return f"{out_dir or scratch_folder(spark)}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage once and read it back, so it survives executor loss."""
    spark = df.sparkSession
    folder = scratch_folder(spark)
    with _shuffle_file_cleanup(spark):
        df.write.parquet(f"{folder}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder}/rows")
    _materialized_folders[materialized_df] = folder
    return materialized_df


def discard_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results that will not be read again."""
    for df in dfs:
        _remove_scratch(df.sparkSession, _materialized_folders.pop(df))


def _remove_scratch(spark: SparkSession, folder: str) -> None:
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.delete(path, True)
    file_system.cancelDeleteOnExit(path)


@contextmanager
def _shuffle_file_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable post-query shuffle file cleanup, unless the session already sets it."""
    if spark.conf.get(_SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path via the JVM, since PySpark does not wrap them."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
