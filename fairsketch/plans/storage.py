"""Utilities for folders and small files on any Hadoop-compatible file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it is then given a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fairsketch-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty, uniquely named folder inside the shared folder."""
    folder = f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    make_folder(spark, folder)
    return folder


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder and delete it when the context exits."""
    folder = new_folder(spark, purpose)
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve(spark, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that replaces ``folder`` when the context exits successfully.

    Nothing is deleted: the existing folder is backed up with the suffix ``.previous-<id>``. If
    ``folder`` is missing or empty, it is yielded directly instead.
    """
    folder = folder.rstrip("/")
    run_id = uuid.uuid4().hex
    if not list_names(spark, folder):
        yield folder
        return
    yield f"{folder}.draft-{run_id}"
    move(spark, folder, f"{folder}.previous-{run_id}")
    move(spark, f"{folder}.draft-{run_id}", folder)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so other libraries resolve it as Spark does."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if ``target`` already exists."""
    fs, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file via a temporary file, so readers never see a partial write."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _resolve(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
