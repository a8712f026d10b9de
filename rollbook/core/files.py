"""Hadoop FileSystem utilities that work on any storage the Spark session can access."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Folders created by this run. No other folders are ever deleted.
_own_folders: set[str] = set()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path, using Spark's credentials and defaults."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path without URI encoding."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None if none match."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted subfolder names, or an empty list if the folder does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def list_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Recursively list file sizes under a folder, keyed by relative path."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    prefix = f"{absolute_path(spark, folder)}/"
    sizes, pending = {}, [hadoop_path]
    while pending:
        for status in fs.listStatus(pending.pop()):
            if status.isDirectory():
                pending.append(status.getPath())
            else:
                sizes[status.getPath().toString().removeprefix(prefix)] = (
                    status.getLen()
                )
    return sizes


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file to `new_path`, which must not already exist."""
    fs, target_path = _get_fs_and_path(spark, new_path)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, path)[1], target_path
    ):
        raise FileExistsError(f"{path} could not be moved to {new_path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. The path must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} exists already")


def no_checksum_options(spark: SparkSession) -> dict[str, str]:
    """Return write options that disable Hadoop checksum files on local and mounted disks.

    Checksum files double the file count. Returns no options if the session sets `fs.file.impl`.
    """
    if spark._jsc.hadoopConfiguration().get("fs.file.impl"):
        return {}
    return {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }


def new_folder(parent: str, prefix: str) -> str:
    """Generate a unique folder path under `parent` and register it as owned by this run."""
    path = f"{parent}/{prefix}{uuid.uuid4().hex}"
    _own_folders.add(path)
    return path


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a folder at a `new_folder` path and mark it for deletion on application exit."""
    path = new_folder(parent.rstrip("/"), prefix)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_if_owned(spark: SparkSession, path: str) -> None:
    """Delete a folder only if this run registered it or its direct parent through `new_folder`."""
    if path in _own_folders or path.rpartition("/")[0] in _own_folders:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
        _own_folders.discard(path)
