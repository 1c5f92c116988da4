"""Path utilities for any file system that Spark is configured to use."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator, Sequence
from itertools import chain, count

from py4j.java_gateway import JavaObject
from pyarrow import ArrowException
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that it resolves the same way on every node."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def for_arrow(spark: SparkSession, path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and corresponding path for use in Python tasks."""
    # Arrow uses the s3 scheme where Hadoop uses s3a.
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", qualify_path(spark, path)))


def is_arrow_folder(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a folder that PyArrow can access. Some file systems are supported only by Spark."""
    try:
        file_system, root = for_arrow(spark, path)
        return file_system.get_file_info(root).type == FileType.Directory
    except (ArrowException, OSError):
        return False


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.createNewFile(hadoop_path)


def _list_entries(
    spark: SparkSession, folder: str, pattern: str
) -> Sequence[JavaObject]:
    """List the folder entries that match a glob, sorted by name. Return an empty list if the folder is missing."""
    file_system, glob_path = resolve_path(
        spark, posixpath.join(escape_glob(folder), pattern)
    )
    return file_system.globStatus(glob_path) or []


def list_matching_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths of a folder's direct children whose names match a glob."""
    return [
        posixpath.join(folder, entry.getPath().getName())
        for entry in _list_entries(spark, folder, pattern)
    ]


def iter_names_descending(spark: SparkSession, folder: str) -> Iterator[str]:
    """Iterate over a folder's entry names in descending order, fetching them lazily from the JVM."""
    return (
        entry.getPath().getName()
        for entry in reversed(_list_entries(spark, folder, "*"))
    )


def is_partitioned(spark: SparkSession, folder: str) -> bool:
    """Return whether a table has `column=value` partition folders."""
    return bool(_list_entries(spark, folder, "*=*"))


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, posixpath.join(folder, "_SUCCESS"))


def next_available_path(spark: SparkSession, path: str) -> str:
    """Return `path` if it is unused, otherwise the first unused path with `_2`, `_3`, ... before the extension."""
    stem, extension = posixpath.splitext(path)
    candidates = chain([path], (f"{stem}_{suffix}{extension}" for suffix in count(2)))
    return next(candidate for candidate in candidates if not exists(spark, candidate))
