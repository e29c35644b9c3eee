"""Path and directory utilities for any Hadoop-compatible file system."""

import re
from urllib.parse import urlsplit

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Write the _SUCCESS marker regardless of the cluster default, so complete and partial writes can be told apart.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path matches literally. Spark treats every input path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains a ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def has_subfolders(spark: SparkSession, parent: str) -> bool:
    """Return whether ``parent`` has any subdirectories."""
    file_system, hadoop_path = resolve_hadoop_path(spark, parent)
    entries = file_system.listStatusIterator(hadoop_path)
    return any(entries.next().isDirectory() for _ in iter(entries.hasNext, False))


def list_completed_folders(spark: SparkSession, parent: str) -> list[str]:
    """List the names of the subdirectories of ``parent`` that contain a ``_SUCCESS`` marker."""
    file_system, marker_glob = resolve_hadoop_path(
        spark, f"{escape_glob(parent)}/*/_SUCCESS"
    )
    return [
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(marker_glob) or []
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI (with scheme and host), so the path resolves the same way on executors."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if the path is on another file system, such as an object store."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def open_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a fully qualified URI, for use in Python code on executors."""
    parts = urlsplit(uri)
    return FileSystem.from_uri(
        parts._replace(scheme="s3").geturl() if parts.scheme == "s3a" else uri
    )
