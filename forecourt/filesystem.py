"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

import re

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI, so that every executor resolves it the same way."""
    filesystem, path = _resolve(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    filesystem, path = _resolve(spark, location)
    return filesystem.exists(path)


def has_files(spark: SparkSession, location: str) -> bool:
    """Return whether the directory at ``location`` exists and directly contains at least one file."""
    filesystem, path = _resolve(spark, location)
    return filesystem.exists(path) and filesystem.listFiles(path, False).hasNext()


def ensure_directory(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, path = _resolve(spark, location)
    filesystem.mkdirs(path)


def list_subdirs_containing(
    spark: SparkSession, parent_dir: str, name: str
) -> list[str]:
    """Return the sorted names of the subdirectories that contain a file or directory called ``name``."""
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", parent_dir)
    filesystem, pattern = _resolve(spark, f"{escaped_dir}/*/{name}")
    return sorted(
        status.getPath().getParent().getName()
        for status in filesystem.globStatus(pattern) or ()
    )
