"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``folder`` that match a glob pattern."""
    file_system, path = _get_filesystem_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    depth = pattern.count("/") + 1
    matches = file_system.globStatus(path) or []
    return sorted(
        "/".join(match.getPath().toString().split("/")[-depth:]) for match in matches
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Resolve a path to its fully qualified URI."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of the files under ``folder``."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def write_new_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def try_create_file_atomically(spark: SparkSession, location: str, text: str) -> bool:
    """Atomically create a small file by renaming a temporary file. Return False if the target already exists."""
    temp_location = f"{location}.{uuid.uuid4().hex}.draft"
    write_new_file(spark, temp_location, text)
    file_system, path = _get_filesystem_and_path(spark, location)
    if file_system.exists(path) or not file_system.rename(
        _get_filesystem_and_path(spark, temp_location)[1], path
    ):
        return False
    # Verify the content, since some file systems let a rename overwrite a concurrently created file.
    return read_file(spark, location) == text


def read_file(spark: SparkSession, location: str) -> str:
    """Return the content of a small UTF-8 file."""
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def find_last_file_number(spark: SparkSession, folder: str) -> int:
    """Return the highest number among files named 1, 2, 3 and so on, or 0 if there are none.

    Uses binary search to avoid listing the directory.
    """
    file_system, path = _get_filesystem_and_path(spark, folder)

    def is_missing(number: int) -> bool:
        return not file_system.exists(path.suffix(f"/{number}"))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 8
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 8 + 1, key=is_missing)
        - 1
    )


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
