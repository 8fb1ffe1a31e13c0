"""Directory operations and small-file I/O on any Hadoop-compatible file system."""

import json
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, path = get_fs_and_path(spark, directory)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def move_dir(spark: SparkSession, source: str, target: str) -> None:
    """Create the target's parent and move ``source`` if it exists. Moving to an existing target raises an error."""
    (file_system, src), (_, dst) = get_fs_and_path(spark, source), get_fs_and_path(
        spark, target
    )
    file_system.mkdirs(dst.getParent())
    if file_system.exists(src) and (
        file_system.exists(dst) or not file_system.rename(src, dst)
    ):
        raise OSError(f"could not move {source} to {target}")


def write_json(spark: SparkSession, file_path: str, content: Any) -> None:
    """Write a JSON file atomically. Raises ``FileExistsError`` if it already exists."""
    write_bytes(spark, file_path, json.dumps(content).encode())


def read_json(spark: SparkSession, file_path: str) -> Any:
    """Parse a JSON file, or return ``None`` if it does not exist."""
    content = read_bytes(spark, file_path)
    return None if content is None else json.loads(content)


def write_bytes(spark: SparkSession, file_path: str, content: bytes) -> None:
    """Write a small file atomically. Raises ``FileExistsError`` if it already exists."""
    file_system, path = get_fs_and_path(spark, file_path)
    temp_path = path.suffix(".draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(file_path)


def read_bytes(spark: SparkSession, file_path: str) -> bytes | None:
    """Return the contents of a small file, or ``None`` if it does not exist."""
    file_system, path = get_fs_and_path(spark, file_path)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
