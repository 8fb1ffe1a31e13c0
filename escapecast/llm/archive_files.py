"""Multi-member gzip files that tasks write and read by byte range, on any filesystem supported by PyArrow."""

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterable
from functools import lru_cache

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from escapecast.sources.files import get_fs_and_path

_GZIP_LEVEL = 3
_MAX_OPEN_FILES = 8


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Resolve a folder path accepted by Spark's readers to a fully qualified URI that tasks can open."""
    file_system, path = get_fs_and_path(spark, folder)
    return re.sub(
        "^s3a:", "s3:", file_system.makeQualified(path).toUri().toASCIIString()
    )


def write_members(
    folder: str, suffix: str, members: Iterable[bytes]
) -> tuple[str, list[tuple[int, int]]]:
    """Write gzip members to one file and return the file name and each member's offset and length.

    The file is written to a temporary path and renamed to its content hash once complete. A retried or speculative
    task therefore writes either an identical file or a separate one, and cannot corrupt a file a table references.
    """
    file_system, path = FileSystem.from_uri(folder)
    file_system.create_dir(path)
    temp_path = f"{path}/_{uuid.uuid4().hex}.open"
    hasher = hashlib.blake2b(digest_size=16)
    byte_ranges = []
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        for member in members:
            compressed = gzip.compress(member, _GZIP_LEVEL, mtime=0)
            byte_ranges.append((stream.tell(), len(compressed)))
            stream.write(compressed)
            hasher.update(compressed)
    name = hasher.hexdigest() + suffix
    file_system.move(temp_path, f"{path}/{name}")
    return name, byte_ranges


class MemberReader:
    """Read individual gzip members from files in a folder, using an LRU cache of open file handles."""

    def __init__(self, folder: str) -> None:
        file_system, path = FileSystem.from_uri(folder)
        self._open = lru_cache(_MAX_OPEN_FILES)(
            lambda name: file_system.open_input_file(f"{path}/{name}")
        )

    def read(self, name: str, offset: int, length: int) -> bytes:
        """Read and decompress the member in the given byte range."""
        return gzip.decompress(self._open(name).read_at(length, offset))
