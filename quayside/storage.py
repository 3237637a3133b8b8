"""File system access for Spark tasks.

Spark's built-in sinks generate their own file names, and its sources skip files that are empty or whose
names start with a dot or an underscore. Landing jobs must see every file and write exact names, so
their tasks access storage through Arrow's file systems. A location is a ``file``, ``hdfs``, ``s3a``,
``gs`` or ``abfss`` URI. A path without a scheme is accepted only if Spark also resolves it to local disk.
"""

import functools
import hashlib
import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import SparkSession

from quayside.errors import ConfigError

CHUNK_BYTES = 8 << 20

_URI = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?(.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Entry(NamedTuple):
    """A file or folder; ``name`` is relative to the folder that was listed."""

    name: str
    is_folder: bool
    size_bytes: int | None
    modified_at: datetime | None


class Fingerprint(NamedTuple):
    size_bytes: int
    sha256: str


@functools.cache
def _connect(scheme: str, host: str) -> tuple[fs.FileSystem, str]:
    if scheme == "file":
        return fs.LocalFileSystem(), ""
    filesystem, base_path = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/"
    )
    return filesystem, base_path.rstrip("/")


def require_unambiguous_location(location: str) -> str:
    """Return ``location``, or raise if it has no scheme and could resolve differently across Spark, Arrow or nodes."""
    if not _URI.fullmatch(location) and SparkContext._active_spark_context:
        spark = SparkSession.active()
        sc = spark.sparkContext
        default_fs = spark.conf.get(
            "fs.defaultFS", None
        ) or sc._jsc.hadoopConfiguration().get("fs.defaultFS")
        if not (sc.master.startswith("local") and default_fs.startswith("file:")):
            raise ConfigError(
                f"{location} needs a scheme, such as hdfs:// or file://, unless all of Spark is local"
            )
    return location


def _resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    uri_match = _URI.fullmatch(require_unambiguous_location(location))
    scheme, host, path = (
        uri_match.groups("") if uri_match else ("file", "", os.path.abspath(location))
    )
    filesystem, base_path = _connect(scheme, host)
    return filesystem, base_path + posixpath.normpath(path or "/").rstrip("/")


def full_path(location: str) -> str:
    """Return a location's path relative to its file system root, with ``..`` segments resolved."""
    return _resolve_location(location)[1].lstrip("/")


def is_same_location(first: str, second: str) -> bool:
    return _resolve_location(first) == _resolve_location(second)


def exists(location: str) -> bool:
    filesystem, path = _resolve_location(location)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def get_file_size(location: str) -> int | None:
    """Return a file's size in bytes, or None if the file does not exist."""
    filesystem, path = _resolve_location(location)
    return filesystem.get_file_info(path).size


def find_existing(locations: Iterable[str]) -> set[str]:
    """Return the locations that exist, using one batched lookup. All must be on the same file system."""
    resolved = {location: _resolve_location(location) for location in locations}
    file_infos = (
        next(iter(resolved.values()))[0].get_file_info(
            [path for _, path in resolved.values()]
        )
        if resolved
        else []
    )
    return {
        location
        for location, info in zip(resolved, file_infos)
        if info.type != fs.FileType.NotFound
    }


def entries(folder: str, recursive: bool = False) -> Iterator[Entry]:
    """Yield a folder's entries, or nothing if it does not exist. Timestamps are in UTC."""
    filesystem, path = _resolve_location(folder)
    for info in filesystem.get_file_info(
        fs.FileSelector(path, allow_not_found=True, recursive=recursive)
    ):
        if info.type != fs.FileType.NotFound:
            modified_at = info.mtime and info.mtime.replace(tzinfo=None)
            yield Entry(
                info.path[len(path) + 1 :],
                info.type == fs.FileType.Directory,
                info.size,
                modified_at,
            )


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_location(location)
    return filesystem.open_input_file(path)


def read_range(location: str, begin: int, end: int) -> bytes:
    with open_file(location) as source:
        return source.read_at(end - begin, begin)


def read_chunks(location: str) -> Iterator[bytes]:
    with open_file(location) as source:
        size = source.size()
        for offset in range(0, size, CHUNK_BYTES):
            yield source.read_at(min(CHUNK_BYTES, size - offset), offset)


def read_bytes(location: str) -> bytes:
    """Read a small file fully into memory."""
    return b"".join(read_chunks(location))


def read_resource(location: str) -> bytes:
    """Read a config, query or model file. Tasks never read these, so a path without a scheme is local to the driver."""
    return read_bytes(
        location if _URI.fullmatch(location) else f"file:{os.path.abspath(location)}"
    )


def compute_fingerprint(location: str) -> Fingerprint:
    digest, size = hashlib.sha256(), 0
    for chunk in read_chunks(location):
        digest.update(chunk)
        size += len(chunk)
    return Fingerprint(size, digest.hexdigest())


def write_file(location: str, chunks: Iterable[bytes]) -> Fingerprint:
    """Write a file atomically via a temporary file, so that task retries are safe."""
    filesystem, path = _resolve_location(location)
    filesystem.create_dir(posixpath.dirname(path))
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.draft"
    digest, size = hashlib.sha256(), 0
    sink = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with sink:
            for chunk in chunks:
                digest.update(chunk)
                size += sink.write(chunk)
        filesystem.move(temp_path, path)
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    return Fingerprint(size, digest.hexdigest())


def move_file(source: str, target: str) -> None:
    """Move a file within one file system."""
    (source_fs, source_path), (target_fs, target_path) = _resolve_location(
        source
    ), _resolve_location(target)
    if not source_fs.equals(target_fs):
        raise OSError(f"{source} and {target} are on different file systems")
    source_fs.create_dir(posixpath.dirname(target_path))
    source_fs.move(source_path, target_path)


class OwnFolder:
    """A new, uniquely named folder. Deletes are restricted to its contents and the sidecar files it wrote."""

    def __init__(self, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex[:16]}"
        self.location = f"{parent.rstrip('/')}/{self.name}"
        self._notes: set[str] = set()
        filesystem, path = _resolve_location(self.location)
        filesystem.create_dir(path)

    def write_note(self, location: str, content: bytes) -> None:
        """Write a new sidecar metadata file outside this folder and track it so that it can be deleted."""
        write_file(location, [content])
        self._notes.add(location)

    def holds(self, location: str) -> bool:
        (filesystem, path), (folder_fs, folder_path) = _resolve_location(
            location
        ), _resolve_location(self.location)
        return path.startswith(folder_path + "/") and filesystem.equals(folder_fs)

    def delete_file(self, location: str) -> None:
        if location not in self._notes and not self.holds(location):
            raise PermissionError(f"{location} is outside {self.location}")
        filesystem, path = _resolve_location(location)
        filesystem.delete_file(path)

    def discard(self) -> None:
        """Delete the folder recursively."""
        filesystem, path = _resolve_location(self.location)
        filesystem.delete_dir(path)
