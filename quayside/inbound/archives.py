"""Unpacking zip archives. Archives are spread over the tasks, and members are streamed in chunks.

An archive is bad if it is unreadable, fails a checksum, has no entries, or has an entry that could lead
out of its folder or cannot be a file of its own there. A bad archive leaves no files and does not stop
the others. A fault of the storage says nothing about the archive, and fails the task so that it is retried.
"""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from functools import reduce
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import storage
from quayside.cluster import repartition_across_cores, store
from quayside.errors import TransferError
from quayside.functions import paths
from quayside.operators.per_row import flat_map_rows
from quayside.sinks.files import FINGERPRINT, quarantine_files
from quayside.workspace import SupersededFileCleaner, Workspace

EXTENSION = ".zip"
# An archive that lies this deep in other archives is bad, which stops one that contains itself.
MAX_DEPTH = 16
# The longest name and path that common file systems and object stores all accept.
MAX_NAME_BYTES, MAX_PATH_BYTES = 255, 1024

_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)
_MEMBER_SCHEMA = f"member_name string, path string, {FINGERPRINT}, reason string"


class _SourceReader(io.RawIOBase):
    """An open file whose read errors differ from the ``OSError`` that damaged contents give."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self.seekable = file.seekable
        self.tell = file.tell
        self.seek = file.seek

    def read(self, size: int = -1) -> bytes:
        left = max(self._file.size() - self.tell(), 0)
        try:
            return self._file.read(left if size < 0 else min(size, left))
        except OSError as error:
            raise TransferError(f"an archive could not be read: {error}") from error


def _chunks(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> Iterator[bytes]:
    with archive.open(entry) as member:
        while chunk := member.read(storage.CHUNK_BYTES):
            yield chunk


def _validate_members(
    archive: zipfile.ZipFile, folder: str
) -> dict[str, zipfile.ZipInfo]:
    """Read an archive through, which verifies its checksums. Of equal names the last counts."""
    if not archive.infolist():
        raise zipfile.BadZipFile("the archive has no entries")
    for entry in archive.infolist():
        if entry.filename.startswith("/") or ".." in entry.filename.split("/"):
            raise zipfile.BadZipFile(
                f"the entry {entry.filename!r} leads out of the archive"
            )
        for _ in _chunks(archive, entry):
            pass
    members = {
        entry.filename: entry for entry in archive.infolist() if not entry.is_dir()
    }
    places = set(map(PurePosixPath, members))
    if PurePosixPath() in places or any(
        not places.isdisjoint(place.parents) for place in places
    ):
        raise zipfile.BadZipFile("an entry is both a file and a folder")
    if len(places) < len(members):
        raise zipfile.BadZipFile("two entries with different names are the same file")
    if not all(_is_within_path_limits(f"{folder}/{name}") for name in members):
        raise zipfile.BadZipFile("an entry's name is too long to be stored")
    return members


def _is_within_path_limits(location: str) -> bool:
    path = location.encode()
    return (
        len(path) <= MAX_PATH_BYTES
        and max(map(len, path.split(b"/"))) <= MAX_NAME_BYTES
    )


def _unpack_one(
    retirement: SupersededFileCleaner, location: str, folder: str, inner_folder: str
) -> Iterator[tuple]:
    with storage.open_file(location) as source:
        members = {}
        try:
            archive = zipfile.ZipFile(_SourceReader(source))
            members = _validate_members(archive, folder)
        except _ARCHIVE_READ_ERRORS as error:
            yield "", None, None, None, str(error) or type(error).__name__
        places = set(map(PurePosixPath, members))
        for entry in (
            storage.entries(folder, recursive=True)
            if _is_within_path_limits(folder)
            else ()
        ):
            if not entry.is_folder and PurePosixPath(entry.name) not in places:
                retirement.retire(f"{folder}/{entry.name}")
        for name, entry in members.items():
            path = f"{inner_folder if name.endswith(EXTENSION) else folder}/{name}"
            yield name, path, *storage.write_file(path, _chunks(archive, entry)), None


def _unpack_all(
    workspace: Workspace, archives: DataFrame, folder: str, inner_folder: str
) -> DataFrame:
    """Unpack each ``archive_location`` into ``folder/out_dir``; inner archives go below ``inner_folder``."""
    retirement = workspace.retirement
    places = {
        "_folder": paths.safe_join(folder, "out_dir"),
        "_inner_folder": paths.safe_join(inner_folder, "out_dir"),
    }
    plan = repartition_across_cores(archives).withColumns(places)
    members = flat_map_rows(
        plan,
        lambda *archive: _unpack_one(retirement, *archive),
        ["archive_location", *places],
        _MEMBER_SCHEMA,
        archives.columns,
    )
    return store(members).withColumn(
        "file_path",
        F.expr("if(reason IS NULL, concat(out_dir, '/', member_name), NULL)"),
    )


def _prepare_landed_archives(archives: DataFrame, keep: Sequence[str]) -> DataFrame:
    stem = F.regexp_replace(paths.file_name("file_path"), r"\.zip\z", "")
    out_dir = paths.sibling_path("file_path", F.concat(F.lit("_tmp_"), stem))
    return archives.select(
        *keep,
        F.col("path").alias("archive_location"),
        F.col("file_path").alias("archive_path"),
        out_dir.alias("out_dir"),
    )


def unpack(
    workspace: Workspace, archives: DataFrame, folder: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpack each listed ``a/b.zip`` into ``folder/a/_tmp_b``, where no stale member remains.

    Returns the members as listed files, with ``archive_path``, ``out_dir``, ``member_name`` and the
    ``keep`` columns of their archive. A bad archive has one row, which gives the ``reason``.
    """
    return _unpack_all(
        workspace, _prepare_landed_archives(archives, keep), folder, folder
    )


def unpack_nested(workspace: Workspace, archives: DataFrame, folder: str) -> DataFrame:
    """Like :func:`unpack`, but each inner archive becomes a folder of its own name, until only plain files remain.

    Every level is spread over the cluster anew. ``member_path`` joins the member names from the
    outside in with ``!``, and ``depth`` is their number.
    """
    is_inner_archive = F.col("member_name").endswith(EXTENSION)
    waiting = _prepare_landed_archives(archives, []).withColumn(
        "names", F.array().cast("array<string>")
    )
    levels = []
    for depth in range(1, MAX_DEPTH + 1):
        level = _unpack_all(
            workspace, waiting, folder, workspace.path(f"inner_archives/{depth}")
        )
        level = level.withColumn(
            "names",
            F.expr("if(reason IS NULL, array_append(names, member_name), names)"),
        )
        levels.append(level.filter(~is_inner_archive))
        waiting = level.filter(is_inner_archive).selectExpr(
            "path AS archive_location", "archive_path", "file_path AS out_dir", "names"
        )
        if waiting.isEmpty():
            break
    else:
        levels.append(
            waiting.selectExpr(
                "*", "'' AS member_name", "'the archive is nested too deeply' AS reason"
            )
        )
    members = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), levels
    )
    return members.withColumns(
        {"member_path": F.array_join("names", "!"), "depth": F.size("names")}
    )


def quarantine_bad_archives(members: DataFrame, quarantine: str) -> DataFrame:
    """Copy the bad archives of an unpacking to a quarantine folder, and return the members of the others."""
    outer_names = (
        ["archive_path", "names"] if "names" in members.columns else ["archive_path"]
    )
    bad = members.filter("reason IS NOT NULL").select(
        F.col("archive_location").alias("path"),
        F.concat_ws("!", *outer_names).alias("file_path"),
        "reason",
    )
    quarantine_files(bad, quarantine)
    return members.filter("reason IS NULL")
