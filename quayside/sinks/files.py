"""Write and copy files to exact target paths, with one DataFrame row per file."""

from collections.abc import Sequence
from dataclasses import dataclass
from time import sleep

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside import storage
from quayside.cluster import pin, repartition_across_cores
from quayside.errors import ConfigError, TransferError
from quayside.functions.paths import safe_join
from quayside.operators.per_row import flat_map_rows, for_each_row

FINGERPRINT = "size_bytes bigint, sha256 string"


def write_files(
    rows: DataFrame,
    path: Column,
    content: Column,
    keep: Sequence[str] = (),
    encoding: str | None = None,
) -> DataFrame:
    """Write one file per row without repartitioning, overwriting any existing file.

    Returns the ``keep`` columns, ``path``, ``size_bytes`` and ``sha256``. Text is written as UTF-8 by default.
    """

    def write_row(file_path, data):
        yield storage.write_file(
            file_path, [data.decode().encode(encoding) if encoding else data]
        )

    files = rows.select(
        *keep, path.alias("path"), content.cast("binary").alias("content")
    )
    return pin(
        flat_map_rows(
            files, write_row, ["path", "content"], FINGERPRINT, keep=[*keep, "path"]
        )
    )


def with_fingerprint(files: DataFrame) -> DataFrame:
    """Read each file in a listing and add ``size_bytes`` and ``sha256`` columns."""
    return flat_map_rows(
        repartition_across_cores(files),
        lambda path: [storage.compute_fingerprint(path)],
        ["path"],
        FINGERPRINT,
    )


def _copy_once(
    source: str, target: str, size: int, skip_identical: bool
) -> storage.Fingerprint:
    if skip_identical and storage.get_file_size(target) == size:
        existing_fingerprint = storage.compute_fingerprint(target)
        if existing_fingerprint == storage.compute_fingerprint(source):
            return existing_fingerprint
    if storage.get_file_size(source) != size:
        raise OSError("the file has vanished or changed since it was listed")
    written_fingerprint = storage.write_file(target, storage.read_chunks(source))
    if written_fingerprint.size_bytes != size or not storage.exists(target):
        raise OSError("the copy is incomplete")
    return written_fingerprint


@dataclass(frozen=True)
class FileCopier:
    """Copies files on the executors, retrying with exponential backoff.

    With ``skip_identical``, targets that already match their source are skipped, so an
    interrupted job can resume.
    """

    attempts: int = 5
    first_pause_seconds: float = 1.0
    skip_identical: bool = False

    def __post_init__(self):
        if self.attempts < 1:
            raise ConfigError("attempts must be at least 1")

    def copy(
        self, source: str, target: str, size: int
    ) -> tuple[str | None, str | None]:
        """Copy one file. Return ``(sha256, None)`` on success or ``(None, error_message)`` if all attempts fail."""
        for attempt in range(self.attempts):
            if attempt:
                sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            try:
                return (
                    _copy_once(source, target, size, self.skip_identical).sha256,
                    None,
                )
            except OSError as error:
                error_message = f"{source} was not copied to {target}: {error}"
        return None, error_message

    def copies(self, files: DataFrame, target: Column) -> DataFrame:
        """Return a lazy DataFrame that copies the listed files when evaluated.

        In the result, ``path`` is the ``target``, ``source_path`` is the original path, and ``error``
        holds the error message for a failed copy.
        """
        copy_plan = files.withColumns({"source_path": F.col("path"), "path": target})
        return flat_map_rows(
            copy_plan,
            lambda *args: [self.copy(*args)],
            ["source_path", "path", "size_bytes"],
            "sha256 string, error string",
        )

    def copy_all(self, files: DataFrame, target: Column) -> DataFrame:
        """Eagerly copy the listed files in parallel across all cores; see :meth:`copies`."""
        return pin(self.copies(repartition_across_cores(files, target), target))


def require_copied(copy_results: DataFrame) -> DataFrame:
    """Return ``copy_results`` unchanged, or raise ``TransferError`` if any copy failed."""
    if (
        failure := copy_results.filter("error IS NOT NULL")
        .select("error")
        .orderBy("error")
        .first()
    ):
        raise TransferError(failure.error)
    return copy_results


def quarantine_files(files: DataFrame, folder: str) -> None:
    """Copy the listed files to a quarantine directory, writing each ``reason`` to a ``.reason`` sidecar file."""

    def quarantine_file(source, target, reason):
        storage.write_file(target, storage.read_chunks(source))
        storage.write_file(f"{target}.reason", [f"{reason}\n".encode()])

    for_each_row(
        files.select("path", safe_join(folder, "file_path").alias("target"), "reason"),
        quarantine_file,
    )
