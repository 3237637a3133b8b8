"""Per-run working folder, start time and reports, and the cleanup policy for superseded files."""

import logging
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession

from quayside import storage
from quayside.cluster import get_shared_folder, repartition_across_cores
from quayside.errors import ForeignFileError
from quayside.operators.per_row import for_each_row

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SupersededFileCleaner:
    """Deletes or archives superseded files without destroying another run's output.

    Files in the run's own folder are deleted. Other files are archived permanently under the run's name
    and their original path. Without an archive folder, they stay in place and ``ForeignFileError`` is raised.
    """

    own: storage.OwnFolder
    archive_folder: str | None

    def covers(self, location: str) -> bool:
        return self.archive_folder is not None or self.own.holds(location)

    def retire(self, location: str) -> None:
        if not storage.exists(location):
            return
        if self.own.holds(location):
            self.own.delete_file(location)
        elif self.archive_folder is not None:
            archive_path = (
                f"{self.archive_folder}/{self.own.name}/{storage.full_path(location)}"
            )
            storage.move_file(
                location,
                (
                    f"{archive_path}.{uuid.uuid4().hex}"
                    if storage.exists(archive_path)
                    else archive_path
                ),
            )
        else:
            raise ForeignFileError(
                f"{location} is not from this run; set an archive folder to keep it in"
            )


class Workspace:
    """Context for a single run: a new folder in the cluster's shared storage and a fixed start timestamp."""

    def __init__(
        self,
        spark: SparkSession,
        archive_folder: str | None = None,
        report_folder: str | None = None,
    ):
        for folder in filter(None, (archive_folder, report_folder)):
            storage.require_unambiguous_location(folder)
        self.spark = spark
        self.started_at = datetime.now()
        self.folder = storage.OwnFolder(get_shared_folder(spark), "run")
        self.retirement = SupersededFileCleaner(self.folder, archive_folder)
        self.report_folder = (
            f"{report_folder}/{self.folder.name}"
            if report_folder
            else self.path("reports")
        )
        self._made_elsewhere: dict[str, storage.OwnFolder] = {}

    def path(self, name: str) -> str:
        return f"{self.folder.location}/{name}"

    def new_folder(self, parent: str, label: str) -> storage.OwnFolder:
        """Create a folder outside the workspace and track it so this run can delete it later."""
        folder = storage.OwnFolder(parent, label)
        self._made_elsewhere[folder.location] = folder
        return folder

    def made(self, location: str) -> storage.OwnFolder | None:
        """Return the folder at ``location`` if it was created by :meth:`new_folder`."""
        return self._made_elsewhere.get(location)

    def discard(self, location: str) -> None:
        """Delete the folder at ``location`` if it was created by :meth:`new_folder`; otherwise do nothing."""
        if folder := self._made_elsewhere.pop(location, None):
            folder.discard()

    def retire(self, files_df: DataFrame, first: Column | None = None) -> None:
        """Delete or archive the files in the ``path`` column on executors, starting with those matching ``first``."""
        if first is None:
            for_each_row(
                repartition_across_cores(files_df.select("path")),
                self.retirement.retire,
            )
        elif not files_df.isEmpty():
            self.retire(files_df.filter(first))
            self.retire(files_df.filter(~first))

    def report(self, name: str, report_df: DataFrame) -> None:
        """Write rows for operator review as JSON Lines under ``report_folder/name``."""
        folder = f"{self.report_folder}/{name}/{uuid.uuid4().hex[:8]}"
        report_df.write.json(folder, ignoreNullFields=False)
        logger.info("report %s is in %s", name, folder)
