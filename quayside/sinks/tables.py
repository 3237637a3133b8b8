"""Parquet tables with atomic commits.

Concurrent Spark appends to the same folder conflict, and an overwrite deletes the old rows before
the new ones are committed. Here Spark writes each commit to its own folder, and a marker file then
makes it visible to readers::

    _table.json                         schema and partition columns
    _commit=<id>/pos_dt=.../*.parquet   data files of one commit
    _index/pos_dt=.../<id>.rows         records that the commit wrote rows to this partition
    _index/pos_dt=.../<id>.replaces     data folders in this partition that the commit supersedes
    _markers/<tag>/<id>                 marks the commit as complete; lists the affected partitions

Reads, writes and cleanups of specific partitions scan only those partitions of the index. Spark lists
the data files at read time.
"""

import json
import posixpath
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside import storage
from quayside.errors import LandingError
from quayside.operators.ordering import first_per_key
from quayside.sources.datasets import create_literal_df
from quayside.workspace import Workspace

_COMMIT = "_commit="
_ROWS = ".rows"
_REPLACES = ".replaces"
_PERIOD = "_period"

# Partition paths, such as ``pos_dt=2025-04-01``; None selects all partitions.
Partitions = Collection[str] | None


def _get_commit_id(folder: str) -> str:
    return folder.partition("/")[0].removeprefix(_COMMIT)


def get_partition(folder: str) -> str:
    return folder.partition("/")[2]


def group_by_partition(folders: Iterable[str]) -> dict[str, list[str]]:
    grouped = defaultdict(list)
    for folder in folders:
        grouped[get_partition(folder)].append(folder)
    return grouped


class Table:
    """An existing table. Concurrent appends are safe, but only one job at a time may replace rows."""

    def __init__(self, workspace: Workspace, folder: str):
        self.workspace = workspace
        self.folder = folder.rstrip("/")
        metadata = json.loads(storage.read_bytes(f"{self.folder}/_table.json"))
        self.schema = StructType.fromJson(metadata["schema"])
        self.partition_by = metadata["partition_by"]

    @classmethod
    def create(
        cls,
        workspace: Workspace,
        folder: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> "Table":
        """Open a table, creating it if it does not exist."""
        if not storage.exists(f"{folder}/_table.json"):
            metadata = {
                "schema": schema.toNullable().jsonValue(),
                "partition_by": list(partition_by),
            }
            storage.write_file(f"{folder}/_table.json", [json.dumps(metadata).encode()])
        return cls(workspace, folder)

    @classmethod
    def save(
        cls,
        workspace: Workspace,
        folder: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
    ) -> "Table":
        """Create or overwrite a table with ``rows``, so that reruns are idempotent."""
        table = cls.create(workspace, folder, rows.schema, partition_by)
        table.replace(table.data_folders(), table.balanced(rows))
        return table

    def data_folders(self, partitions: Partitions = None) -> set[str]:
        """Return the data folders in the current snapshot of the given partitions."""
        committed, superseded = self._state(partitions)
        while True:
            # A commit that completes during a listing may be only partly visible in it, but is fully visible in the next.
            prev_committed = committed
            prev_superseded = superseded
            committed, superseded = self._state(partitions)
            if prev_committed <= committed and superseded == prev_superseded:
                seen_ids = set(map(_get_commit_id, prev_committed))
                return {
                    folder
                    for folder in committed.difference(*superseded.values())
                    if _get_commit_id(folder) in seen_ids
                }

    def file_sizes(self, folder: str) -> list[int]:
        return [
            size
            for file, size in self._files(folder).items()
            if file.endswith(".parquet")
        ]

    def read(self, folders: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given data folders."""
        spark = self.workspace.spark
        paths = [
            f"{self.folder}/{name}"
            for name in (self.data_folders() if folders is None else folders)
        ]
        reader = spark.read.schema(self.schema)
        df = (
            reader.option("basePath", self.folder).parquet(*paths)
            if paths
            else reader.parquet()
        )
        return df.to(self.schema)

    def balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows so that a small partition becomes one file and a large one is written by many tasks."""
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def append(self, rows: DataFrame, tag: str | None = None) -> set[str]:
        """Append rows and return the partitions written. Skip the write if ``tag`` has already been committed."""
        if tag and any(
            marker.name.startswith(tag)
            for marker in storage.entries(f"{self.folder}/_markers/{tag}")
        ):
            return set()
        return self._change(rows, tag or "rows", set())

    def replace(self, folders: Iterable[str], rows: DataFrame) -> None:
        """Atomically replace the given data folders with ``rows``, then clean up the superseded files."""
        folders = set(folders)
        self._change(rows, "rows", folders)
        self.tidy(group_by_partition(folders))

    def can_retire(self, folder: str) -> bool:
        """Return whether a data folder was created by this run or can be archived."""
        return bool(self._own(folder)) or self.workspace.retirement.covers(self.folder)

    def tidy(self, partitions: Partitions = None) -> None:
        """Delete superseded files written by this run, and archive those of other runs if the workspace can.

        Superseded files that remain are invisible to readers. A ``.replaces`` entry outlives the folders it supersedes.
        """
        superseded = self._state(partitions)[1]
        removed = set(filter(self.can_retire, set().union(*superseded.values())))
        self._retire(
            {
                folder: [*self._files(folder), self._entry(folder, _ROWS)]
                for folder in removed
            }
        )
        stale = [
            folder
            for folder, replaced in superseded.items()
            if removed.issuperset(replaced) and self.can_retire(folder)
        ]
        self._retire({folder: [self._entry(folder, _REPLACES)] for folder in stale})
        unreferenced_commits = list(
            filter(self._is_spent, set(map(_get_commit_id, [*removed, *stale])))
        )
        self._retire(
            {commit_id: [self._marker(commit_id)] for commit_id in unreferenced_commits}
        )
        for commit_id in unreferenced_commits:
            self.workspace.discard(f"{self.folder}/{_COMMIT}{commit_id}")

    def _own(self, folder: str) -> storage.OwnFolder | None:
        return self.workspace.made(f"{self.folder}/{_COMMIT}{_get_commit_id(folder)}")

    def _files(self, folder: str) -> dict[str, int]:
        location = posixpath.join(self.folder, folder, "")
        return {
            location + file.name: file.size_bytes
            for file in storage.entries(location)
            if not file.is_folder
        }

    def _is_spent(self, commit_id: str) -> bool:
        if not storage.exists(self._marker(commit_id)):
            return False
        folders = [
            f"{commit_id}/{partition}"
            for partition in json.loads(storage.read_bytes(self._marker(commit_id)))
        ]
        return not storage.find_existing(
            self._entry(folder, suffix)
            for folder in folders
            for suffix in (_ROWS, _REPLACES)
        )

    def _retire(self, files_by_folder: dict[str, list[str]]) -> None:
        files_to_archive = []
        for folder, files in files_by_folder.items():
            managed_folder = self._own(folder)
            for file in storage.find_existing(files):
                if managed_folder:
                    managed_folder.delete_file(file)
                else:
                    files_to_archive.append((file,))
        if files_to_archive:
            self.workspace.retire(
                create_literal_df(self.workspace.spark, files_to_archive, "path string")
            )

    def _entry(self, folder: str, suffix: str) -> str:
        return posixpath.join(
            self.folder,
            "_index",
            get_partition(folder),
            _get_commit_id(folder) + suffix,
        )

    def _marker(self, commit_id: str) -> str:
        return f"{self.folder}/_markers/{commit_id.rpartition('-')[0]}/{commit_id}"

    def _state(self, partitions: Partitions) -> tuple[set[str], dict[str, list[str]]]:
        """Return the committed data folders of the given partitions, and the folders each commit supersedes."""
        index = {_ROWS: set(), _REPLACES: set()}
        for prefix in [""] if partitions is None else partitions:
            for entry in storage.entries(
                f"{self.folder}/_index/{prefix}", recursive=True
            ):
                partition, name = posixpath.split(posixpath.join(prefix, entry.name))
                commit_id, suffix = posixpath.splitext(name)
                if suffix in index and not entry.is_folder:
                    index[suffix].add(f"{_COMMIT}{commit_id}/{partition}")
        markers = {
            folder: self._marker(_get_commit_id(folder))
            for folder in index[_ROWS] | index[_REPLACES]
        }
        existing = storage.find_existing(markers.values())
        committed, replacing = (
            {folder for folder in folders if markers[folder] in existing}
            for folders in index.values()
        )
        try:
            return committed, {
                name: json.loads(storage.read_bytes(self._entry(name, _REPLACES)))
                for name in replacing
            }
        except FileNotFoundError:
            # A concurrent cleanup removed an index entry after the listing, so retry.
            return self._state(partitions)

    def _change(self, rows: DataFrame, tag: str, replaced: set[str]) -> set[str]:
        """Write the data, index entries and then the commit marker. Roll back if the marker was not written."""
        if missing_columns := set(self.schema.names).difference(rows.columns):
            raise LandingError(
                f"rows for {self.folder} lack the columns {', '.join(sorted(missing_columns))}"
            )
        commit = self.workspace.new_folder(self.folder, _COMMIT + tag)
        commit_id = _get_commit_id(commit.name)
        try:
            rows.to(self.schema).write.parquet(
                commit.location, mode="append", partitionBy=self.partition_by
            )
            if not replaced <= self.data_folders(group_by_partition(replaced)):
                raise LandingError(
                    f"another job has replaced rows of {self.folder} in the meantime"
                )
            files = storage.entries(commit.location, recursive=True)
            partitions = {
                posixpath.dirname(file.name)
                for file in files
                if file.name.endswith(".parquet")
            }
            for partition in partitions:
                commit.write_note(self._entry(f"{commit_id}/{partition}", _ROWS), b"")
            for partition, folders in group_by_partition(replaced).items():
                commit.write_note(
                    self._entry(f"{commit_id}/{partition}", _REPLACES),
                    json.dumps(folders).encode(),
                )
            commit.write_note(
                self._marker(commit_id),
                json.dumps([*partitions.union(group_by_partition(replaced))]).encode(),
            )
        except Exception:
            if not storage.exists(self._marker(commit_id)):
                self.workspace.discard(commit.location)
            raise
        return partitions


class KeyedTable:
    """A merge-on-read table that returns the row with the highest ``version`` for each key.

    An upsert writes only the changed rows. The table is partitioned by ``period``, an expression derived from
    the keys, such as their month. A partition is compacted once it has more than ``fold_after`` data folders,
    skipping any folder that is larger than all the smaller ones combined. A row is therefore
    rewritten a logarithmic number of times, and never because of a change in another partition.
    """

    def __init__(
        self,
        workspace: Workspace,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        version: str,
        period: Column | None = None,
        fold_after: int = 16,
    ):
        self.keys = list(keys)
        self.version = version
        self.fold_after = fold_after
        self._periods = {} if period is None else {_PERIOD: period.cast("string")}
        storage_schema = (
            schema if period is None else StructType([*schema]).add(_PERIOD, "string")
        )
        self.table = Table.create(workspace, folder, storage_schema, [*self._periods])

    def read(self, folders: Iterable[str] | None = None) -> DataFrame:
        return first_per_key(
            self.table.read(folders).drop(_PERIOD), self.keys, [F.desc(self.version)]
        )

    def upsert(self, rows: DataFrame, tag: str | None = None) -> None:
        affected_partitions = self.table.append(rows.withColumns(self._periods), tag)
        groups = group_by_partition(
            self.table.data_folders(affected_partitions)
        ).values()
        if folders := [
            folder
            for group in groups
            if len(group) > self.fold_after
            for folder in self._worth_folding(group)
        ]:
            self.table.replace(folders, self.read(folders).withColumns(self._periods))

    def _worth_folding(self, folders: list[str]) -> list[str]:
        sizes = {folder: sum(self.table.file_sizes(folder)) for folder in folders}
        folders = sorted(folders, key=sizes.get)
        while len(folders) > 2 and 2 * sizes[folders[-1]] > sum(
            map(sizes.get, folders)
        ):
            folders.pop()
        return folders


def save_with_quarantine(
    workspace: Workspace, rows: DataFrame, folder: str, partition_by: Sequence[str]
) -> DataFrame:
    """Save rows in one pass, partitioned first by ``status``, and read them back.

    ``status=ok`` holds the valid rows. The other partitions hold quarantined rows, one per rejection reason.
    """
    return Table.save(workspace, folder, rows, ["status", *partition_by]).read()


def read_table(workspace: Workspace, name: str) -> DataFrame:
    """Read a catalog table by name, or a ``Table`` or plain Parquet folder by path."""
    if "/" not in name:
        return workspace.spark.table(name)
    if storage.exists(f"{name}/_table.json"):
        return Table(workspace, name).read()
    return workspace.spark.read.parquet(name)
