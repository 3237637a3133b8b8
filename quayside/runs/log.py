"""The run log: one row per job run, in a table partitioned by business date."""

import contextlib
import re
import threading
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside import storage
from quayside.cluster import pin, repartition_across_cores
from quayside.errors import ForeignFileError, TransferError
from quayside.functions.dates import timestamp_ntz_literal
from quayside.functions.text import null_to_empty
from quayside.operators.per_row import flat_map_rows
from quayside.sinks.tables import Partitions, Table, get_partition
from quayside.sources.datasets import SCHEMAS, create_literal_df
from quayside.workspace import Workspace

SUCCESS, FAILED = "SUCCESS", "FAILED"

REQUIRED = ("job_nm", "pos_dt", "job_status")

COMPACT_ABOVE_FILES = 50
TARGET_FILE_BYTES = 128 << 20
# A running compaction renews its lease (claim file). It is presumed dead after this long without a renewal.
CLAIM_LIFETIME = timedelta(minutes=30)

# Spark's folder name for an empty partition value, and the characters it escapes in other values.
_EMPTY_VALUE = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


@dataclass(frozen=True)
class JobIdentity:
    """The fields that identify a job in the run log."""

    job_nm: str
    area_nm: str | None = None
    job_seq: int | None = None


def _require_non_null(name: str) -> Column:
    return F.coalesce(
        name, F.raise_error(F.lit(f"a run without {name} cannot be logged"))
    )


def _array_or_default(name: str, default: Column) -> Column:
    return F.when(F.size(name) > 0, F.col(name)).otherwise(F.array(default))


def _stored_date() -> Column:
    """Restore an empty ``pos_dt`` partition value, which Spark reads as null. Logged dates are never null."""
    return null_to_empty("pos_dt")


def filter_runs(
    runs: DataFrame, dates: Collection[str] | None, jobs: Collection[str] | None
) -> DataFrame:
    """Filter runs by business date and job name; None disables the corresponding filter."""
    if dates is not None:
        runs = runs.filter(F.col("pos_dt").isin([str(day) for day in dates]))
    return runs if jobs is None else runs.filter(F.col("job_nm").isin(list(jobs)))


def _parse_partition_date(partition: str) -> str:
    value = partition.removeprefix("pos_dt=")
    return "" if value == _EMPTY_VALUE else unquote(value)


def _partitions_for_dates(dates: Collection[str] | None) -> Partitions:
    if dates is None:
        return None
    return {
        f"pos_dt={_ESCAPED.sub(lambda match: f'%{ord(match[0]):02X}', str(day)) or _EMPTY_VALUE}"
        for day in dates
    }


class RunLog:
    """The run log table in ``folder``, created if it does not exist."""

    def __init__(self, workspace: Workspace, folder: str):
        self.workspace = workspace
        self.table = Table.create(
            workspace, folder, StructType.fromDDL(SCHEMAS["job_runs"]), ["pos_dt"]
        )

    def append(self, runs: DataFrame) -> None:
        """Append run summaries with defaults applied. A null in any required column fails the whole batch."""
        with_defaults = runs.withColumns(
            {
                **{name: _require_non_null(name) for name in REQUIRED},
                "job_message": null_to_empty("job_message"),
                "target_file_path": null_to_empty("target_file_path"),
                "extract_file_path": _array_or_default("extract_file_path", F.lit("")),
                "files_size": _array_or_default("files_size", F.lit(0).cast("bigint")),
            }
        )
        self.table.append(self.table.balanced(with_defaults))

    def record(self, outcomes: DataFrame, identity: JobIdentity | None = None) -> None:
        """Log runs with the current time as their end time. A non-null ``job_message`` marks a run as failed.

        ``outcomes`` holds the available run log columns; ``identity`` adds the job's identifying fields.
        """
        metadata_cols = {
            "job_start_datetime": timestamp_ntz_literal(self.workspace.started_at),
            "job_end_datetime": timestamp_ntz_literal(datetime.now()),
            "job_status": F.when(F.col("job_message").isNull(), SUCCESS).otherwise(
                FAILED
            ),
            "pos_dt": F.col("pos_dt").cast("string"),
            **(
                {name: F.lit(value) for name, value in vars(identity).items()}
                if identity
                else {}
            ),
        }
        self.append(outcomes.withColumns(metadata_cols).to(self.table.schema))

    def load(
        self, dates: Collection[str] | None = None, jobs: Collection[str] | None = None
    ) -> DataFrame:
        """Read the log, optionally filtered by ``jobs`` and ``dates``. Date partitions are pruned before listing."""
        runs = self.table.read(self.table.data_folders(_partitions_for_dates(dates)))
        return filter_runs(runs, None, jobs).withColumn("pos_dt", _stored_date())

    def file_counts(self) -> DataFrame:
        """Return the number of data files per ``pos_dt`` as ``file_count``."""
        return (
            self._folder_sizes(None)
            .groupBy("pos_dt")
            .agg(F.sum("files").alias("file_count"))
        )

    def compact(
        self,
        above_files: int = COMPACT_ABOVE_FILES,
        dates: Collection[str] | None = None,
    ) -> bool:
        """Compact each partition's small files if the log, or the given ``dates``, exceed ``above_files`` files.

        Returns whether any files were merged. Concurrent appends are safe, a concurrent compaction is a
        no-op, and an interrupted one does not affect readers. Replacing files written by other runs requires
        an archive folder; without one, ``ForeignFileError`` is raised before anything is rewritten.
        """
        with self._claim() as lease_acquired:
            if not lease_acquired:
                return False
            self.table.tidy(_partitions_for_dates(dates))
            sizes = self._folder_sizes(dates)
            file_count = sizes.selectExpr("coalesce(sum(files), 0)").first()[0]
            return file_count > above_files and self._merge_small_files(sizes)

    def _folder_sizes(self, dates: Collection[str] | None) -> DataFrame:
        """Count ``files`` and ``bytes`` on the executors for each active ``folder`` of the given dates."""
        root = self.table.folder

        def compute_folder_stats(folder):
            sizes = [
                file.size_bytes
                for file in storage.entries(f"{root}/{folder}")
                if file.name.endswith(".parquet")
            ]
            yield len(sizes), sum(sizes)

        folder_rows = [
            (_parse_partition_date(get_partition(folder)), folder)
            for folder in self.table.data_folders(_partitions_for_dates(dates))
        ]
        folders = repartition_across_cores(
            create_literal_df(
                self.workspace.spark, folder_rows, "pos_dt string, folder string"
            )
        )
        return pin(
            flat_map_rows(
                folders, compute_folder_stats, ["folder"], "files bigint, bytes bigint"
            )
        )

    def _merge_small_files(self, sizes: DataFrame) -> bool:
        fits_one_file = (
            F.sum("bytes").over(Window.partitionBy("pos_dt")) <= TARGET_FILE_BYTES
        )
        is_small = fits_one_file | (
            2 * F.col("bytes") < F.col("files") * TARGET_FILE_BYTES
        )
        candidates = (
            sizes.withColumn("is_small", is_small)
            .filter("is_small")
            .groupBy("pos_dt")
            .agg(
                F.collect_list("folder"),
                F.ceil(F.sum("bytes") / TARGET_FILE_BYTES).alias("wanted"),
                F.sum("files").alias("files"),
            )
        )
        folders_to_replace = []
        slot_ranges = []
        num_partitions = 0
        for day, folders, target_file_count, _ in candidates.filter(
            "wanted < files"
        ).collect():
            folders_to_replace += folders
            slot_ranges.append((day, num_partitions, target_file_count))
            num_partitions += target_file_count
        if not folders_to_replace:
            return False
        if not all(map(self.table.can_retire, folders_to_replace)):
            raise ForeignFileError(
                f"{self.table.folder} holds files of other runs; set an archive folder for them"
            )
        # One shuffle partition (slot) per output file, so large dates get several. Only one row per date is broadcast.
        plan = create_literal_df(
            self.workspace.spark,
            slot_ranges,
            "pos_dt string, first_slot int, slots int",
        )
        runs = self.table.read(folders_to_replace).selectExpr(
            "*", "xxhash64(_metadata.file_path, _metadata.row_index) AS lot"
        )
        runs_with_slots = runs.withColumn("pos_dt", _stored_date()).join(
            F.broadcast(plan), "pos_dt"
        )
        partition_id = F.expr("CAST(first_slot + pmod(lot, slots) AS int)")
        self.table.replace(
            folders_to_replace,
            runs_with_slots.repartitionById(num_partitions, partition_id),
        )
        return True

    @contextlib.contextmanager
    def _claim(self) -> Iterator[bool]:
        """Try to acquire the compaction lease and yield whether it was acquired.

        The claim file is written before checking for others, so at least one of two concurrent
        compactions detects the other.
        """
        folder = f"{self.table.folder}/_claims"
        lease_folder = storage.OwnFolder(folder, "compaction")
        stop_event = threading.Event()

        def renew_lease():
            while not stop_event.wait(CLAIM_LIFETIME.total_seconds() / 6):
                with contextlib.suppress(OSError):
                    storage.write_file(f"{lease_folder.location}/claim", [])

        heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
        heartbeat_thread.start()
        try:
            storage.write_file(f"{lease_folder.location}/claim", [])
            expiry_cutoff = datetime.now(UTC).replace(tzinfo=None) - CLAIM_LIFETIME
            yield not any(
                not entry.is_folder
                and not entry.name.startswith(lease_folder.name)
                and entry.modified_at > expiry_cutoff
                for entry in storage.entries(folder, recursive=True)
            )
        finally:
            stop_event.set()
            heartbeat_thread.join()
            lease_folder.discard()


def aggregate_file_lists(order: str = "path") -> list[Column]:
    """Aggregate listed files into the log's ``extract_file_path`` and ``files_size`` arrays."""
    files = F.sort_array(
        F.collect_list(
            F.expr(
                f"if(path IS NULL, NULL, struct({order} AS place, path, size_bytes))"
            )
        )
    )
    return [
        files["path"].alias("extract_file_path"),
        files["size_bytes"].alias("files_size"),
    ]


def transfer_error_message() -> Column:
    """Format a copy ``error`` as a ``job_message``, or return null if there is no error."""
    return F.concat(F.lit(f"{TransferError.__name__}: "), "error")
