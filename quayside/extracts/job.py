"""The extract job: stage data and control files, publish them and log the run.

All business dates in a run are processed in the same Spark stages, so backfilling a year takes
no more source scans than extracting a single day.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside import storage
from quayside.cluster import pin
from quayside.control.files import COUNT_FIELDS, count_control_text
from quayside.errors import ConfigError, NoRecordError, format_error
from quayside.extracts.files import FileSet
from quayside.functions.dates import DATE_TOKEN
from quayside.functions.delimited import QUOTED_PIPE_DIALECT, Dialect, column_named
from quayside.functions.paths import safe_join, relative_to
from quayside.operators.ordering import Order, number_rows
from quayside.operators.per_row import flat_map_rows
from quayside.runs.log import (
    JobIdentity,
    RunLog,
    aggregate_file_lists,
    transfer_error_message,
)
from quayside.sinks.files import FileCopier, require_copied
from quayside.sinks.parts import Framing, write_parts
from quayside.sources.datasets import create_literal_df
from quayside.workspace import Workspace


@dataclass(frozen=True)
class Records:
    """Source rows with the business date, sort order and serialized text used to write them.

    Control files report the written record count, unless ``declared`` provides a ``declared_count`` per ``pos_dt``.
    """

    rows: DataFrame
    pos_dt: Column
    order: Order
    text: Column
    framing: Framing
    declared: DataFrame | None = None

    @classmethod
    def delimited(
        cls,
        df: DataFrame,
        pos_dt: date | str,
        order: Order,
        dialect: Dialect = QUOTED_PIPE_DIALECT,
    ) -> "Records":
        """Serialize all columns as delimited text. ``pos_dt`` is a constant date or the name of a date column."""
        date_expr = column_named(pos_dt) if isinstance(pos_dt, str) else F.lit(pos_dt)
        return cls(
            df,
            date_expr,
            order,
            dialect.record(df.schema),
            Framing.delimited(dialect, df.columns),
        )

    def dates(self, condition: Column | None = None) -> list[date]:
        """Return the sorted, distinct business dates of all rows, or of those matching ``condition``."""
        df = self.rows if condition is None else self.rows.filter(condition)
        return sorted(df.agg(F.collect_set(self.pos_dt)).first()[0])


@dataclass(frozen=True)
class ExtractJob:
    """A job that writes extract files to ``staging`` and publishes them to ``target``, if set.

    A date with no rows produces a header-only file, or fails if ``allow_zero_record`` is False.
    """

    workspace: Workspace
    identity: JobIdentity
    files: FileSet
    staging: str
    target: str | None = None
    run_log: RunLog | None = None
    allow_zero_record: bool = True
    copier: FileCopier = FileCopier()
    control_header: tuple[str, ...] = COUNT_FIELDS

    @classmethod
    def within(
        cls,
        workspace: Workspace,
        job_nm: str,
        files: FileSet,
        allow_zero_record: bool = True,
    ) -> "ExtractJob":
        """Create a job with its staging folder, target folder and run log inside the workspace."""
        staging, target, log = (
            workspace.path(f"{job_nm}/{name}")
            for name in ("staging", "target", "run_log")
        )
        return cls(
            workspace,
            JobIdentity(job_nm),
            files,
            staging,
            target,
            RunLog(workspace, log),
            allow_zero_record,
        )

    def run(
        self,
        records: Records | Callable[[], Records],
        dates: Collection[date] | Mapping[str, date],
        control_only_dates: Collection[date] = (),
    ) -> None:
        """Extract the given business dates, overwriting their existing files, and log one run per date.

        If ``dates`` maps scheduler IDs to dates, one run is logged per ID and each distinct date is
        extracted once. Empty dates do not block the others: if they are not allowed, ``NoRecordError``
        is raised at the end. If ``records`` is a callable that opens the source, any error it raises
        is also logged. For ``control_only_dates``, only a declared count is published.
        """
        runs = (
            list(dates.items())
            if isinstance(dates, Mapping)
            else [(None, day) for day in set(dates)]
        )
        extract_dates = sorted({day for _, day in runs}.difference(control_only_dates))
        if not runs:
            return
        try:
            records = records() if callable(records) else records
            parts_df = self.stage_data(records, extract_dates)
            staged_dates = (
                extract_dates
                if self.allow_zero_record
                else parts_df.agg(F.collect_set("pos_dt")).first()[0]
            )
            if self.target:
                self.clear(self.target, staged_dates)
            results_df = self._seal(parts_df, records.declared)
        except Exception as error:
            self._log(runs, None, format_error(error))
            raise
        self._log(
            runs,
            results_df,
            format_error(NoRecordError("the source has no rows for this date")),
        )
        require_copied(results_df)
        if empty_dates := sorted(set(extract_dates).difference(staged_dates)):
            raise NoRecordError(
                f"the source has no rows for {', '.join(map(str, empty_dates))}"
            )

    def clear(self, folder: str, dates: Collection[date]) -> None:
        """Remove the files for ``dates``, control files first so that partial data never appears complete."""
        if not dates or not storage.exists(folder):
            return
        existing_df = self.files.find(self.workspace.spark, folder)
        if DATE_TOKEN in self.files.name:
            existing_df = existing_df.filter(F.col("pos_dt").isin(list(dates)))
        self.workspace.retire(existing_df, first=F.col("is_control"))

    def stage_data(self, records: Records, dates: Collection[date]) -> DataFrame:
        """Replace the staged files for ``dates`` and return a listing of the new data files."""
        if len(dates) > 1 and DATE_TOKEN not in self.files.name:
            raise ConfigError(
                f"the files of several dates cannot all be named {self.files.name}"
            )
        self.clear(self.staging, dates)
        source_df = records.rows.filter(records.pos_dt.isin(list(dates))).withColumn(
            "_pos_dt", records.pos_dt
        )
        expected_dates_df = create_literal_df(
            self.workspace.spark, [(day,) for day in dates], "_pos_dt date"
        )
        parts_df = write_parts(
            number_rows(
                source_df, ["_pos_dt"], records.order, few_groups=True, wide=True
            ),
            ["_pos_dt"],
            safe_join(
                self.staging,
                self.files.data_file(F.col("_pos_dt"), F.col("part_number")),
            ),
            records.text,
            records.framing,
            self.files.records_per_file,
            expected_dates_df if self.allow_zero_record else None,
        )
        return parts_df.withColumnRenamed("_pos_dt", "pos_dt")

    def published_path(self, staged_path: Column | str = "path") -> Column:
        return safe_join(self.target, relative_to(staged_path, self.staging))

    def delivered(self) -> DataFrame:
        """List the files currently visible to downstream consumers; see :meth:`FileSet.find`."""
        return self.files.find(self.workspace.spark, self.target or self.staging)

    def _seal(
        self, parts_df: DataFrame, declared_counts_df: DataFrame | None
    ) -> DataFrame:
        """Publish staged data files, then write and publish each date's control file.

        The shuffle by date acts as a barrier: a control file is written after all copies finish, and is
        published only if all copies for its date succeeded. Returns each date's file lists and ``error``.
        """
        copier = self.copier

        def write_control_file(staged_path, target_path, text, data_error):
            size_bytes = storage.write_file(staged_path, [text.encode()]).size_bytes
            yield (
                data_error
                or (
                    target_path and copier.copy(staged_path, target_path, size_bytes)[1]
                ),
            )

        null_string = F.lit(None).cast("string")
        transfers_df = parts_df.withColumn("error", null_string)
        if self.target:
            transfers_df = copier.copies(parts_df, self.published_path()).withColumn(
                "path", F.col("source_path")
            )
        count = F.sum(
            "record_count" if declared_counts_df is None else "declared_count"
        )
        if declared_counts_df is not None:
            transfers_df = transfers_df.unionByName(
                declared_counts_df, allowMissingColumns=True
            )
        control_path = safe_join(self.staging, self.files.control_file(F.col("pos_dt")))
        control_df = transfers_df.groupBy("pos_dt").agg(
            control_path.alias("staged"),
            (self.published_path(control_path) if self.target else null_string).alias(
                "published"
            ),
            count_control_text(
                count, self.workspace.started_at, F.col("pos_dt"), self.control_header
            ).alias("text"),
            F.min("error").alias("error"),
            *aggregate_file_lists("part_number"),
        )
        keep_columns = ["pos_dt", "extract_file_path", "files_size"]
        return pin(
            flat_map_rows(
                control_df,
                write_control_file,
                ["staged", "published", "text", "error"],
                "error string",
                keep_columns,
            )
        )

    def _log(
        self, runs: list[tuple], results_df: DataFrame | None, default_error: str
    ) -> None:
        """Log each run's outcome from ``results_df``, using ``default_error`` for dates with no result."""
        if self.run_log is None:
            return
        runs_df = create_literal_df(
            self.workspace.spark, runs, "scheduler_id string, pos_dt date"
        )
        message = F.lit(default_error)
        if results_df is not None:
            runs_df = runs_df.join(results_df, "pos_dt", "left")
            message = F.when(F.col("files_size").isNull(), message).otherwise(
                transfer_error_message()
            )
        outcome_columns = {
            "job_message": message,
            "target_file_path": F.when(message.isNull(), self.target or ""),
        }
        self.run_log.record(runs_df.withColumns(outcome_columns), self.identity)
