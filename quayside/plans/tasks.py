"""Task definitions for configured jobs. Each task holds its settings and runs one of the library's Spark jobs.

A task receives the upstream task's file listing and returns the listing for the downstream task.
"""

import logging
import subprocess
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import storage
from quayside.cards import keys
from quayside.cards.keys import KeyFormat, KeyPosition
from quayside.control import files as control
from quayside.control.landed import count_by_date_columns, write_file_controls
from quayside.documents.extract import build_document_records, is_json
from quayside.documents.selection import Selection
from quayside.errors import (
    BadFileError,
    ConfigError,
    NoFilesError,
    NoRecordError,
    TransferError,
)
from quayside.extracts.files import FileSet, with_data_count
from quayside.extracts.job import ExtractJob, Records
from quayside.functions import paths
from quayside.functions.delimited import QUOTED_PIPE_DIALECT, Dialect, quote_identifier
from quayside.inbound import archives
from quayside.inbound.decrypt import EITHER, METHODS, decrypt_files
from quayside.operators.ordering import number_rows
from quayside.plans.sources import Source
from quayside.publishing import intake
from quayside.publishing.publish import PublishRules
from quayside.runs.log import JobIdentity
from quayside.schedule.placeholders import DatedQuery
from quayside.sinks.files import require_copied
from quayside.sinks.parts import Framing, write_parts
from quayside.sinks.tables import read_table
from quayside.sources.datasets import SCHEMAS, create_literal_df
from quayside.sources.listing import find_files, list_files, split_pattern
from quayside.workspace import Workspace

logger = logging.getLogger(__name__)

_LISTING_COLUMNS = ["path", "file_path", "size_bytes"]
_LISTING_SCHEMA = "path string, file_path string, size_bytes bigint"

Files = DataFrame | None


@dataclass
class Run:
    """Context shared by the tasks of a job run, including the results recorded in the run log."""

    workspace: Workspace
    identity: JobIdentity
    pos_dt: date
    extract: "Extract | None" = None
    extracted: Files = None
    target: str | None = None

    def files_for(
        self, pattern: str | None, upstream_df: Files, **wait_options: float
    ) -> DataFrame:
        """Return the files matching ``pattern``, or the upstream task's files if no pattern is set."""
        return (
            upstream_df
            if pattern is None
            else find_files(self.workspace.spark, pattern, **wait_options)
        )


def _validate_choice(setting: str, value: str, *choices: str) -> None:
    if value not in choices:
        raise ConfigError(
            f"{setting} must be one of {', '.join(choices)}, not {value!r}"
        )


def _raise_on_bad_files(
    bad_files_df: DataFrame, name_col: str, reason_col: str
) -> None:
    if first_row := bad_files_df.select(name_col, reason_col).first():
        raise BadFileError(f"{first_row[0]}: {first_row[1]}")


@dataclass(frozen=True, kw_only=True)
class Task:
    bypass: bool = False

    # Whether the task produces its own files for downstream tasks.
    makes_files = False

    @property
    def needs_files(self) -> bool:
        """Whether the task requires upstream files because its optional ``source`` is unset."""
        return getattr(self, "source", "") is None

    def check(self, run: Run) -> None:
        """Validate settings that depend on the run context. Called before any task executes."""

    def execute(self, run: Run, files_df: Files) -> Files:
        raise NotImplementedError


@dataclass(frozen=True, kw_only=True)
class Intake(Task):
    """Ingest landed files into ``target/<area>`` via staging, followed by their control file.

    If ``table`` is set, the control file uses its row count for the business date instead of the files' line count.
    """

    source_dir: str
    file_pattern: str
    staging: str
    target: str
    load_mode: str = intake.APPEND
    date_format: str | None = None
    table: str | None = None

    def __post_init__(self):
        _validate_choice("load_mode", self.load_mode, intake.APPEND, intake.REPLACE)

    def check(self, run):
        if run.identity.area_nm is None:
            raise ConfigError("an intake needs the job's area_name")

    def execute(self, run, files_df):
        spark = run.workspace.spark
        identity = run.identity
        # Pass the job as a single-row catalog. "landed" is only a join key to its files, not a real directory.
        job_row = (
            identity.job_nm,
            identity.area_nm,
            None,
            "landed",
            self.file_pattern,
            self.date_format,
            self.load_mode,
        )
        jobs_df = create_literal_df(spark, [job_row], SCHEMAS["job_configs"])
        listing_df = list_files(spark, self.source_dir, recursive=False)
        landed_df = listing_df.withColumn(
            "file_path", F.concat(F.lit("landed/"), "file_path")
        )
        row_count = (
            self.table
            and count_by_date_columns(
                read_table(run.workspace, self.table), [run.pos_dt]
            ).first()[1]
        )
        job = intake.StagedIntake(run.workspace, self.staging, self.target)
        result = job.run(jobs_df, landed_df, run.pos_dt, row_count).first()
        if result.error:
            raise TransferError(result.error)
        if result.status != "ok":
            raise NoFilesError(
                f"no file in {self.source_dir} matches {self.file_pattern}"
            )
        run.target = f"{self.target}/{result.target_dir}"
        return files_df


@dataclass(frozen=True, kw_only=True)
class Extract(Task):
    """Write a query result to ``folder``, replacing any existing files for the business date."""

    source: Source
    folder: str
    files: FileSet
    query: str | None = None
    query_file: str | None = None
    order_by: tuple[str, ...] = ()
    dialect: Dialect = Dialect()
    allow_zero_record: bool = True

    makes_files = True

    @property
    def dated_query(self) -> DatedQuery:
        return DatedQuery(self.query, self.query_file)

    def check(self, run):
        self.source.check(run.workspace.spark, self.dated_query, run.pos_dt)

    def execute(self, run, files_df):
        job = ExtractJob(
            run.workspace,
            run.identity,
            self.files,
            self.folder,
            allow_zero_record=self.allow_zero_record,
        )
        written_df = job.stage_data(self._records(run), [run.pos_dt])
        if not self.allow_zero_record and written_df.isEmpty():
            raise NoRecordError(f"the source has no rows for {run.pos_dt}")
        run.extracted = written_df
        return written_df.withColumn(
            "file_path", paths.relative_to("path", self.folder)
        )

    def _records(self, run: Run) -> Records:
        spark = run.workspace.spark
        query = self.dated_query.bind(run.pos_dt)
        if not self.source.documents:
            sort_cols = [quote_identifier(name) for name in self.order_by]
            return Records.delimited(
                self.source.rows(spark, query), run.pos_dt, sort_cols, self.dialect
            )
        selection, rejected_df = Selection.snapshot(
            self.source.collection(spark), query
        )
        run.workspace.report("not_documents", rejected_df)
        return build_document_records(
            selection, run.pos_dt, self.files.extension, self.dialect
        )

    def record_count(self, run: Run) -> int:
        """Count the records extracted by this run or, after a restart, those staged by a previous run."""
        files_df = run.extracted
        if files_df is None:
            listing_df = self.files.find(run.workspace.spark, self.folder)
            matches_date = F.coalesce(F.col("pos_dt") == run.pos_dt, F.lit(True))
            staged_df = listing_df.filter(
                matches_date & F.col("path").endswith(f".{self.files.extension}")
            )
            is_json_array = self.source.documents and is_json(self.files.extension)
            files_df = with_data_count(
                staged_df, None if is_json_array else self.dialect
            )
        total_records = files_df.agg(F.sum("record_count")).first()[0]
        if total_records is None:
            raise NoFilesError(
                f"{self.folder} holds no extract of {run.pos_dt} to count"
            )
        return total_records


@dataclass(frozen=True, kw_only=True)
class Control(Task):
    """Write a control file from a SQL query's rows, a document query's count or, by default, the extract's count.

    The control file is only passed downstream along with data files, so it is never published without them.
    """

    file: str
    source: Source | None = None
    query: str | None = None
    query_file: str | None = None
    header: tuple[str, ...] = control.COUNT_FIELDS
    dialect: Dialect = QUOTED_PIPE_DIALECT

    needs_files = False

    def __post_init__(self):
        if self.dialect.header and not self.header:
            raise ConfigError("a control file with a header needs its column names")

    def check(self, run):
        if self.source is not None:
            self.source.check(
                run.workspace.spark, DatedQuery(self.query, self.query_file), run.pos_dt
            )
        elif run.extract is None or self.query or self.query_file:
            raise ConfigError(
                "a control task needs a source for its query, or an extract task to count"
            )

    def execute(self, run, files_df):
        control_df = self._rows(run)
        if self.header and len(control_df.columns) != len(self.header):
            raise ConfigError(
                f"the control query has {len(control_df.columns)} columns, its header {len(self.header)}"
            )
        control_df = control_df.toDF(
            *(f"field_{index}" for index in range(len(control_df.columns)))
        )
        numbered_df = number_rows(control_df, [], [])
        record_expr = self.dialect.record(control_df.schema)
        framing = Framing.delimited(self.dialect, self.header)
        single_file_df = run.workspace.spark.range(0, 1, 1, 1)
        written_df = write_parts(
            numbered_df,
            [],
            F.lit(storage.require_unambiguous_location(self.file)),
            record_expr,
            framing,
            expected=single_file_df,
        )
        first_row = numbered_df.filter("_row_no = 1").select(record_expr).first()
        logger.info(
            "control details:\n%s%s", framing.head, first_row[0] if first_row else ""
        )
        if files_df is None:
            return None
        return files_df.select(*_LISTING_COLUMNS).union(
            written_df.withColumn("file_path", paths.file_name("path")).select(
                *_LISTING_COLUMNS
            )
        )

    def _rows(self, run: Run) -> DataFrame:
        spark = run.workspace.spark
        query = self.source and DatedQuery(self.query, self.query_file).bind(run.pos_dt)
        if self.source and not self.source.documents:
            return self.source.as_written(spark, query, self.header)
        record_count = (
            self.source.rows(spark, query).count()
            if self.source
            else run.extract.record_count(run)
        )
        return create_literal_df(
            spark,
            [(record_count, datetime.now(), run.pos_dt)],
            "count bigint, at timestamp_ntz, day date",
        )


@dataclass(frozen=True, kw_only=True)
class Unzip(Task):
    """Extract the archives matching ``source``, either in place or into ``folder``."""

    source: str
    folder: str | None = None
    nested: bool = False
    quarantine: str | None = None

    makes_files = True

    def execute(self, run, files_df):
        # Skip nested archives extracted by a previous run, since they are not landed input files.
        archives_df = run.files_for(self.source, None).filter(
            ~F.col("file_path").rlike(r"(\A|/)_tmp_[^/]*/")
        )
        if archives_df.isEmpty():
            raise NoFilesError(f"no archive matches {self.source}")
        unpack = archives.unpack_nested if self.nested else archives.unpack
        members_df = unpack(
            run.workspace, archives_df, self.folder or split_pattern(self.source)[0]
        )
        if self.quarantine:
            return archives.quarantine_bad_archives(members_df, self.quarantine)
        _raise_on_bad_files(
            members_df.filter("reason IS NOT NULL"), "archive_location", "reason"
        )
        return members_df


@dataclass(frozen=True)
class LandedControls:
    """Control file settings for the business date's ``<base>_<YYYYMMDD>*.csv`` files in ``folder``."""

    folder: str
    base: str
    last_date_only: bool = False


@dataclass(frozen=True, kw_only=True)
class Preprocess(Task):
    """Write control files for landed data, or run a custom external command without a shell."""

    control_files: LandedControls | None = None
    command: tuple[str, ...] = ()

    def __post_init__(self):
        if bool(self.command) == bool(self.control_files):
            raise ConfigError("give exactly one of control_files and command")

    def execute(self, run, files_df):
        if self.command:
            subprocess.run(self.command, check=True)
        else:
            settings = self.control_files
            source_cols = {"source_dir": F.lit("."), "base": F.lit(settings.base)}
            landed_df = list_files(run.workspace.spark, settings.folder).withColumns(
                source_cols
            )
            write_file_controls(
                run.workspace,
                landed_df,
                settings.folder,
                settings.last_date_only,
                run.pos_dt,
            )
        return files_df


@dataclass(frozen=True, kw_only=True)
class Decrypt(Task):
    """Decrypt files using the keys for ``sender`` in the ``sender_keys`` Parquet table.

    If ``quiet_seconds`` is set, the task first waits until its source files have stopped changing.
    """

    sender_keys: str
    sender: str
    method: str = EITHER
    armored: bool | None = None
    source: str | None = None
    suffix: str = "_decrypted"
    remove_source: bool = False
    quiet_seconds: float = 0.0
    timeout_seconds: float = 3600.0

    makes_files = True

    def __post_init__(self):
        _validate_choice("method", self.method, *METHODS)

    def execute(self, run, files_df):
        spark = run.workspace.spark
        files_df = run.files_for(
            self.source,
            files_df,
            quiet_seconds=self.quiet_seconds,
            timeout_seconds=self.timeout_seconds,
        )
        sender_keys_df = spark.read.schema(SCHEMAS["sender_keys"]).parquet(
            self.sender_keys
        )
        encrypted_df = files_df.withColumn("area_nm", F.lit(self.sender))
        results_df = decrypt_files(
            run.workspace,
            encrypted_df,
            sender_keys_df,
            self.method,
            self.armored,
            self.suffix,
            self.remove_source,
        )
        _raise_on_bad_files(
            results_df.filter("reason IS NOT NULL"), "source_path", "reason"
        )
        return results_df


@dataclass(frozen=True, kw_only=True)
class KeyFile(Task):
    """Write ``<name>.key`` next to the first card file. ``device`` is the Parquet table of cleartext HSM keys."""

    name: str
    device: str
    section: str
    position: KeyPosition
    source: str | None = None
    format: KeyFormat = KeyFormat()

    makes_files = True

    def __post_init__(self):
        _validate_choice("section", self.section, "header", "body")
        self.format.names(
            keys.HEADER_KEY_FIELDS if self.section == "header" else keys.BODY_KEY_FIELDS
        )

    def execute(self, run, files_df):
        card_files_df = keys.filter_data_files(
            run.files_for(self.source, files_df), self.format
        ).select(*_LISTING_COLUMNS)
        key_file_name = F.lit(self.name + self.format.extension)
        first_file = card_files_df.orderBy("path").first()
        if first_file is None:
            raise NoFilesError(f"there is no card file to make {self.name} from")
        key_path, relative_path = (
            paths.sibling_path(F.lit(path), key_file_name)
            for path in (first_file.path, first_file.file_path)
        )
        delivery_cols = {
            "key_path": key_path,
            "data_file_name": F.lit(self.name),
            "pos_dt": F.lit(run.pos_dt),
        }
        hsm_keys_df = run.workspace.spark.read.schema(SCHEMAS["hsm_keys"]).parquet(
            self.device
        )
        write_keys = (
            keys.write_header_keys if self.section == "header" else keys.write_body_keys
        )
        delivery_df = card_files_df.withColumns(
            {**delivery_cols, "file_order": F.col("path")}
        )
        result = write_keys(
            run.workspace, delivery_df, self.position, hsm_keys_df, self.format
        )
        invalid_keys_df = result.keys.filter("encrypted_key IS NULL").withColumn(
            "reason", F.lit("a key is blank or unusable")
        )
        _raise_on_bad_files(invalid_keys_df, "data_file_name", "reason")
        return card_files_df.union(
            result.files.withColumn("file_path", relative_path).select(
                *_LISTING_COLUMNS
            )
        )


@dataclass(frozen=True, kw_only=True)
class Publish(Task):
    """Copy files to ``target``, with control files last. ``keep_folders`` preserves the directory structure."""

    target: str
    source: str | None = None
    keep_folders: bool = False
    rules: PublishRules = PublishRules()

    def check(self, run):
        if self.source and storage.is_same_location(
            split_pattern(self.source)[0], self.target
        ):
            raise ConfigError("files cannot be published into their own folder")

    def execute(self, run, files_df):
        source_df = run.files_for(self.source, files_df)
        is_control = F.col("path").endswith(control.EXTENSION)
        relative_path = (
            F.col("file_path") if self.keep_folders else paths.file_name("file_path")
        )
        file_count, distinct_path_count, total_bytes = source_df.agg(
            F.count("*"), F.count_distinct(relative_path), F.sum("size_bytes")
        ).first()
        if (file_count == 0 and not self.rules.allow_no_files) or (
            total_bytes == 0 and not self.rules.allow_no_bytes
        ):
            raise NoFilesError(
                "all files to publish are empty"
                if file_count
                else "there is no file to publish"
            )
        if distinct_path_count < file_count:
            raise TransferError(
                "files of different folders have the same name; set keep_folders"
            )

        if (
            file_count
            and self.source
            and self.rules.clear_target
            and storage.exists(self.target)
        ):
            pattern = (
                split_pattern(self.source)[1]
                if self.keep_folders
                else self.source.rpartition("/")[2]
            )
            run.workspace.retire(
                find_files(run.workspace.spark, f"{self.target}/{pattern}"),
                first=is_control,
            )
        for batch_df in (source_df.filter(~is_control), source_df.filter(is_control)):
            require_copied(
                self.rules.copier.copy_all(
                    batch_df, paths.safe_join(self.target, relative_path)
                )
            )
        if self.rules.remove_source:
            run.workspace.retire(source_df)
        run.target = self.target
        return files_df
