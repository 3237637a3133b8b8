"""Publish files that match dated patterns, processing all jobs in a catalog as one batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import storage
from quayside.cluster import pin
from quayside.errors import NoFilesError, format_error
from quayside.functions import paths
from quayside.operators.joins import lookup_join
from quayside.operators.name_matching import match_patterns
from quayside.publishing.selection import with_folder_and_name, select_files
from quayside.runs.log import RunLog, aggregate_file_lists, transfer_error_message
from quayside.sinks.files import FileCopier
from quayside.sources.listing import list_files
from quayside.workspace import Workspace

_RUN_KEYS = ["job_nm", "pos_dt"]
_NO_FILES_MESSAGE = format_error(NoFilesError("no file matches the pattern"))
_EMPTY_FILES_MESSAGE = format_error(NoFilesError("all matching files are empty"))


@dataclass(frozen=True)
class PublishRules:
    """Options for source and target cleanup and for allowing empty transfers."""

    clear_target: bool = True
    remove_source: bool = False
    allow_no_files: bool = False
    allow_no_bytes: bool = False
    copier: FileCopier = FileCopier()


@dataclass(frozen=True)
class Publisher:
    """Publishes each job's files to ``target/<job>`` and records the run in the run log."""

    workspace: Workspace
    target: str
    run_log: RunLog
    rules: PublishRules = PublishRules()

    def run(self, jobs: DataFrame, files: DataFrame) -> DataFrame:
        """Copy the listed files that match the rules from ``selection.build_dated_rules``.

        Returns one row per job and file, with ``status`` set to ``published``, ``failed``, or ``zero_bytes``
        if all the job's files are empty. A job with no matches gets a single ``no_files`` row. If a job
        has nothing to publish, its target is left unchanged.
        """
        jobs = jobs.withColumn("target_dir", paths.segment(F.col("job_nm")))
        matched = pin(
            select_files(files, jobs).select(
                *_RUN_KEYS, "target_dir", "pattern", "file_name", "path", "size_bytes"
            )
        )
        passes_size_check = F.lit(self.rules.allow_no_bytes) | (F.sum("size_bytes") > 0)
        size_checks = pin(
            matched.groupBy(*_RUN_KEYS).agg(passes_size_check.alias("accepted"))
        )
        checked_files = lookup_join(matched, size_checks, _RUN_KEYS)

        self._clear_target(checked_files.filter("accepted"))
        copy_results = self._copy(checked_files.filter("accepted"))
        rejected = checked_files.filter("NOT accepted").selectExpr(
            *_RUN_KEYS, "file_name", "'zero_bytes' AS status"
        )
        unmatched = jobs.join(size_checks, _RUN_KEYS, "left_anti").selectExpr(
            *_RUN_KEYS, "'' AS file_name", "'no_files' AS status"
        )
        outcomes = copy_results.unionByName(
            rejected.union(unmatched), allowMissingColumns=True
        )
        self._log(jobs, outcomes)
        return outcomes.select(
            *_RUN_KEYS, "file_name", "status", "size_bytes", "sha256"
        )

    def _clear_target(self, accepted: DataFrame) -> None:
        if self.rules.clear_target and storage.exists(self.target):
            existing_files = with_folder_and_name(
                list_files(self.workspace.spark, self.target), "target_dir"
            )
            patterns = accepted.select("target_dir", "pattern").distinct()
            self.workspace.retire(
                match_patterns(existing_files, patterns, "target_dir")
            )

    def _copy(self, accepted: DataFrame) -> DataFrame:
        copy_results = self.rules.copier.copy_all(
            accepted, paths.safe_join(self.target, "target_dir", "file_name")
        )
        if self.rules.remove_source:
            # Multiple jobs may share a source file, so remove it only if every copy succeeded.
            sources = copy_results.groupBy(F.col("source_path").alias("path")).agg(
                F.count("error").alias("failures")
            )
            self.workspace.retire(sources.filter("failures = 0"))
        return copy_results.withColumn(
            "status", F.expr("if(error IS NULL, 'published', 'failed')")
        )

    def _log(self, jobs: DataFrame, outcomes: DataFrame) -> None:
        error_message = (
            F.when(
                F.col("status") == "no_files",
                None if self.rules.allow_no_files else _NO_FILES_MESSAGE,
            )
            .when(F.col("status") == "zero_bytes", _EMPTY_FILES_MESSAGE)
            .otherwise(transfer_error_message())
        )
        runs = outcomes.withColumn("path", F.col("source_path")).groupBy(*_RUN_KEYS)
        summaries = jobs.join(
            runs.agg(
                F.min(error_message).alias("job_message"), *aggregate_file_lists()
            ),
            _RUN_KEYS,
        )
        self.run_log.record(
            summaries.withColumn(
                "target_file_path", paths.safe_join(self.target, "target_dir")
            )
        )
