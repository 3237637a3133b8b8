"""Select, unpack, decrypt and publish the delivery of every catalog job for one business date.

Each step processes all jobs as one batch. A job is published only if all of its files were processed
successfully. A failed job leaves its target unchanged and does not block the other jobs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside import storage
from quayside.cluster import pin, store
from quayside.errors import BadFileError, NoFilesError, format_error
from quayside.functions import paths
from quayside.inbound import archives
from quayside.inbound.decrypt import decrypt_files
from quayside.operators.joins import lookup_join
from quayside.publishing.selection import select_files
from quayside.runs.log import RunLog, aggregate_file_lists, transfer_error_message
from quayside.sinks.files import FileCopier
from quayside.sources.listing import list_files
from quayside.workspace import Workspace

ENCRYPTED_SUFFIX_PATTERN = r"(_pgp\.txt|\.gpg)\z"

_FILE_COLUMNS = ["folder", "path", "file_path", "size_bytes"]
_ERRORS_BY_STATUS = {
    "no_files": NoFilesError("no file matches the pattern"),
    "bad_archive": BadFileError("an archive cannot be unpacked"),
    "bad_message": BadFileError("a message cannot be decrypted"),
    "zero_bytes": NoFilesError("all files are empty"),
}


def _fault_column(error_status: str) -> Column:
    return F.when(F.col("reason").isNotNull(), error_status).alias("fault")


@dataclass(frozen=True)
class CatalogRun:
    """Unpacks and decrypts files in ``staging``, then publishes them to ``target/<job>/<date>``."""

    workspace: Workspace
    staging: str
    target: str
    run_log: RunLog
    copier: FileCopier = FileCopier()

    def run(
        self, jobs: DataFrame, files: DataFrame, sender_keys_df: DataFrame
    ) -> DataFrame:
        """Deliver the files matched by ``jobs`` (from ``selection.build_dated_rules``) and log one run per job row.

        Returns the jobs with their ``status``: ``no_files``, ``bad_archive``, ``bad_message``, ``zero_bytes``,
        ``failed`` if a file copy failed, or ``ok`` with ``file_count``, ``total_bytes`` and sorted ``digests``.
        """
        jobs = jobs.withColumn(
            "folder", F.concat_ws("/", paths.segment(F.col("job_nm")), "pos_dt")
        )
        selected_df = select_files(
            files, jobs.select("source_dir", "pattern", "folder")
        ).withColumns(
            {
                "area_nm": paths.area_from_path("source_dir"),
                "file_path": F.concat_ws("/", "folder", "file_name"),
            }
        )
        processed_df = self._decrypted(
            self._unpacked(store(selected_df.select(*_FILE_COLUMNS, "area_nm"))),
            sender_keys_df,
        )

        error_status = F.coalesce(
            F.min("fault"),
            F.when(F.coalesce(F.sum("size_bytes"), F.lit(0)) == 0, "zero_bytes"),
        )
        status_df = pin(
            processed_df.groupBy("folder").agg(
                F.coalesce(error_status, F.lit("ok")).alias("status")
            )
        )
        valid_folders_df = status_df.filter("status = 'ok'").select("folder")
        copy_results_df = self._publish(
            lookup_join(
                processed_df.filter("path IS NOT NULL"),
                valid_folders_df,
                ["folder"],
                "left_semi",
            ),
            valid_folders_df,
        )
        totals_df = copy_results_df.groupBy("folder").agg(
            F.count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.array_join(F.sort_array(F.collect_list("sha256")), ",").alias("digests"),
            F.min("error").alias("error"),
            *aggregate_file_lists(),
        )
        final_status = F.expr(
            "if(error IS NULL, coalesce(status, 'no_files'), 'failed')"
        )
        joined_df = jobs.join(status_df, "folder", "left").join(
            totals_df, "folder", "left"
        )
        results_df = pin(joined_df.withColumn("status", final_status))
        self._log(results_df)
        return results_df.select(
            "job_nm", "pos_dt", "status", "file_count", "total_bytes", "digests"
        )

    def _unpacked(self, files_df: DataFrame) -> DataFrame:
        """Replace archives with their members. Keep a null-path placeholder row per archive in case it is empty."""
        is_archive = F.col("path").endswith(archives.EXTENSION)
        output_dir = f"{self.staging}/unpacked"
        members_df = archives.unpack(
            self.workspace,
            files_df.filter(is_archive),
            output_dir,
            keep=["folder", "area_nm"],
        )
        passthrough_df = files_df.withColumns(
            {name: F.when(~is_archive, F.col(name)) for name in ("path", "size_bytes")}
        )
        return members_df.select(
            *files_df.columns, _fault_column("bad_archive")
        ).unionByName(passthrough_df, allowMissingColumns=True)

    def _decrypted(self, files_df: DataFrame, sender_keys_df: DataFrame) -> DataFrame:
        """Replace each encrypted file with its plaintext, written to a directory named after it to avoid overwrites."""
        is_encrypted = F.coalesce(
            F.col("path").rlike(ENCRYPTED_SUFFIX_PATTERN), F.lit(False)
        )
        nested_path = F.concat_ws("/", "file_path", paths.file_name("path"))
        encrypted_df = files_df.filter(is_encrypted).withColumn(
            "file_path", nested_path
        )
        results_df = decrypt_files(
            self.workspace,
            encrypted_df,
            sender_keys_df,
            folder=f"{self.staging}/decrypted",
        )
        decrypted_df = results_df.withColumn(
            "folder", F.substring_index("source_file_path", "/", 2)
        )
        return decrypted_df.select(*_FILE_COLUMNS, _fault_column("bad_message")).union(
            files_df.filter(~is_encrypted).select(*_FILE_COLUMNS, "fault")
        )

    def _publish(self, files_df: DataFrame, valid_folders_df: DataFrame) -> DataFrame:
        if storage.exists(self.target):
            listing_df = list_files(self.workspace.spark, self.target)
            existing_df = listing_df.withColumn(
                "folder", F.substring_index("file_path", "/", 2)
            )
            self.workspace.retire(
                lookup_join(existing_df, valid_folders_df, ["folder"], "left_semi")
            )
        return self.copier.copy_all(files_df, paths.safe_join(self.target, "file_path"))

    def _log(self, results_df: DataFrame) -> None:
        error_messages = (
            F.when(F.col("status") == status, format_error(error))
            for status, error in _ERRORS_BY_STATUS.items()
        )
        log_cols = {
            "job_message": F.coalesce(*error_messages, transfer_error_message()),
            "target_file_path": F.when(
                F.col("status") == "ok", paths.safe_join(self.target, "folder")
            ),
        }
        self.run_log.record(results_df.withColumns(log_cols))
