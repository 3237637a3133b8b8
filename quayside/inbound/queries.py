"""Jobs that process the landed files in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.paths import area_from_path, safe_join
from quayside.inbound import archives, delimited
from quayside.inbound.decrypt import PASSPHRASE, PUBLIC_KEY, decrypt_files
from quayside.inbound.landing import (
    find_duplicates,
    build_inventory,
    compute_lateness,
    restore_landing,
)
from quayside.schedule.queries import load_calendar
from quayside.sinks.files import FileCopier, quarantine_files, require_copied
from quayside.sinks.tables import save_with_quarantine
from quayside.sources.datasets import load_table
from quayside.sources.listing import find_files
from quayside.workspace import Workspace

CARD_ACTIVITY = "pos_dt date, transactions int, card_id bigint"
ARMORED_ENDING = "_pgp.txt"


def _status(failure_status: str) -> Column:
    return (
        F.when(F.col("reason").isNull(), "ok").otherwise(failure_status).alias("status")
    )


def _load(workspace: Workspace, parsed: DataFrame) -> DataFrame:
    return save_with_quarantine(
        workspace, parsed, workspace.path("card_activity"), ["pos_dt"]
    ).drop("text", "oversized")


def _decrypt_landed(
    spark: SparkSession,
    data_dir: str,
    ending: str,
    method: str,
    remove_source: bool = False,
    quiet_seconds: float = 0,
) -> DataFrame:
    workspace = Workspace(spark)
    pattern = f"{restore_landing(workspace, data_dir, ending).folder}/**{ending}"
    files = find_files(spark, pattern, quiet_seconds).withColumn(
        "area_nm", area_from_path("file_path")
    )
    sender_keys = load_table(spark, data_dir, "sender_keys")
    results = decrypt_files(
        workspace,
        files,
        sender_keys,
        method,
        ending == ARMORED_ENDING,
        remove_source=remove_source,
    )
    return results.select(
        F.col("source_file_path").alias("file_path"),
        _status("failed"),
        F.col("file_path").alias("out_path"),
        "size_bytes",
        "sha256",
    )


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landed file with its size, arrival time, name components and file name date."""
    files = restore_landing(Workspace(spark), data_dir).files().drop("modified_at")
    # Restoring a file resets its modification time, so take the arrival time from the source table.
    arrival_times = load_table(spark, data_dir, "inbound_files").select(
        "file_path", "modified_at"
    )
    return build_inventory(files.join(arrival_times, "file_path"))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were redelivered under a different name, before they inflate control totals."""
    files = load_table(spark, data_dir, "inbound_files").selectExpr(
        "file_path",
        "modified_at",
        "CAST(length(file_bytes) AS bigint) AS size_bytes",
        "sha2(file_bytes, 256) AS sha256",
    )
    return find_duplicates(files)


def delivery_lateness(
    spark: SparkSession, data_dir: str, grace_days: int = 1
) -> DataFrame:
    """Compute delivery lateness in business days for each sender and business date."""
    return compute_lateness(
        load_table(spark, data_dir, "inbound_files"),
        load_calendar(spark, data_dir),
        grace_days,
    )


def delimited_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed delimited file's header, and report its row count and first card ID."""
    files = restore_landing(Workspace(spark), data_dir, ".csv").files(".csv")
    checks = delimited.check_files(
        files, StructType.fromDDL(CARD_ACTIVITY).names, "card_id"
    )
    return checks.withColumnRenamed("first_value", "first_card_id")


def delimited_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed delimited files into one typed table, and quarantine lines that fail schema validation."""
    workspace = Workspace(spark)
    files = restore_landing(workspace, data_dir, ".csv").files(".csv")
    parsed = delimited.parse_plain_files(files, StructType.fromDDL(CARD_ACTIVITY))
    return _load(workspace, parsed.withColumnRenamed("record_no", "line_no"))


def quoted_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load fully quoted extract files into a typed table, preserving delimiters and line breaks in memos."""
    workspace = Workspace(spark)
    files = restore_landing(workspace, data_dir, ".dat").files(".dat")
    return _load(
        workspace,
        delimited.parse_quoted_files(
            files, StructType.fromDDL(f"{CARD_ACTIVITY}, memo string")
        ),
    )


def archive_unpack(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Extract every landed zip archive, by default alongside the archive, and list its members."""
    workspace = Workspace(spark)
    landing = restore_landing(workspace, data_dir, archives.EXTENSION)
    members = archives.unpack(
        workspace, landing.files(archives.EXTENSION), output_folder or landing.folder
    )
    archives.quarantine_bad_archives(members, workspace.path("quarantine"))
    out_path = F.col("file_path").alias("out_path")
    return members.select(
        "archive_path", "member_name", out_path, "size_bytes", "sha256", _status("bad")
    )


def nested_archive_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively extract nested archives until only plain files remain."""
    workspace = Workspace(spark)
    archive_files = restore_landing(workspace, data_dir, archives.EXTENSION).files(
        archives.EXTENSION
    )
    members = archives.unpack_nested(
        workspace, archive_files, workspace.path("unpacked")
    )
    archives.quarantine_bad_archives(members, workspace.path("quarantine"))
    return members.select(
        "archive_path", "member_path", "depth", _status("bad"), "size_bytes", "sha256"
    )


def pgp_file_decrypt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decrypt landed public-key messages with the passphrase-protected secret key for the sender's area."""
    return _decrypt_landed(spark, data_dir, ARMORED_ENDING, PUBLIC_KEY)


def gpg_file_decrypt(
    spark: SparkSession,
    data_dir: str,
    remove_source: bool = False,
    quiet_seconds: float = 0,
) -> DataFrame:
    """Decrypt landed passphrase-protected messages; optionally wait for the files first and delete them afterwards."""
    return _decrypt_landed(
        spark, data_dir, ".gpg", PASSPHRASE, remove_source, quiet_seconds
    )


def archive_unpack_decrypt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract landed archives, decrypt the messages inside them, and publish only the decrypted files."""
    workspace = Workspace(spark)
    landing = restore_landing(workspace, data_dir, archives.EXTENSION)
    quarantine_dir = workspace.path("quarantine")
    members = archives.quarantine_bad_archives(
        archives.unpack(workspace, landing.files(archives.EXTENSION), landing.folder),
        quarantine_dir,
    )
    messages = members.filter(F.col("member_name").endswith(ARMORED_ENDING)).withColumn(
        "area_nm", area_from_path("archive_path")
    )
    results = decrypt_files(
        workspace,
        messages,
        load_table(spark, data_dir, "sender_keys"),
        PUBLIC_KEY,
        armored=True,
    )

    failed = results.filter("reason IS NOT NULL").selectExpr(
        "source_path AS path", "source_file_path AS file_path", "reason"
    )
    quarantine_files(failed, quarantine_dir)
    require_copied(
        FileCopier().copy_all(
            results.filter("reason IS NULL"),
            safe_join(workspace.path("target"), "file_path"),
        )
    )
    source_members = messages.selectExpr(
        "path AS source_path", "archive_path", "member_name"
    )
    return results.join(source_members, "source_path").select(
        "archive_path",
        "member_name",
        _status("failed"),
        F.col("file_path").alias("out_path"),
        "size_bytes",
        "sha256",
    )
