"""The landing zone, where files are laid out as ``area/job/name``."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.cluster import pin, repartition_scan_if_needed
from quayside.functions import paths
from quayside.functions.dates import parse_compact_date
from quayside.operators.joins import lookup_join
from quayside.schedule.holidays import BusinessCalendar
from quayside.sinks.files import write_files
from quayside.sources.datasets import load_table
from quayside.sources.listing import list_files
from quayside.workspace import Workspace


def _filter_by_suffix(files: DataFrame, suffixes: tuple[str, ...]) -> DataFrame:
    return (
        files.filter(reduce(or_, map(F.col("file_path").endswith, suffixes)))
        if suffixes
        else files
    )


@dataclass(frozen=True)
class Landing:
    spark: SparkSession
    folder: str

    def files(self, *suffixes: str) -> DataFrame:
        """List the folder's files recursively, optionally filtered by suffix."""
        return _filter_by_suffix(list_files(self.spark, self.folder), suffixes)


def restore_landing(workspace: Workspace, data_dir: str, *suffixes: str) -> Landing:
    """Restore the landing zone's files from the ``inbound_files`` table, optionally filtered by suffix."""
    stored_files = _filter_by_suffix(
        load_table(workspace.spark, data_dir, "inbound_files"), suffixes
    )
    folder = workspace.path("landing")
    write_files(
        repartition_scan_if_needed(stored_files, "file_path"),
        paths.safe_join(folder, "file_path"),
        F.col("file_bytes"),
    )
    return Landing(workspace.spark, folder)


def _date_from_file_name() -> Column:
    return parse_compact_date(paths.last_eight_digits(paths.file_name("file_path")))


def build_inventory(files: DataFrame) -> DataFrame:
    """Return each file's folder, name components, file name date, size and modification time."""
    name = paths.file_name("file_path")
    return files.select(
        "file_path",
        paths.parent_folder("file_path").alias("folder"),
        name.alias("file_name"),
        paths.without_extension(name).alias("stem"),
        paths.extension(name).alias("extension"),
        _date_from_file_name().alias("name_date"),
        "size_bytes",
        "modified_at",
    )


def compute_lateness(
    files: DataFrame, calendar: BusinessCalendar, grace_days: int
) -> DataFrame:
    """Compute the delivery completion time and business days late for each job folder and business date.

    Files are due by end of day, ``grace_days`` business days after the date in their names.
    """
    dated_files = files.select(
        paths.source_dir_from_path("file_path").alias("source_dir"),
        _date_from_file_name().alias("pos_dt"),
        "modified_at",
    )
    deliveries = (
        dated_files.dropna()
        .groupBy("source_dir", "pos_dt")
        .agg(
            F.count("*").alias("file_count"), F.max("modified_at").alias("completed_at")
        )
        .withColumn("due_date", calendar.shift(F.col("pos_dt"), grace_days))
    )
    days_overdue = calendar.days_from(
        F.col("due_date"), F.col("completed_at").cast("date")
    )
    return deliveries.withColumn("days_late", F.greatest(days_overdue, F.lit(0)))


def find_duplicates(files: DataFrame) -> DataFrame:
    """Find files with the same ``sha256`` as an earlier file in the same job folder."""
    group_keys = ["source_dir", "sha256"]
    with_source_dir = files.withColumn(
        "source_dir", paths.source_dir_from_path("file_path")
    )
    candidates = pin(
        with_source_dir.filter("source_dir IS NOT NULL AND size_bytes > 0")
    )
    groups = candidates.groupBy(*group_keys).agg(
        F.min(F.struct("modified_at", "file_path"))["file_path"].alias("original_path"),
        F.count("*").alias("group_size"),
    )
    group_members = lookup_join(
        candidates, pin(groups.filter("group_size > 1")), group_keys, "inner"
    )
    return group_members.filter("file_path <> original_path").select(
        "file_path", "original_path", "size_bytes", "sha256", "group_size"
    )
