"""Incremental extract processing: backfills, late-arriving data and change merges."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.extracts.job import ExtractJob, Records
from quayside.functions.dates import timestamp_ntz_literal
from quayside.operators.joins import lookup_join
from quayside.operators.ordering import first_per_key
from quayside.runs.log import SUCCESS
from quayside.sinks.tables import KeyedTable


def get_completed_dates(job: ExtractJob) -> set[date]:
    """Return the dates with a delivered control file and, if the job has a run log, a successful run."""
    completed_df = job.delivered().filter("is_control").select("pos_dt")
    if job.run_log:
        success_df = job.run_log.load(jobs=[job.identity.job_nm]).filter(
            F.col("job_status") == SUCCESS
        )
        completed_df = completed_df.intersect(
            success_df.select(F.col("pos_dt").try_cast("date")).distinct()
        )
    return set(completed_df.agg(F.collect_set("pos_dt")).first()[0])


def backfill(job: ExtractJob, records: Records) -> list[date]:
    """Extract all business dates that are not yet complete, and return those dates.

    A partially extracted date has no control file, so it is reprocessed in full.
    """
    job.workspace.report(
        "rows_without_date", records.rows.filter(records.pos_dt.isNull())
    )
    pending_dates = sorted(set(records.dates()) - get_completed_dates(job))
    job.run(records, pending_dates)
    return pending_dates


def reextract_late_dates(
    job: ExtractJob, records: Records, timestamp_column: str, cutoff: datetime
) -> list[date]:
    """Fully re-extract the dates with rows changed at or after ``cutoff``, and return those dates."""
    affected_dates = records.dates(
        F.col(timestamp_column) >= timestamp_ntz_literal(cutoff)
    )
    job.run(records, affected_dates)
    return affected_dates


def merge_changes(target: KeyedTable, changes_df: DataFrame) -> None:
    """Upsert the rows of a change extract that have a new key or a higher version than the stored row.

    Only the key and version columns of the target are read, and only rows matching an incoming key are
    aggregated. The merge is idempotent: replaying an extract adds no rows.
    """
    updates_df = first_per_key(changes_df, target.keys, [F.desc(target.version)])
    if folders := target.table.data_folders():
        matched_df = lookup_join(
            target.table.read(folders),
            changes_df.select(*target.keys),
            target.keys,
            "left_semi",
        )
        versions_df = matched_df.groupBy(*target.keys).agg(
            F.max(target.version).alias("_stored")
        )
        is_newer = F.col("_stored").isNull() | (
            F.col(target.version) > F.col("_stored")
        )
        updates_df = updates_df.join(versions_df, target.keys, "left").filter(is_newer)
    target.upsert(updates_df)
