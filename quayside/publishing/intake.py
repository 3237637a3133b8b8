"""Staged intake: stage, clear the target, publish, validate, and publish a control file last.

Each step processes all jobs in a catalog as one batch. A job that fails a step is excluded from
later steps while the remaining jobs continue.
"""

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside import storage
from quayside.cluster import pin, repartition_across_cores, store
from quayside.control import files as control
from quayside.control.landed import generation_date
from quayside.functions import paths
from quayside.functions.dates import DATE_TOKEN, parse_business_date
from quayside.functions.text import null_to_empty, concat_sorted
from quayside.operators.joins import lookup_join
from quayside.publishing.remote import find_superseded_names
from quayside.publishing.selection import with_folder_and_name, select_files
from quayside.schedule.catalog import dated_pattern, dated_prefix
from quayside.sinks.files import FileCopier, write_files
from quayside.sources.listing import list_files
from quayside.sources.records import with_record_count
from quayside.workspace import Workspace

# Append jobs ingest all files matching their dated pattern; replace jobs ingest a single file by exact name.
APPEND, REPLACE = "IN_APPEND", "IN_REPLACE"

_JOB_COLUMNS = ["job_nm", "target_dir", "control_file"]


def _build_intake_plans(jobs: DataFrame, pos_dt: date) -> DataFrame:
    business_date = F.lit(pos_dt)
    is_append = F.col("load_mode") == APPEND
    literal_name = paths.file_name("file_pattern")
    is_dated = is_append & F.col("file_pattern").contains(DATE_TOKEN)
    stem = F.when(is_dated, dated_prefix(business_date)).otherwise(
        F.regexp_replace(literal_name, r"\.[^.]*\z", "")
    )
    has_valid_mode = null_to_empty("load_mode").isin(APPEND, REPLACE)
    is_incomplete = F.expr(
        "area_nm IS NULL OR source_dir IS NULL OR file_pattern IS NULL"
    )
    rejection_reason = F.when(~has_valid_mode, "invalid_mode").when(
        is_incomplete, "bad_config"
    )
    return jobs.select(
        "job_nm",
        "source_dir",
        is_append.alias("appends"),
        rejection_reason.alias("refusal"),
        F.lower("area_nm").alias("target_dir"),
        F.when(is_append, dated_pattern(business_date))
        .otherwise(F.col("file_pattern"))
        .alias("pattern"),
        F.when(is_append, dated_prefix(business_date))
        .otherwise(literal_name)
        .alias("prefix"),
        F.concat(stem, F.lit(control.EXTENSION)).alias("control_file"),
    )


def _select_intake_files(files: DataFrame, plans: DataFrame) -> DataFrame:
    columns = [*_JOB_COLUMNS, "prefix", "file_name", "path", "size_bytes"]
    replace_plans = plans.filter("NOT appends").withColumn(
        "file_path", F.concat_ws("/", "source_dir", "pattern")
    )
    replace_files = with_folder_and_name(files, "folder").join(
        replace_plans, "file_path"
    )
    return (
        select_files(files, plans.filter("appends"))
        .select(*columns)
        .union(replace_files.select(*columns))
    )


def _flag_target_conflicts(selected: DataFrame) -> DataFrame:
    """Return an ``error`` for each job that would write different content to another job's target path.

    The job whose name sorts first keeps the path. Conflicting jobs publish nothing, so a control
    file is never paired with another job's data.
    """
    fileset_hash = F.sum(F.xxhash64("path").cast("decimal(20)")).cast("string")
    control_files = selected.groupBy(*_JOB_COLUMNS).agg(fileset_hash)
    planned_writes = selected.selectExpr(
        "job_nm", "target_dir", "file_name", "path AS content"
    ).union(control_files)
    target_keys = ["target_dir", "file_name"]
    owners = planned_writes.groupBy(*target_keys).agg(
        F.expr("min(struct(job_nm, content)) AS winner"),
        F.expr("min(content) < max(content) AS contested"),
    )
    conflicts = lookup_join(
        planned_writes, pin(owners.filter("contested")), target_keys, "inner"
    ).filter("content <> winner.content")
    return conflicts.selectExpr(
        "job_nm",
        "concat(target_dir, '/', file_name, ' belongs to ', winner.job_nm) AS error",
    )


def _exclude_failed_jobs(copy_results: DataFrame) -> DataFrame:
    return lookup_join(
        copy_results,
        copy_results.filter("error IS NOT NULL").select("job_nm").distinct(),
        ["job_nm"],
        "left_anti",
    )


def _build_job_statuses(
    plans: DataFrame, totals: DataFrame, step_results: list[DataFrame]
) -> DataFrame:
    errors = reduce(
        DataFrame.union, (result.select("job_nm", "error") for result in step_results)
    )
    outcomes = errors.groupBy("job_nm").agg(
        F.min("error").alias("error"),
        F.expr("if(count(error) = 0, 'ok', 'failed') AS ending"),
    )
    statuses = plans.join(outcomes, "job_nm", "left").selectExpr(
        "job_nm", "coalesce(refusal, ending, 'no_files') AS status", "error"
    )
    return statuses.join(
        totals.drop("error").withColumn("status", F.lit("ok")),
        ["job_nm", "status"],
        "left",
    )


@dataclass(frozen=True)
class StagedIntake:
    """Stages files in ``staging/<job>`` and publishes them to ``target/<lowercase area>``."""

    workspace: Workspace
    staging: str
    target: str
    copier: FileCopier = FileCopier()

    def run(
        self,
        jobs: DataFrame,
        files: DataFrame,
        pos_dt: date | str,
        declared_count: int | None = None,
    ) -> DataFrame:
        """Ingest each catalog job's files from the listing for a business date.

        Returns one row per job. Its ``status`` is ``ok``, ``invalid_mode``, ``bad_config``, ``no_files``,
        or ``failed`` with an ``error``. Only ``ok`` jobs have ``target_dir``, ``file_count``, the control
        file fields and, for single-file jobs, ``sha256``. The control file's record count is the total line
        count, unless the source system supplies a ``declared_count``.
        """
        pos_dt = parse_business_date(pos_dt)
        plans = _build_intake_plans(jobs, pos_dt)
        selected = store(_select_intake_files(files, plans.filter("refusal IS NULL")))
        conflicts = store(_flag_target_conflicts(selected))
        self.workspace.report("clashing_jobs", conflicts)
        staged = self.copier.copy_all(
            lookup_join(selected, conflicts, ["job_nm"], "left_anti"),
            self._staged("file_name"),
        )
        publishable = _exclude_failed_jobs(staged)
        self._clear_target(publishable)
        to_publish = (
            with_record_count(publishable) if declared_count is None else publishable
        )
        published = pin(self.copier.copies(to_publish, self._published("file_name")))
        totals = self._validate(
            published,
            F.sum("record_count") if declared_count is None else F.lit(declared_count),
        )
        control_results = self._publish_controls(totals.filter("error IS NULL"), pos_dt)
        return _build_job_statuses(
            plans, totals, [conflicts, staged, totals, control_results]
        )

    def _staged(self, name_col: str) -> Column:
        return paths.safe_join(self.staging, paths.segment(F.col("job_nm")), name_col)

    def _published(self, name_col: str) -> Column:
        return paths.safe_join(
            self.target, paths.segment(F.col("target_dir")), name_col
        )

    def _clear_target(self, publishable: DataFrame) -> None:
        if storage.exists(self.target):
            existing_files = with_folder_and_name(
                list_files(self.workspace.spark, self.target), "folder"
            )
            rules = publishable.select(
                paths.segment(F.col("target_dir")).alias("folder"), "prefix"
            ).distinct()
            self.workspace.retire(
                find_superseded_names(existing_files, rules, "folder")
            )

    def _validate(self, published: DataFrame, record_count: Column) -> DataFrame:
        """Aggregate copy results per job, setting ``error`` if a copy failed, is missing or has the wrong size."""
        target_files = list_files(self.workspace.spark, self.target).selectExpr(
            "path", "size_bytes AS listed_bytes"
        )
        validation_error = F.expr(
            "if(listed_bytes = size_bytes, NULL, concat(path, ' is missing or has another size'))"
        )
        return pin(
            published.join(target_files, "path", "left")
            .groupBy(*_JOB_COLUMNS)
            .agg(
                F.count("*").alias("file_count"),
                record_count.cast("bigint").alias("number_of_records"),
                concat_sorted("file_name").alias("source_file_name"),
                F.when(F.count("*") == 1, F.min("sha256")).alias("sha256"),
                F.min(F.coalesce("error", validation_error)).alias("error"),
            )
        )

    def _publish_controls(self, totals: DataFrame, pos_dt: date) -> DataFrame:
        fields = totals.select(
            "*",
            F.lit(f"{pos_dt:%Y%m%d}").alias("date_of_data"),
            generation_date(self.workspace),
        )
        text = control.delivery_control_text(control.PLAIN_LF_DIALECT)
        staged = write_files(
            repartition_across_cores(fields),
            self._staged("control_file"),
            text,
            keep=_JOB_COLUMNS,
        )
        return pin(self.copier.copies(staged, self._published("control_file")))
