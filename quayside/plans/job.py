"""Run a configured job for a single business date."""

import contextlib
import json
import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from quayside import storage
from quayside.errors import ConfigError, format_error
from quayside.functions.dates import parse_business_date
from quayside.plans import tasks
from quayside.runs.log import JobIdentity, RunLog, aggregate_file_lists
from quayside.schedule.catalog import LAGGING_SOURCE
from quayside.schedule.holidays import (
    BusinessCalendar,
    find_invalid_lines,
    read_holiday_lines,
)
from quayside.schedule.placeholders import fill_placeholders
from quayside.settings import fill_environment, from_settings, map_strings, deep_merge
from quayside.workspace import Workspace

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Tasks:
    """A job's optional tasks. They run in field order, regardless of their order in the config file."""

    intake: tasks.Intake | None = None
    extract: tasks.Extract | None = None
    control: tasks.Control | None = None
    unzip: tasks.Unzip | None = None
    preprocess: tasks.Preprocess | None = None
    decrypt: tasks.Decrypt | None = None
    key_file: tasks.KeyFile | None = None
    publish: tasks.Publish | None = None

    def execute(self, run: tasks.Run, only_tasks: Collection[str] | None) -> None:
        """Validate all non-bypassed tasks, then run them, limited to ``only_tasks`` if given."""
        if unknown_tasks := set(only_tasks or ()) - vars(self).keys():
            raise ConfigError(f"unknown tasks: {', '.join(sorted(unknown_tasks))}")
        run.extract, files_df = self.extract, None
        active_tasks = {
            name: task for name, task in vars(self).items() if task and not task.bypass
        }
        for task in active_tasks.values():
            task.check(run)
        selected_tasks = {
            name: task
            for name, task in active_tasks.items()
            if not only_tasks or name in only_tasks
        }
        has_upstream_files = False
        for name, task in selected_tasks.items():
            if task.needs_files and not has_upstream_files:
                raise ConfigError(
                    f"{name} has neither a source nor an earlier task that hands it files"
                )
            has_upstream_files |= task.makes_files
        for name, task in selected_tasks.items():
            logger.info("%s for %s: %s", run.identity.job_nm, run.pos_dt, name)
            files_df = task.execute(run, files_df)


@dataclass(frozen=True)
class JobSettings:
    """Job-level settings: every config key except ``tasks``."""

    job_name: str
    area_name: str | None = None
    job_seq: int | None = None
    source_type: str | None = None
    holiday_files: str | None = None
    run_log: str | None = None
    compact_run_log: bool = False
    archive_folder: str | None = None
    report_folder: str | None = None

    def __post_init__(self):
        for folder in filter(
            None, (self.run_log, self.archive_folder, self.report_folder)
        ):
            storage.require_unambiguous_location(folder)

    def check(self) -> None:
        if self.compact_run_log and not self.archive_folder:
            raise ConfigError(
                "compact_run_log needs an archive_folder for the files of other runs"
            )

    def effective_date(self, workspace: Workspace, scheduler_date: date) -> date:
        if not self.source_type:
            return scheduler_date
        if self.source_type != LAGGING_SOURCE or not self.holiday_files:
            raise ConfigError(
                f"source_type must be empty, or {LAGGING_SOURCE} together with holiday_files"
            )
        holiday_lines_df = read_holiday_lines(workspace.spark, self.holiday_files)
        workspace.report("invalid_holiday_lines", find_invalid_lines(holiday_lines_df))
        return BusinessCalendar.from_lines(holiday_lines_df).day_before(scheduler_date)


def run_job(
    spark: SparkSession,
    config_path: str,
    pos_dt: date | str,
    scheduler_id: str | None = None,
    overrides: dict | None = None,
    only_tasks: Collection[str] | None = None,
    report_folder: str | None = None,
) -> None:
    """Validate a job config, run its tasks and log the run. Failures are logged and re-raised.

    Reports are written to ``report_folder`` unless the config sets its own report folder.
    """
    config = deep_merge(json.loads(storage.read_resource(config_path)), overrides or {})
    task_settings = config.pop("tasks", {})
    job_settings = _parse_valid_settings(config, config_path)
    workspace = Workspace(
        spark, job_settings.archive_folder, job_settings.report_folder or report_folder
    )
    run = tasks.Run(
        workspace,
        JobIdentity(
            job_settings.job_name, job_settings.area_name, job_settings.job_seq
        ),
        pos_dt,
    )
    try:
        _parse_job_settings(config).check()
        run.pos_dt = job_settings.effective_date(workspace, parse_business_date(pos_dt))
        resolved_tasks = map_strings(
            task_settings,
            lambda text: fill_placeholders(fill_environment(text), run.pos_dt),
        )
        from_settings(Tasks, resolved_tasks, "tasks").execute(run, only_tasks)
    except Exception as error:
        _log(job_settings, run, scheduler_id, format_error(error))
        raise
    _log(job_settings, run, scheduler_id, None)
    if job_settings.run_log and job_settings.compact_run_log:
        RunLog(workspace, job_settings.run_log).compact(dates=[run.pos_dt])


def _parse_job_settings(config: dict) -> JobSettings:
    return from_settings(JobSettings, map_strings(config, fill_environment), "the job")


def _parse_valid_settings(config: dict, fallback_name: str) -> JobSettings:
    """Parse job settings, skipping invalid ones so that a config error can still be logged using the rest."""
    valid_settings = {"job_name": fallback_name}
    for name, value in config.items():
        with contextlib.suppress(ConfigError):
            _parse_job_settings(valid_settings | {name: value})
            valid_settings[name] = value
    return _parse_job_settings(valid_settings)


def _log(
    job_settings: JobSettings,
    run: tasks.Run,
    scheduler_id: str | None,
    error_message: str | None,
) -> None:
    logger.info(
        "%s for %s: %s", job_settings.job_name, run.pos_dt, error_message or "succeeded"
    )
    if job_settings.run_log:
        spark = run.workspace.spark
        summary_df = (
            spark.range(0, 1, 1, 1)
            if run.extracted is None
            else run.extracted.agg(*aggregate_file_lists("part_number"))
        )
        log_fields = {
            "pos_dt": run.pos_dt,
            "scheduler_id": scheduler_id,
            "job_message": error_message,
            "target_file_path": run.target,
        }
        log_entry_df = summary_df.withColumns(
            {name: F.lit(value).cast("string") for name, value in log_fields.items()}
        )
        RunLog(run.workspace, job_settings.run_log).record(log_entry_df, run.identity)
