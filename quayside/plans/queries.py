"""Queries that run configured jobs through the CLI against the purchase references in a data directory."""

import contextlib
import json
from datetime import date
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import storage
from quayside.cluster import pin
from quayside.errors import ConfigError
from quayside.extracts.queries import DAILY_FILES, DAILY_QUERY, ORDER, TABLE
from quayside.plans.command_line import main
from quayside.runs.log import RunLog
from quayside.schedule.period import BUSINESS_DATE, PERIOD
from quayside.sources.datasets import table_path
from quayside.sources.listing import list_files
from quayside.sources.records import read_records, with_record_count
from quayside.workspace import Workspace

CLIENT_TOTALS_SQL_PATH = str(Path(__file__).with_name("client_totals.sql"))


def build_daily_config(workspace: Workspace, data_dir: str) -> dict:
    """Build the config for a job that extracts one business date, writes its control file and publishes both."""
    staging_dir = workspace.path("staging")
    name_template = "purchase_refs_{{ ptn_yyyy }}{{ ptn_mm }}{{ ptn_dd }}"
    return {
        "job_name": "purchase_refs_daily",
        "run_log": workspace.path("run_log"),
        "archive_folder": workspace.path("archive"),
        "tasks": {
            "extract": {
                "source": {"tables": {TABLE: table_path(data_dir, TABLE)}},
                "query": DAILY_QUERY.text,
                "order_by": ORDER,
                "folder": staging_dir,
                "files": {"name": name_template, "batch_size": 10_000},
                "dialect": {"delimiter": "|", "quoting": "all", "escape": "\\"},
            },
            "control": {"file": f"{staging_dir}/{name_template}.ctl"},
            "publish": {
                "source": f"{staging_dir}/{name_template}*",
                "target": workspace.path("target"),
            },
        },
    }


def _state(workspace: Workspace, call_no: int) -> DataFrame:
    """Snapshot the current state of the staging directory, target directory and run log."""
    staged_df, published_df = (
        DAILY_FILES.find(workspace.spark, workspace.path(name))
        for name in ("staging", "target")
    )
    metric_dfs = [
        staged_df.selectExpr("1 AS staged"),
        with_record_count(published_df, quote='"').selectExpr(
            "if(is_control, 0, record_count) AS records"
        ),
        RunLog(workspace, workspace.path("run_log"))
        .load()
        .select("job_status", "job_end_datetime"),
    ]
    state_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        metric_dfs,
    ).agg(
        F.lit(call_no).alias("call_no"),
        F.max_by("job_status", "job_end_datetime").alias("job_status"),
        F.count("staged").alias("staged_files"),
        F.count("records").alias("published_files"),
        F.expr("coalesce(sum(records), 0) AS published_records"),
        F.count("job_status").alias("log_rows"),
    )
    return pin(state_df)


def configured_job_entry(
    spark: SparkSession, data_dir: str, pos_dt: date = BUSINESS_DATE
) -> DataFrame:
    """Run a configured job four times with different overrides and task lists, and return the state after each run.

    In order, the runs extract only, with a smaller batch size; restart from the control task; bypass
    publishing; and set both ``query`` and ``query_file``, which fails validation.
    """
    workspace = Workspace(spark)
    config_path = workspace.path("job.json")
    storage.write_file(
        config_path, [json.dumps(build_daily_config(workspace, data_dir)).encode()]
    )
    calls = [
        ({"extract": {"files": {"batch_size": 1000}}}, ["--tasks", "extract"]),
        ({}, ["--tasks", "control,publish"]),
        ({"publish": {"bypass": True}}, []),
        ({"extract": {"query_file": workspace.path("second_query.sql")}}, []),
    ]
    state_dfs = []
    for call_no, (overrides, options) in enumerate(calls, 1):
        base_args = [
            "--config",
            config_path,
            "--pos-dt",
            str(pos_dt),
            "--scheduler-id",
            f"call-{call_no}",
        ]
        with contextlib.suppress(ConfigError):
            main(
                [*base_args, "--overrides", json.dumps({"tasks": overrides}), *options],
                spark,
            )
        state_dfs.append(_state(workspace, call_no))
    return reduce(DataFrame.union, state_dfs)


def control_file_from_query(
    spark: SparkSession, data_dir: str, pos_dt: date = PERIOD[-1]
) -> DataFrame:
    """Run a user-supplied control query unmodified and return all records of the resulting control file."""
    workspace = Workspace(spark)
    control_config = {
        "file": workspace.path("control/client_totals.ctl"),
        "source": {"tables": {TABLE: table_path(data_dir, TABLE)}},
        "query_file": CLIENT_TOTALS_SQL_PATH,
        "header": ["pos_date", "client", "record_count", "fee_total", "share"],
    }
    config = {
        "job_name": "client_totals",
        "run_log": workspace.path("run_log"),
        "tasks": {"control": control_config},
    }
    storage.write_file(workspace.path("job.json"), [json.dumps(config).encode()])
    main(["--config", workspace.path("job.json"), "--pos-dt", str(pos_dt)], spark)
    records_df = read_records(
        list_files(spark, workspace.path("control"), recursive=False), [], quote='"'
    )
    return records_df.selectExpr(
        "record_no - 1 AS record_no", "CAST(raw AS string) AS record"
    )
