"""Command-line entry point: ``python -m quayside --config job.json --pos-dt 2025-04-01``."""

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quayside.cluster import get_shared_folder, temporary_results
from quayside.plans.job import run_job
from quayside.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job. Without ``spark``, create a session and clean up its shared-folder data, keeping only reports."""
    parser = argparse.ArgumentParser(
        prog="quayside", description="Run a landing job for one business date."
    )
    parser.add_argument(
        "--config", required=True, help="path of the job's JSON configuration"
    )
    parser.add_argument("--pos-dt", required=True, help="business date, YYYY-MM-DD")
    parser.add_argument(
        "--scheduler-id", help="the scheduler's name for this run, for the run log"
    )
    parser.add_argument(
        "--overrides",
        type=json.loads,
        help="JSON that is laid over the configuration for this run",
    )
    parser.add_argument(
        "--tasks",
        type=lambda names: names.split(","),
        help="run only these tasks, comma-separated",
    )
    args = parser.parse_args(argv)
    job_args = (args.config, args.pos_dt, args.scheduler_id, args.overrides, args.tasks)
    if spark is not None:
        run_job(spark, *job_args)
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    spark = build_session()
    report_folder = f"{get_shared_folder(spark)}/reports"
    with temporary_results(spark):
        run_job(spark, *job_args, report_folder)
