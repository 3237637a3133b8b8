"""Check query plans for performance regressions that would go unnoticed on small datasets."""

import re

import pytest

from quayside.documents.queries import document_schema_drift
from quayside.extracts.queries import TABLE
from quayside.operators.ordering import first_per_key
from quayside.publishing.queries import (
    fileset_difference,
    fileset_subset_check,
    unclaimed_files,
)
from quayside.runs.queries import run_daily_health
from quayside.sources.datasets import load_table
from quayside.transfers.queries import transfer_log_verdict
from tests.support.checks import get_executed_plan


@pytest.mark.parametrize(
    "query", [fileset_difference, fileset_subset_check, unclaimed_files]
)
def test_file_name_comparison_uses_equi_joins_without_reading_contents(
    spark, data_dir, query
):
    assert not re.search(
        "file_bytes|NestedLoop|Cartesian", get_executed_plan(query(spark, data_dir))
    )


def test_each_level_of_json_is_parsed_once(spark, data_dir):
    assert (
        get_executed_plan(transfer_log_verdict(spark, data_dir)).count("parseJson") == 2
    )
    drift_plan = get_executed_plan(document_schema_drift(spark, data_dir))
    assert drift_plan.count("parseJson") == drift_plan.count("ArrowEvalPython") == 1


def test_health_summary_uses_single_scan(spark, data_dir):
    assert get_executed_plan(run_daily_health(spark, data_dir)).count("FileScan") == 1


def test_first_per_key_partially_deduplicates_before_shuffle(spark, data_dir):
    plan = get_executed_plan(
        first_per_key(
            load_table(spark, data_dir, TABLE), ["pur_ref_no"], ["version_no"]
        )
    )
    assert re.search(r"(?s)Exchange.*WindowGroupLimit.*Partial", plan)
