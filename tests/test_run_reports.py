"""Test run reports on handcrafted data, covering edge cases, job skew and shuffle volume."""

from datetime import datetime, timedelta

import pytest

from quayside.operators.ordering import with_preceding
from quayside.runs import reports
from quayside.sources.datasets import SCHEMAS, create_literal_df
from tests.support.checks import assert_rows_equal, get_shuffle_columns

pytestmark = pytest.mark.usefixtures("many_slices")

DAY = "2025-04-01"


def at(minute: int | None) -> datetime | None:
    return None if minute is None else datetime(2025, 4, 1) + timedelta(minutes=minute)


def run(
    job, start, end, day=DAY, status="SUCCESS", scheduler="s1", paths=None
) -> tuple:
    return (
        job,
        day,
        scheduler,
        at(start),
        at(end),
        status,
        None,
        "area",
        1,
        paths,
        None,
        None,
    )


RUNS = [
    run("alone", 0, 5),
    *[run("repeated", 0, 5, status="FAILED", paths=["a", None])] * 3,
    *(run("lookalikes", 0, 5, paths=paths) for paths in (None, [], [None], [""], [])),
    *(run("touching", start, start + 5) for start in (0, 5)),
    *(
        run("nested", start, end)
        for start, end in ((0, 30), (5, 10), (20, 25), (40, 45))
    ),
    *(
        run("untimed", start, end)
        for start, end in ((0, 9), (None, 5), (1, None), (3, 3), (4, 2), (None, None))
    ),
    *(run(None, start, 9, day=None) for start in (1, 2, 2)),
    *(run("", start, 9, day=day) for start, day in ((1, ""), (2, None))),
    *[run("busy", start, start + 1) for start in range(200)] * 2,
    run("busy", 199, 200, status="FAILED", scheduler=None),
]


@pytest.fixture(params=[10_000, 20], ids=["no job crowded", "one job crowded"])
def runs(request, spark, monkeypatch):
    monkeypatch.setattr("quayside.operators.skew.UNCROWDED_ROWS", request.param)
    return create_literal_df(spark, RUNS, SCHEMAS["job_runs"])


def test_overlap_detection_handles_edge_cases(runs):
    expected = [
        ("lookalikes", DAY, 4, 4, 4, at(0)),
        ("nested", DAY, 4, 3, 2, at(5)),
        (None, None, 2, 2, 2, at(2)),
        ("busy", DAY, 201, 2, 2, at(199)),
    ]
    assert_rows_equal(reports.find_overlapping_runs(runs), expected)
    assert_rows_equal(reports.find_overlapping_runs(runs.limit(0)), [])


def test_sweep_line_processes_only_jobs_with_overlaps(spark, monkeypatch):
    sweep_inputs = []
    monkeypatch.setattr(
        reports,
        "with_preceding",
        lambda *args: sweep_inputs.append(args[0]) or with_preceding(*args),
    )
    reports.find_overlapping_runs(create_literal_df(spark, RUNS, SCHEMAS["job_runs"]))
    assert {row.job_nm for row in sweep_inputs[0].collect()} == {
        "lookalikes",
        "nested",
        None,
        "busy",
    }


def test_current_status_handles_edge_cases(runs):
    expected = [
        ("alone", DAY, "SUCCESS", "s1", at(0), at(5), 1, 0),
        ("repeated", DAY, "FAILED", "s1", at(0), at(5), 1, 1),
        ("lookalikes", DAY, "SUCCESS", "s1", at(0), at(5), 4, 0),
        ("touching", DAY, "SUCCESS", "s1", at(5), at(10), 2, 0),
        ("nested", DAY, "SUCCESS", "s1", at(40), at(45), 4, 0),
        ("untimed", DAY, "SUCCESS", "s1", at(4), at(2), 6, 0),
        (None, None, "SUCCESS", "s1", at(2), at(9), 2, 0),
        ("", "", "SUCCESS", "s1", at(1), at(9), 1, 0),
        ("", None, "SUCCESS", "s1", at(2), at(9), 1, 0),
        ("busy", DAY, "FAILED", None, at(199), at(200), 201, 1),
    ]
    assert_rows_equal(reports.get_current_status(runs), expected)
    assert_rows_equal(reports.get_current_status(runs.limit(0)), [])


def test_current_status_without_skew_uses_single_shuffle(spark):
    assert (
        len(
            get_shuffle_columns(
                reports.get_current_status(
                    create_literal_df(spark, RUNS, SCHEMAS["job_runs"])
                )
            )
        )
        == 1
    )
