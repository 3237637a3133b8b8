"""Tests for the extract job's output files and run log entries."""

import re
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quayside.errors import ConfigError, NoRecordError, TransferError
from quayside.extracts import catch_up, queries
from quayside.extracts.files import FileSet
from quayside.extracts.job import ExtractJob, Records
from quayside.extracts.mapping import ColumnMapping, MappedColumn
from quayside.extracts.snapshots import diff_snapshots
from quayside.extracts.verify import compare_with_source, repair
from quayside.sinks.files import FileCopier
from quayside.sources.datasets import create_literal_df
from tests.support.checks import (
    assert_rows_equal,
    read_folder_contents,
    local,
    write_test_files,
    read_report,
)

MONDAY = date(2025, 3, 31)
TUESDAY = date(2025, 4, 1)
SUNDAY = date(2025, 4, 6)


@pytest.fixture
def records(spark):
    rows = [
        (3, TUESDAY, None),
        (1, TUESDAY, None),
        (2, TUESDAY, datetime(2025, 4, 9)),
        (4, MONDAY, None),
        (5, None, None),
    ]
    return Records.delimited(
        create_literal_df(spark, rows, "id int, pos_dt date, at timestamp_ntz"),
        "pos_dt",
        ["id"],
    )


@pytest.fixture
def job(workspace):
    return ExtractJob.within(workspace, "job", FileSet("t_YYYYMMDD", batch_size=2))


def read_run_log(job):
    return job.run_log.load().select(
        "pos_dt", "job_status", F.substring_index("job_message", ":", 1)
    )


def get_mtime_ns(job, file_name):
    return (local(job.target) / file_name).stat().st_mtime_ns


def test_writes_data_files_control_file_and_log_entry(job, records):
    job.run(records, {"night shift": TUESDAY})
    published = read_folder_contents(job.target)
    header = b'"id"|"pos_dt"|"at"\r\n'
    assert published == read_folder_contents(job.staging)
    control_pattern = rb'"record_count"\|"timestamp"\|"pos_date"\r\n"3"\|"[-\d :.]{19,26}"\|"2025-04-01"\r\n'
    assert re.fullmatch(control_pattern, published.pop("t_20250401.ctl"))
    assert published == {
        "t_20250401_part-0.csv": header
        + b'"1"|"2025-04-01"|""\r\n"2"|"2025-04-01"|"2025-04-09 00:00:00"\r\n',
        "t_20250401_part-1.csv": header + b'"3"|"2025-04-01"|""\r\n',
    }
    assert all(
        get_mtime_ns(job, "t_20250401.ctl") >= get_mtime_ns(job, name)
        for name in published
    )
    paths, sizes = zip(
        *(
            (f"{job.staging}/{name}", len(content))
            for name, content in sorted(published.items())
        )
    )
    log_df = job.run_log.load().select(
        "scheduler_id",
        "job_status",
        "extract_file_path",
        "files_size",
        "target_file_path",
    )
    assert_rows_equal(log_df, [("night shift", "SUCCESS", paths, sizes, job.target)])


def test_row_limit_extract_publishes_returned_rows(
    spark, data_dir, workspace, monkeypatch
):
    monkeypatch.setattr(queries, "Workspace", lambda _: workspace)
    returned_rows = (
        queries.row_limit_extract(spark, data_dir).orderBy("row_no").collect()
    )
    published = read_folder_contents(workspace.path("purchase_recent/target"))[
        "purchase_recent_20250401.csv"
    ].decode()
    keys = [line.split("|")[:2] for line in published.splitlines()[1:]]
    assert keys == [
        [f'"{row.pur_ref_no}"', f'"{row.version_no}"'] for row in returned_rows
    ]


def test_rerun_deletes_only_files_matching_its_date_and_name(job, records):
    unrelated_files = {
        "t_20250331_part-9.csv": b"other date",
        "t_20250401_x.csv": b"other job",
        "xt_20250401.ctl": b"other job",
    }
    for folder in (job.staging, job.target):
        write_test_files(
            folder,
            {**unrelated_files, "t_20250401_part-9.csv": b"", "t_20250401.txt.gz": b""},
        )
    job.run(records, [TUESDAY])
    for folder in (job.staging, job.target):
        assert read_folder_contents(folder).items() >= unrelated_files.items()
        assert read_folder_contents(folder).keys() - unrelated_files.keys() == {
            f"t_20250401{suffix}" for suffix in (".ctl", "_part-0.csv", "_part-1.csv")
        }


def test_date_without_rows_fails_without_affecting_other_dates(job, records):
    with pytest.raises(NoRecordError, match="2025-04-06"):
        replace(job, allow_zero_record=False).run(records, [MONDAY, SUNDAY])
    assert read_folder_contents(job.target).keys() == {
        "t_20250331_part-0.csv",
        "t_20250331.ctl",
    }
    assert_rows_equal(
        read_run_log(job),
        [("2025-03-31", "SUCCESS", ""), ("2025-04-06", "FAILED", "NoRecordError")],
    )


def test_control_file_is_not_published_when_data_transfer_fails(job, records):
    write_test_files(job.target, {"t_20250401_part-1.csv/a folder is in the way": b""})
    with pytest.raises(TransferError):
        replace(job, copier=FileCopier(attempts=1)).run(records, [MONDAY, TUESDAY])
    assert [
        name for name in read_folder_contents(job.target) if name.endswith(".ctl")
    ] == ["t_20250331.ctl"]
    assert_rows_equal(
        read_run_log(job),
        [("2025-03-31", "SUCCESS", ""), ("2025-04-01", "FAILED", "TransferError")],
    )


def test_failure_is_logged_and_reraised(job, records):
    with pytest.raises(ConfigError):
        replace(job, files=FileSet("undated")).run(records, [MONDAY, TUESDAY])
    assert_rows_equal(
        read_run_log(job),
        [
            ("2025-03-31", "FAILED", "ConfigError"),
            ("2025-04-01", "FAILED", "ConfigError"),
        ],
    )


def test_source_read_failure_is_logged(spark, job):
    with pytest.raises(AnalysisException):
        job.run(
            lambda: Records.delimited(spark.sql("SELECT absent"), MONDAY, []), [MONDAY]
        )
    assert_rows_equal(
        read_run_log(job), [("2025-03-31", "FAILED", "AnalysisException")]
    )


def test_repair_reports_unmatched_records_and_skips_valid_dates(job, records):
    job.run(records, [MONDAY, TUESDAY])
    file_name = "t_20250401_part-1.csv"
    original_files = read_folder_contents(job.target)
    monday_mtime = get_mtime_ns(job, "t_20250331_part-0.csv")
    # Simulate corruption of a published file.
    write_test_files(
        job.target, {file_name: original_files[file_name].replace(b'"3"', b'"9"')}
    )
    assert_rows_equal(
        repair(job, records),
        [(MONDAY, 1, 1, 0, 0, "ok", 1), (TUESDAY, 3, 3, 1, 1, "altered", 3)],
    )
    unmatched = {
        (row["side"], row["record"][:3])
        for row in read_report(job.workspace, "unmatched_records")
    }
    assert unmatched == {("source", '"3"'), ("published", '"9"')}
    assert (
        read_folder_contents(job.target) == original_files
        and get_mtime_ns(job, "t_20250331_part-0.csv") == monday_mtime
    )


def test_snapshot_diff_is_null_safe(spark):
    schema = "id int, a string, b string"
    old_df = create_literal_df(
        spark,
        [(1, None, "x"), (2, None, "x"), (3, "gone", None), (None, "k", "k")],
        schema,
    )
    new_df = create_literal_df(
        spark,
        [(1, None, "x"), (2, "", "X"), (4, None, None), (None, "k", None)],
        schema,
    )
    updates = [("update", "a,b", 2, "", "X"), ("update", "b", None, "k", None)]
    deletes_and_inserts = [
        ("delete", "", 3, "gone", None),
        ("insert", "", 4, None, None),
    ]
    assert_rows_equal(
        diff_snapshots(old_df, new_df, ["id"]), updates + deletes_and_inserts
    )


def test_catch_up_extracts_only_missing_dates_and_dates_with_late_data(job, records):
    job.run(records, [MONDAY])
    monday_mtime = get_mtime_ns(job, "t_20250331_part-0.csv")
    write_test_files(job.target, {"t_20250401_part-7.csv": b"from a stopped run"})
    assert catch_up.backfill(job, records) == [TUESDAY]
    assert [row["id"] for row in read_report(job.workspace, "rows_without_date")] == [5]
    assert catch_up.backfill(job, records) == []
    assert_rows_equal(
        read_run_log(job),
        [("2025-03-31", "SUCCESS", ""), ("2025-04-01", "SUCCESS", "")],
    )
    assert catch_up.reextract_late_dates(job, records, "at", datetime(2025, 4, 9)) == [
        TUESDAY
    ]
    assert get_mtime_ns(job, "t_20250331_part-0.csv") == monday_mtime
    assert len(read_folder_contents(job.target)) == 5


def test_source_comparison_detects_modified_files(job, records):
    def get_verdicts():
        return compare_with_source(job.delivered(), records).select("pos_dt", "verdict")

    job.run(records, [TUESDAY])
    file_name = "t_20250401_part-1.csv"
    # Simulate corruption of a published file.
    write_test_files(
        job.target,
        {
            file_name: read_folder_contents(job.target)[file_name].replace(
                b'"3"', b'"9"'
            )
        },
    )
    assert_rows_equal(get_verdicts(), [(MONDAY, "no_control"), (TUESDAY, "altered")])
    write_test_files(job.target, {file_name: b""})
    assert_rows_equal(get_verdicts(), [(MONDAY, "no_control"), (TUESDAY, "miscounted")])


@pytest.mark.parametrize(
    "column",
    [
        MappedColumn("a", "int", "absent"),
        MappedColumn("a", "number", "id"),
        MappedColumn("a", "int", expression="absent + 1"),
    ],
)
def test_column_mapping_rejects_unknown_columns_and_types(records, column):
    with pytest.raises(ConfigError):
        ColumnMapping((column,)).apply(records.rows, TUESDAY)
