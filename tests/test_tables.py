"""Test tables and the run log, including crash recovery and concurrent writes."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from quayside import storage
from quayside.errors import ForeignFileError, LandingError
from quayside.runs import log as run_log
from quayside.runs.log import RunLog
from quayside.sinks.tables import KeyedTable, Table, save_with_quarantine
from quayside.sources.datasets import SCHEMAS, create_literal_df
from quayside.workspace import Workspace
from tests.support.checks import (
    assert_rows_equal,
    read_folder_contents,
    local,
    write_test_files,
)


class SimulatedCrash(Exception):
    pass


def pairs(spark, *rows):
    return create_literal_df(spark, rows, "key string, version int")


def runs(spark, *rows):
    return create_literal_df(
        spark,
        [(job, day, None, None, None, "SUCCESS") for job, day in rows],
        SCHEMAS["job_runs"],
    )


def list_parquet_files(folder):
    return [name for name in read_folder_contents(folder) if name.endswith(".parquet")]


@pytest.fixture
def scattered_log(spark, workspace):
    log = RunLog(workspace, workspace.path("log"))
    for job in "abc":
        log.append(runs(spark, (job, "2025-04-01"), (job, "2025-4-1")))
    return log


def test_save_overwrites_existing_data(spark, workspace):
    Table.save(
        workspace, workspace.path("t"), pairs(spark, ("01", 1), ("old", 2)), ["key"]
    )
    table = Table.save(
        workspace, workspace.path("t"), pairs(spark, ("01", 3), (None, 4)), ["key"]
    )
    assert_rows_equal(table.read(), [("01", 3), (None, 4)])
    assert len(list_parquet_files(table.folder)) == 2


def test_files_from_another_run_are_superseded_but_retained(spark, tmp_path):
    Table.save(Workspace(spark), str(tmp_path), pairs(spark, ("a", 1)))
    assert_rows_equal(
        Table.save(Workspace(spark), str(tmp_path), pairs(spark, ("b", 2))).read(),
        [("b", 2)],
    )
    assert len(list_parquet_files(tmp_path)) == 2


def test_save_outside_workspace_deletes_own_superseded_files_and_archives_others(
    spark, tmp_path
):
    folder = f"{tmp_path}/t"
    workspace = Workspace(spark, archive_folder=f"{tmp_path}/archive")
    Table.save(Workspace(spark), folder, pairs(spark, ("foreign", 1)))
    Table.save(workspace, folder, pairs(spark, ("own", 2)))
    assert_rows_equal(
        Table.save(workspace, folder, pairs(spark, ("current", 3))).read(),
        [("current", 3)],
    )
    assert (
        len(list_parquet_files(folder))
        == len(list_parquet_files(tmp_path / "archive"))
        == 1
    )
    assert len(read_folder_contents(f"{folder}/_markers")) == 1


def test_tagged_append_is_idempotent(spark, workspace):
    table = Table.create(workspace, workspace.path("t"), pairs(spark).schema)
    assert_rows_equal(table.read(), [])
    for tag in ("batch1", "batch1", "batch11"):
        table.append(pairs(spark, (tag, 1)), tag)
    assert_rows_equal(table.read(), [("batch1", 1), ("batch11", 1)])


def test_append_rejects_rows_with_missing_column(spark, workspace):
    table = Table.create(workspace, workspace.path("t"), pairs(spark).schema)
    with pytest.raises(LandingError, match="version"):
        table.append(pairs(spark, ("a", 1)).drop("version"))


def test_upsert_compaction_keeps_latest_version_per_key(spark, workspace):
    keyed_table = KeyedTable(
        workspace,
        workspace.path("t"),
        pairs(spark).schema,
        ["key"],
        "version",
        fold_after=2,
    )
    for rows in ([("a", 2), ("b", 1)], [("a", 1)], [("b", 5)]):
        keyed_table.upsert(pairs(spark, *rows).coalesce(1))
    assert_rows_equal(keyed_table.table.read(), [("a", 2), ("b", 5)])


def test_upsert_compaction_skips_other_partitions_and_large_folders(spark, workspace):
    partition_expr = F.substring("key", 1, 1)
    keyed_table = KeyedTable(
        workspace,
        workspace.path("t"),
        pairs(spark).schema,
        ["key"],
        "version",
        partition_expr,
        fold_after=2,
    )
    keyed_table.upsert(pairs(spark, ("b", 1), *((f"a{i}", 1) for i in range(5000))))
    initial_files = set(list_parquet_files(keyed_table.table.folder))
    for version in range(2, 6):
        keyed_table.upsert(pairs(spark, ("a7", version)))
    assert len(set(list_parquet_files(keyed_table.table.folder)) ^ initial_files) == 1
    assert_rows_equal(
        keyed_table.read().filter("version > 1 OR key = 'b'"), [("a7", 5), ("b", 1)]
    )


def test_quarantined_rows_keep_raw_text_in_separate_partition(spark, workspace):
    df = create_literal_df(
        spark,
        [(1, "ok", None), (None, "bad_value", "x|y")],
        "key int, status string, text string",
    )
    assert_rows_equal(
        save_with_quarantine(workspace, df, workspace.path("t"), ["key"]), df.collect()
    )
    table = Table(workspace, workspace.path("t"))
    assert_rows_equal(
        table.read(table.data_folders(["status=bad_value"])).select("text"), [("x|y",)]
    )


def test_null_job_name_fails_entire_append(spark, workspace):
    log = RunLog(workspace, workspace.path("log"))
    with pytest.raises(SparkRuntimeException, match="without job_nm"):
        log.append(runs(spark, ("a", "2025-04-01"), (None, "2025-04-01")))
    assert log.load().isEmpty()


def test_log_load_filters_by_date_and_job(scattered_log):
    assert_rows_equal(
        scattered_log.load(["2025-4-1"], ["a", "b"]).select("job_nm", "pos_dt"),
        [("a", "2025-4-1"), ("b", "2025-4-1")],
    )


def test_load_and_compaction_list_only_requested_date_partitions(
    spark, scattered_log, monkeypatch
):
    scattered_log.append(runs(spark, ("odd", "1/2:%"), ("empty", "")))
    listed_paths = []
    original_entries = storage.entries

    def spy_on_entries(folder, recursive=False):
        listed_paths.extend(
            f"{folder}/{entry.name}" for entry in original_entries(folder, recursive)
        )
        return original_entries(folder, recursive)

    monkeypatch.setattr(storage, "entries", spy_on_entries)
    assert scattered_log.compact(above_files=2, dates=["2025-04-01"])
    assert_rows_equal(
        scattered_log.load(["2025-04-01", "1/2:%", ""]).select("job_nm"),
        zip([*"abc", "odd", "empty"]),
    )
    assert listed_paths and not [
        path for path in listed_paths if "2025-4-1" in path or "_markers" in path
    ]


def test_data_files_are_counted_on_executors(scattered_log, monkeypatch):
    listed_folders = []
    original_entries = storage.entries
    monkeypatch.setattr(
        storage,
        "entries",
        lambda folder, **kwargs: listed_folders.append(folder)
        or original_entries(folder, **kwargs),
    )
    assert_rows_equal(scattered_log.file_counts(), [("2025-04-01", 3), ("2025-4-1", 3)])
    assert not scattered_log.compact(above_files=6)
    assert listed_folders and not [
        folder for folder in listed_folders if "_commit=" in folder
    ]


def test_compaction_requires_archive_for_files_from_other_runs(
    spark, scattered_log, tmp_path
):
    folder = scattered_log.table.folder
    original_rows = scattered_log.load().collect()
    with pytest.raises(ForeignFileError):
        RunLog(Workspace(spark), folder).compact(above_files=1)
    assert len(list_parquet_files(folder)) == 6
    assert RunLog(Workspace(spark, archive_folder=str(tmp_path)), folder).compact(
        above_files=1
    )
    assert (
        len(list_parquet_files(folder)),
        len(list_parquet_files(tmp_path)),
        len(read_folder_contents(f"{folder}/_index")),
    ) == (2, 6, 2)
    assert_rows_equal(scattered_log.load(), original_rows)


def test_long_running_compaction_renews_its_lease(scattered_log, monkeypatch):
    monkeypatch.setattr(run_log, "CLAIM_LIFETIME", timedelta(seconds=1.2))
    with scattered_log._claim():
        time.sleep(1.5)
        assert not scattered_log.compact(above_files=1)


def test_compaction_runs_only_above_file_count_threshold(scattered_log):
    original_rows = scattered_log.load().collect()
    assert not scattered_log.compact(above_files=6)
    assert scattered_log.compact(above_files=5)
    assert_rows_equal(scattered_log.load(), original_rows)
    assert len(list_parquet_files(scattered_log.table.folder)) == 2


def test_large_date_partition_is_compacted_into_multiple_files(
    spark, workspace, monkeypatch
):
    log = RunLog(workspace, workspace.path("log"))
    log.table.append(
        runs(spark, *((f"job{i}", "2025-04-01") for i in range(400))).repartition(20)
    )
    monkeypatch.setattr(
        run_log,
        "TARGET_FILE_BYTES",
        sum(log.table.file_sizes(*log.table.data_folders())) // 5,
    )
    assert log.compact(above_files=1)
    assert 1 < log.file_counts().first().file_count <= 6
    assert log.load().distinct().count() == log.load().count() == 400


@pytest.mark.parametrize("step", ["marking", "deleting"])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    scattered_log, monkeypatch, step
):
    def simulate_crash(*_):
        raise SimulatedCrash

    original_rows = scattered_log.load().collect()
    write_file = storage.write_file
    with monkeypatch.context() as patcher, pytest.raises(SimulatedCrash):
        if step == "marking":
            patcher.setattr(
                storage,
                "write_file",
                lambda path, data: (
                    simulate_crash if "_markers" in path else write_file
                )(path, data),
            )
        else:
            patcher.setattr(storage.OwnFolder, "delete_file", simulate_crash)
        scattered_log.compact(above_files=2)
    assert_rows_equal(scattered_log.load(), original_rows)
    scattered_log.compact(above_files=2)
    assert_rows_equal(scattered_log.load(), original_rows)
    assert len(list_parquet_files(scattered_log.table.folder)) == 2


def test_compaction_is_skipped_until_existing_lease_expires(scattered_log):
    write_test_files(scattered_log.table.folder, {"_claims/other/claim": b""})
    assert not scattered_log.compact(above_files=1)
    os.utime(local(scattered_log.table.folder) / "_claims/other/claim", (0, 0))
    assert scattered_log.compact(above_files=1)


def test_rows_cannot_be_replaced_twice(spark, workspace):
    table = Table.save(workspace, workspace.path("t"), pairs(spark, ("a", 1)))
    snapshot_folders = table.data_folders()
    table.append(pairs(spark, ("appended meanwhile", 1)))
    table.replace(snapshot_folders, pairs(spark, ("first", 2)))
    with pytest.raises(LandingError, match="another job"):
        table.replace(snapshot_folders, pairs(spark, ("second", 2)))
    assert_rows_equal(table.read(), [("appended meanwhile", 1), ("first", 2)])


def test_concurrent_appends_and_compactions_preserve_rows(spark, tmp_path):
    def append_and_compact(job_id):
        log = RunLog(
            Workspace(spark, archive_folder=f"{tmp_path}/archive"), f"{tmp_path}/log"
        )
        log.append(runs(spark, (f"job{job_id}", "2025-04-01")))
        log.compact(above_files=1)

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(append_and_compact, range(24)))
    log_df = RunLog(Workspace(spark), f"{tmp_path}/log").load()
    assert_rows_equal(
        log_df.select("job_nm"), [(f"job{job_id}",) for job_id in range(24)]
    )
